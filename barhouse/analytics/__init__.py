"""Analytics on daily bars: technical indicators, signals, risk and market-wide metrics.

These functions expect one row per symbol and date, as produced by `operators.bars.deduplicate_daily_bars`.
"""
