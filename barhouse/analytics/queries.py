"""Query entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import (
    indicators,
    market,
    peers,
    profiles,
    risk,
    signals,
    similarity,
)
from barhouse.operators.bars import deduplicate_daily_bars
from barhouse.sources.tables import get_latest_load_date, read_table, read_tables


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns with rolling annualised volatility.

    Daily returns use the symbol's previous bar, regardless of date gaps. Volatility requires 30 returns.
    """
    return indicators.compute_returns_and_volatility(
        _read_bars(spark, data_dir, "close_price")
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands, volume-weighted average price and average true range.

    These show how far a close deviates from its 30-bar average, and how wide recent daily ranges have been.
    """
    return indicators.compute_price_bands(_read_bars(spark, data_dir))


def calendar_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages and 52-week highs and lows over calendar-day windows.

    The 7-, 30- and 364-day windows stay accurate across data gaps, where row-based windows look back too far.
    """
    return indicators.calendar_window_summary(_read_bars(spark, data_dir))


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line, and RSI.

    Each uses the symbol's full history, so values do not depend on the start date of an extract.
    """
    return indicators.compute_exponential_indicators(
        _read_bars(spark, data_dir, "close_price")
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 7-bar and 30-bar moving averages.

    The return until the next crossover shows what following the signal would have earned.
    """
    return signals.find_moving_average_crossovers(
        _read_bars(spark, data_dir, "close_price")
    )


def week_52_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that set a new 52-week high or low.

    Each row includes the previous high or low. Bars with less than a year of history are excluded.
    """
    return signals.week_52_breakouts(_read_bars(spark, data_dir))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume surges, with their same-day and forward returns.

    A surge is at least three times the mean volume of the previous 30 bars, and often indicates news.
    """
    return signals.find_volume_surges(
        _read_bars(spark, data_dir, "close_price", "volume")
    )


def direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's streaks of up, down and flat days.

    Reports the current and longest streaks for comparison. Days without a bar do not break a streak.
    """
    return signals.compute_direction_streaks(
        _read_bars(spark, data_dir, "close_price", "open_price")
    )


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's seasonality by weekday and by month.

    Win rate, mean change and relative volume per period highlight calendar effects.
    """
    return signals.compute_calendar_seasonality(
        _read_bars(spark, data_dir, "close_price", "volume", "open_price")
    )


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's price trend and compare the latest close with it.

    The trend is a linear regression of log closes, so slopes are comparable across price levels.
    """
    return signals.fit_price_trends(
        _read_bars(spark, data_dir, "close_price"),
        read_table(spark, data_dir, "market_sessions"),
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown.

    Reports the largest peak-to-trough loss, with the dates of the peak, the trough and any recovery.
    """
    return risk.max_drawdown(_read_bars(spark, data_dir, "close_price"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling historical value at risk and expected shortfall.

    Each bar's estimate uses the previous 100 returns, so breaches provide an out-of-sample backtest.
    """
    return risk.compute_value_at_risk(_read_bars(spark, data_dir, "close_price"))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling beta, alpha and correlation against the market index.

    The window covers the last 60 overlapping sessions, showing how market exposure changes over time.
    """
    return risk.compute_rolling_beta(
        _read_bars(spark, data_dir, "close_price"),
        read_table(spark, data_dir, "market_sessions"),
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, losers and most traded symbols.

    Gains and losses are measured from open to close. Traded value is close times volume.
    """
    return market.top_movers(
        _read_bars(spark, data_dir, "close_price", "volume", "open_price")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the advance-decline line.

    Breadth distinguishes market-wide moves from those driven by a few symbols.
    """
    return market.compute_market_breadth(
        _read_bars(spark, data_dir, "close_price", "volume", "open_price")
    )


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up win rate, active symbols and traded value by sector, year and month.

    Subtotals and a grand total support drill-down reports. Symbols without a sector are grouped as Unknown.
    """
    bars = _read_bars(spark, data_dir, "close_price", "volume", "open_price")
    return market.build_performance_rollup(
        bars, read_table(spark, data_dir, "watchlist")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted, chain-linked price index for each sector.

    Chain-linking each session's mean return prevents jumps when the index constituents change.
    """
    watchlist, sessions = read_tables(spark, data_dir, "watchlist", "market_sessions")
    return market.build_sector_index(
        _read_bars(spark, data_dir, "close_price"), watchlist, sessions
    )


def symbol_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a screener with one row per watchlist symbol, as of the latest load date.

    Trailing returns, proximity to the 52-week high and sector rank help to shortlist symbols.
    """
    raw, watchlist = read_tables(spark, data_dir, "raw_prices", "watchlist")
    return market.build_symbol_screener(
        deduplicate_daily_bars(raw, "close_price", "high_price"),
        watchlist,
        get_latest_load_date(raw),
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether six-month momentum persists into the next month.

    Each month, symbols are bucketed into quintiles by trailing return and evaluated on next-month return.
    """
    return market.compute_momentum_quintiles(_read_bars(spark, data_dir, "close_price"))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlation and covariance within each industry.

    These show which peers offset or duplicate each other's exposure. Pairs require 50 overlapping sessions.
    """
    watchlist, sessions = read_tables(spark, data_dir, "watchlist", "market_sessions")
    return peers.compute_peer_correlations(
        _read_bars(spark, data_dir, "close_price"), watchlist, sessions
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by recent returns.

    This finds substitutes across industries. The search may miss some neighbours, but correlations are exact.
    """
    return similarity.find_similar_symbols(_load_profiles(spark, data_dir))


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of symbols linked by strongly correlated recent returns.

    Symbols in the same cluster offer little diversification, regardless of sector.
    """
    return similarity.find_comovement_clusters(_load_profiles(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of recent returns and each symbol's loadings.

    These show how much variance common factors explain, and which symbols move independently of them.
    """
    return profiles.compute_market_factors(_load_profiles(spark, data_dir))


def _read_bars(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"), *values)


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "market_sessions")
    return profiles.build_return_profiles(
        _read_bars(spark, data_dir, "close_price"), sessions
    )
