"""Per-bar technical indicators: returns, price bands, calendar-window averages and exponential averages."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import mean_price, price_ratio, to_ticks
from barhouse.functions.windows import (
    bar_number,
    by_date,
    lead_bars,
    trailing_frame,
    lag_bars,
    cumulative_frame,
    trailing_sum,
)
from barhouse.models.summary import TRADING_DAYS_PER_YEAR
from barhouse.operators.bars import BAR_KEY, previous_close_ratio
from barhouse.operators.spans import Batches, map_in_date_order
from barhouse.operators.trailing import with_rolling_extremes

CALENDAR_WINDOW_DAYS = {"7_days": 7, "30_days": 30, "52_weeks": 364}

_EMA_SCHEMA = """symbol STRING, price_date DATE, ema_12 DOUBLE, ema_26 DOUBLE,
    macd DOUBLE, macd_signal DOUBLE, rsi_14 DOUBLE"""


def compute_returns_and_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily returns, cumulative growth and the annualised volatility of the last 30 log returns."""
    ratios = bars.select(
        *BAR_KEY,
        bar_number().alias("position"),
        F.datediff("price_date", lag_bars("price_date")).alias("days_since"),
        previous_close_ratio().alias("ratio"),
        price_ratio(
            "close_price", F.first("close_price").over(cumulative_frame(by_date()))
        ).alias("growth"),
    )
    rolling_stddev = F.stddev_samp("log_return").over(trailing_frame(by_date(), 30))
    return ratios.withColumn("log_return", F.ln("ratio")).select(
        *BAR_KEY,
        "days_since",
        (F.col("ratio") - 1).alias("daily_return"),
        "log_return",
        "growth",
        F.when(
            F.col("position") > 30, rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
        ).alias("volatility_30"),
    )


def compute_price_bands(
    bars: DataFrame, window_size: int = 30, atr_window_size: int = 14
) -> DataFrame:
    """Compute Bollinger Bands, VWAP and average true range once a symbol has `window_size` bars."""
    range_cols = ("high_price", "low_price", "previous_close")
    has_range_inputs = (
        F.isnotnull("high_price")
        & F.isnotnull("low_price")
        & F.isnotnull("previous_close")
    )
    band_inputs = bars.withColumns(
        {"position": bar_number(), "previous_close": lag_bars("close_price")}
    ).select(
        *BAR_KEY,
        "close_price",
        "position",
        F.col("close_price").cast("DOUBLE").alias("close"),
        F.col("volume").cast("DOUBLE").alias("shares"),
        F.when(has_range_inputs, F.greatest(*range_cols) - F.least(*range_cols))
        .cast("DOUBLE")
        .alias("true_range"),
    )

    window = trailing_frame(by_date(), window_size)
    rolling_metrics = {
        "band_middle": F.sum("close").over(window) / window_size,
        "deviation": F.stddev_pop("close").over(window),
        "weighted_price": F.sum(F.col("close") * F.col("shares")).over(window)
        / F.sum("shares").over(window),
        "avg_true_range": F.avg("true_range").over(
            trailing_frame(by_date(), atr_window_size)
        ),
    }
    middle = F.col("band_middle")
    half_width = 2 * F.col("deviation")
    return (
        band_inputs.withColumns(rolling_metrics)
        .where(F.col("position") >= window_size)
        .withColumns(
            {"band_upper": middle + half_width, "band_lower": middle - half_width}
        )
        .select(
            *BAR_KEY,
            "close_price",
            "band_middle",
            "band_upper",
            "band_lower",
            "weighted_price",
            "avg_true_range",
        )
    )


def calendar_window_summary(bars: DataFrame) -> DataFrame:
    """Compute averages, 52-week highs and lows, and bar counts over calendar-day windows.

    Missing dates are padded with placeholder rows so that row-based windows can be used, where the
    cost of sums and extremes is independent of window size. No window crosses a one-year gap, so
    padding is capped at a year.
    """
    year_days = CALENDAR_WINDOW_DAYS["52_weeks"]
    avg_windows = ("7_days", "30_days")
    padded_bars = _pad_calendar_days(bars, longest_gap=year_days)
    sums = {
        f"bars_{name}": trailing_sum(F.col("is_bar"), days).cast("INT")
        for name, days in CALENDAR_WINDOW_DAYS.items()
    }
    sums |= {
        f"ticks_{name}": trailing_sum(F.col("close_ticks"), CALENDAR_WINDOW_DAYS[name])
        for name in avg_windows
    }
    rolling_stats = with_rolling_extremes(
        padded_bars.withColumns({"position": bar_number(), **sums}),
        ["symbol"],
        year_days,
        greatest={"high_52_weeks": "high_price"},
        least={"low_52_weeks": "low_price"},
    )
    return rolling_stats.where("is_bar = 1").select(
        *BAR_KEY,
        "close_price",
        *(
            mean_price(F.col(f"ticks_{name}"), F.col(f"bars_{name}")).alias(
                f"avg_{name}"
            )
            for name in avg_windows
        ),
        "high_52_weeks",
        "low_52_weeks",
        *(f"bars_{name}" for name in CALENDAR_WINDOW_DAYS),
    )


def compute_exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD and its signal line, and the 14-bar RSI.

    These indicators are recursive, so window functions cannot express them. Sorted bars are streamed
    through pandas, keeping only the latest smoothed values as state between batches.
    """
    closes = bars.select(
        *BAR_KEY,
        F.col("close_price").cast("DOUBLE").alias("close"),
        (F.col("close_price") - lag_bars("close_price")).cast("DOUBLE").alias("step"),
    )
    return map_in_date_order(closes, _compute_ema_batches, _EMA_SCHEMA)


def _pad_calendar_days(bars: DataFrame, longest_gap: int) -> DataFrame:
    """Fill date gaps with placeholder rows, expanding each bar to at most `longest_gap` days."""
    days_to_next = F.coalesce(
        F.datediff(lead_bars("price_date"), "price_date"), F.lit(1)
    )
    is_bar = F.col("offset") == 0
    return (
        bars.withColumn("last_offset", F.least(days_to_next, F.lit(longest_gap)) - 1)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "last_offset")))
        .select(
            "symbol",
            F.date_add("price_date", "offset").alias("price_date"),
            is_bar.cast("INT").alias("is_bar"),
            *(
                F.when(is_bar, F.col(name)).alias(name)
                for name in ("close_price", "high_price", "low_price")
            ),
            F.when(is_bar, to_ticks("close_price")).otherwise(0).alias("close_ticks"),
        )
    )


class _ExponentialSmoother:
    """Exponential moving average that keeps state across batches and resets for each symbol."""

    def __init__(self, weight: float):
        self._weight = weight
        self._latest = np.nan

    def __call__(self, values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Smooth one batch. `group_ids` must be ascending, with 0 for the previous batch's last symbol."""
        grouped = pd.Series(np.append(self._latest, values)).groupby(
            np.append(0, group_ids)
        )
        smoothed = grouped.ewm(alpha=self._weight, adjust=False).mean().to_numpy()
        self._latest = smoothed[-1]
        return smoothed[1:]


def _compute_ema_batches(batches: Batches) -> Batches:
    fast_ema = _ExponentialSmoother(2 / 13)
    slow_ema = _ExponentialSmoother(2 / 27)
    signal_ema = _ExponentialSmoother(2 / 10)
    gain_ema = _ExponentialSmoother(1 / 14)
    abs_change_ema = _ExponentialSmoother(1 / 14)
    for batch in batches:
        closes = batch["close"].to_numpy()
        changes = batch["step"].to_numpy(zero_copy_only=False)
        # The price change is null only on a symbol's first bar, so NaN marks a new symbol.
        group_ids = np.isnan(changes).cumsum()
        ema_12 = fast_ema(closes, group_ids)
        ema_26 = slow_ema(closes, group_ids)
        avg_gain = gain_ema(np.maximum(changes, 0), group_ids)
        avg_abs_change = abs_change_ema(np.abs(changes), group_ids)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "price_date": batch["price_date"],
                "ema_12": ema_12,
                "ema_26": ema_26,
                "macd": ema_12 - ema_26,
                "macd_signal": signal_ema(ema_12 - ema_26, group_ids),
                "rsi_14": pa.array(
                    100
                    * avg_gain
                    / np.where(avg_abs_change > 0, avg_abs_change, np.nan),
                    from_pandas=True,
                ),
            }
        )
