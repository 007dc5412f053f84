"""Time series transformations of the price history: latest bars, forward filling and resampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import price_ratio, widen_volume
from barhouse.functions.windows import by_date, lead_bars, trailing_frame, by_date_desc
from barhouse.models.staging import price_direction
from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    DEDUP_ORDER_COLUMNS,
    get_max_row_per_key,
    filter_non_null_keys,
    normalise_symbol,
)
from barhouse.operators.sessions import number_sessions, join_sessions
from barhouse.sources.responses import COMPACT_BARS

GRAINS = ("week", "month", "quarter", "year")


def get_latest_bars(raw: DataFrame, count: int = COMPACT_BARS) -> DataFrame:
    """Return each symbol's latest `count` bars without validating their values. The newest has a `recency` of 1."""
    return (
        get_max_row_per_key(filter_non_null_keys(raw), BAR_KEY, DEDUP_ORDER_COLUMNS)
        .withColumn("recency", F.row_number().over(by_date_desc()))
        .filter(F.col("recency") <= count)
        .select(*BAR_KEY, "recency", *BAR_VALUES, "fetched_at")
    )


def forward_fill_series(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return a row for every session from a symbol's first bar to its last, forward-filling the close price."""
    is_filled = F.col("sessions_stale") > 0
    expanded = (
        join_sessions(bars, sessions)
        .withColumn(
            "gap", F.zeroifnull(lead_bars("session_no") - F.col("session_no") - 1)
        )
        .withColumn("sessions_stale", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumn("session_no", F.col("session_no") + F.col("sessions_stale"))
    )
    return expanded.join(
        number_sessions(sessions, "session_date"), "session_no"
    ).select(
        "symbol",
        "session_date",
        "close_price",
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        F.col("price_date").alias("source_date"),
        "sessions_stale",
        is_filled.alias("filled"),
    )


def aggregate_trades_to_bars(trades: DataFrame) -> DataFrame:
    """Aggregate single-share trades (`symbol`, `traded_at`, `trade_id`, `price`) into daily bars."""
    valid_trades = trades.filter(
        "symbol IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND price < double('inf')"
    )
    sort_key = F.struct("traded_at", "trade_id", "price")
    bars = valid_trades.groupBy(
        normalise_symbol().alias("symbol"),
        F.col("traded_at").cast("DATE").alias("price_date"),
    ).agg(
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
        F.count("*").alias("volume"),
    )
    moving_avg = F.avg("close_price").over(trailing_frame(by_date(), 7))
    return bars.withColumns(
        {"price_direction": price_direction(), "moving_avg_7d": moving_avg}
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly, quarterly and yearly bars with period-over-period returns."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("price_date", grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    # Repartition by symbol before exploding the rows, so the aggregation and the window share one shuffle.
    resampled = (
        bars.repartition("symbol")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by(
                "open_price", F.when(F.isnotnull("open_price"), F.col("price_date"))
            ).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "price_date").alias("close_price"),
            F.sum(widen_volume()).alias("total_volume"),
            F.count("*").alias("bars"),
        )
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol", "grain").orderBy("period_start")
    )
    return resampled.withColumn(
        "period_return", price_ratio("close_price", previous_close) - 1
    )
