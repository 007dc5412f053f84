"""The performance mart: one row per symbol, aggregated over its full history."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import (
    is_down_bar,
    percentage,
    is_up_bar,
    divide_and_round,
    widen_volume,
)
from barhouse.storage.table import TableSpec

_COMMON_COLUMNS = """symbol STRING, total_trading_days BIGINT, first_date DATE, last_date DATE,
    all_time_low DECIMAL(10,4), all_time_high DECIMAL(10,4)"""

MART_PERFORMANCE = TableSpec(
    "mart_performance",
    f"""{_COMMON_COLUMNS}, avg_close_price DECIMAL(10,4), avg_daily_volume BIGINT,
    up_days BIGINT, down_days BIGINT, flat_days BIGINT, win_rate_pct DECIMAL(5,2)""",
)

PARTIAL_AGGREGATE_COLUMNS = f"""{_COMMON_COLUMNS}, close_total DECIMAL(28,4), volume_total DECIMAL(38,0),
    up_days BIGINT, down_days BIGINT"""

# The function that merges each column of a symbol's partial aggregates.
_MERGE_FUNCTIONS = {
    "total_trading_days": F.sum,
    "first_date": F.min,
    "last_date": F.max,
    "all_time_low": F.min,
    "all_time_high": F.max,
    "close_total": F.sum,
    "volume_total": F.sum,
    "up_days": F.sum,
    "down_days": F.sum,
}


def symbol_performance(bars: DataFrame) -> DataFrame:
    """Compute each symbol's trading days, price range, exact averages, day counts by direction and win rate."""
    return tallies(bars, "symbol").select(*_mart_columns())


def tallies(bars: DataFrame, *keys: str) -> DataFrame:
    """Compute the mart's partial aggregates (count, sum, min, max) by `keys`. Unlike averages, these can be merged."""
    return bars.groupBy(*keys).agg(*_partial_aggregate_exprs())


def build_performance_from_partials(partials_df: DataFrame) -> DataFrame:
    """Build the mart by merging partial aggregates that cover disjoint parts of each symbol's history."""
    merge_exprs = [
        merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()
    ]
    return partials_df.groupBy("symbol").agg(*merge_exprs).select(*_mart_columns())


@cache
def _partial_aggregate_exprs() -> tuple[Column, ...]:
    return (
        F.count("*").alias("total_trading_days"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.min("low_price").alias("all_time_low"),
        F.max("high_price").alias("all_time_high"),
        F.sum(F.col("close_price").cast("DECIMAL(18,4)")).alias("close_total"),
        F.sum(widen_volume()).alias("volume_total"),
        F.count_if(is_up_bar()).alias("up_days"),
        F.count_if(is_down_bar()).alias("down_days"),
    )


@cache
def _mart_columns() -> tuple[Column | str, ...]:
    trading_days = F.col("total_trading_days")
    up_days = F.col("up_days")
    down_days = F.col("down_days")
    return (
        "symbol",
        trading_days,
        "first_date",
        "last_date",
        "all_time_low",
        "all_time_high",
        divide_and_round(F.col("close_total"), trading_days, 10, 4).alias(
            "avg_close_price"
        ),
        divide_and_round(F.col("volume_total"), trading_days, 19, 0)
        .cast("BIGINT")
        .alias("avg_daily_volume"),
        up_days,
        down_days,
        (trading_days - up_days - down_days).alias("flat_days"),
        percentage(up_days, trading_days).alias("win_rate_pct"),
    )
