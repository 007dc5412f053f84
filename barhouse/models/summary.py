"""The daily summary mart: each bar with its moving averages and 52-week range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec

from barhouse.functions.windows import bar_number, by_date
from barhouse.models.staging import daily_columns
from barhouse.operators.bars import BAR_KEY, DEDUP_ORDER_COLUMNS
from barhouse.operators.large_groups import (
    MAX_GROUP_ROWS,
    WindowRunner,
    run_skew_aware_windows,
)
from barhouse.operators.trailing import with_moving_averages, with_rolling_extremes
from barhouse.sources.tables import PRICE_COLUMNS
from barhouse.storage.table import TableSpec

# Window sizes are in rows, not days. A year has about 252 trading days.
MOVING_AVERAGE_WINDOWS = {"moving_avg_7d": 7, "moving_avg_30d": 30}
TRADING_DAYS_PER_YEAR = 252

TREND_METRICS = (*MOVING_AVERAGE_WINDOWS, "week_52_high", "week_52_low")
TREND_COLUMNS = ", ".join(f"{name} DECIMAL(10,4)" for name in TREND_METRICS)

MART_SUMMARY = TableSpec(
    "mart_summary",
    f"""symbol STRING, price_date DATE, price_year INT, price_month INT, {PRICE_COLUMNS}, volume BIGINT,
    price_change DECIMAL(11,4), pct_change DECIMAL(16,2), price_direction STRING, {TREND_COLUMNS}""",
)


def daily_summary(staged: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Build the daily summary mart, with one output row per staged row.

    Staging keeps duplicates, so a symbol's row count is not bounded by the calendar. Symbols with
    more than `max_group_rows` rows are processed in blocks.
    """

    def compute_trends(rows: DataFrame, runner: WindowRunner) -> DataFrame:
        return runner.window(
            rows,
            ("price_date", *DEDUP_ORDER_COLUMNS),
            _with_trends,
            before=TRADING_DAYS_PER_YEAR - 1,
        )

    # Recomputing the staging columns after the windows is cheaper than carrying them through the sorts.
    trends_df = run_skew_aware_windows(
        staged.select(*BAR_KEY, *DEDUP_ORDER_COLUMNS),
        ["symbol"],
        compute_trends,
        max_group_rows,
    )
    return trends_df.select("symbol", *daily_columns(), *TREND_METRICS).drop(
        "day_of_week"
    )


def with_bar_trends(bars_df: DataFrame) -> DataFrame:
    """Add the moving averages and 52-week range to bars already deduplicated by symbol and date."""
    return _with_trends(
        bars_df.withColumn("position", bar_number()), by_date(), ["symbol"]
    ).drop("position")


def _with_trends(rows: DataFrame, window: WindowSpec, keys: Sequence[str]) -> DataFrame:
    moving_avg_df = with_moving_averages(rows, window, **MOVING_AVERAGE_WINDOWS)
    return with_rolling_extremes(
        moving_avg_df,
        keys,
        TRADING_DAYS_PER_YEAR,
        greatest={"week_52_high": "high_price"},
        least={"week_52_low": "low_price"},
    )
