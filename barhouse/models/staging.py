"""The staging model: valid raw rows with normalised symbols, calendar columns and the daily price change.

The model is written in SQL because only a SQL-defined view picks up the new data when the raw table
is replaced. The DataFrame functions reuse the same expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.bars import (
    BAR_VALUES,
    NORMALISED_SYMBOL_SQL,
    VALID_ROW_CONDITION,
)

STAGING_MODEL = "stg_prices"

_DAY_OF_WEEK = "dayofweek(price_date) - 1"
_DIRECTION = "CASE WHEN close_price > open_price THEN 'UP' WHEN close_price < open_price THEN 'DOWN' ELSE 'FLAT' END"

# Compute basis points by integer division of ticks, which is exact and far cheaper than decimal
# division. Adding half of the divisor first rounds half away from zero.
_PCT_CHANGE = """CAST(
    (20000 * bigint((close_price - open_price) * 10000)
        + IF(close_price < open_price, -1, 1) * abs(bigint(open_price * 10000)))
    DIV nullif(2 * bigint(open_price * 10000), 0) * 0.01
AS DECIMAL(16,2))"""

_DAILY_COLUMN_EXPRS = (
    "price_date",
    "year(price_date) AS price_year",
    "month(price_date) AS price_month",
    f"{_DAY_OF_WEEK} AS day_of_week",
    *BAR_VALUES,
    "close_price - open_price AS price_change",
    f"{_PCT_CHANGE} AS pct_change",
    f"{_DIRECTION} AS price_direction",
)
_STAGING_COLUMN_EXPRS = (
    f"{NORMALISED_SYMBOL_SQL} AS symbol",
    *_DAILY_COLUMN_EXPRS,
    "fetched_at",
)


def stage(raw_df: DataFrame) -> DataFrame:
    """Stage valid raw rows without deduplicating. `pct_change` is null if the open is null or zero."""
    return raw_df.filter(VALID_ROW_CONDITION).selectExpr(*_STAGING_COLUMN_EXPRS)


def create_staging_view(
    spark: SparkSession, raw_table: str, view_name: str = STAGING_MODEL
) -> DataFrame:
    """Create the staging temp view. It resolves `raw_table` at query time, so it always reads current data."""
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view_name} AS SELECT {', '.join(_STAGING_COLUMN_EXPRS)} FROM {raw_table} WHERE {VALID_ROW_CONDITION}"
    )
    return spark.table(view_name)


def daily_columns() -> list[Column]:
    """Return the staging columns `price_date` through `price_direction`, derived from a bar's date and OHLCV values."""
    return [F.expr(expr) for expr in _DAILY_COLUMN_EXPRS]


def day_of_week() -> Column:
    """Return a bar's day of the week, from 0 for Sunday to 6 for Saturday."""
    return F.expr(_DAY_OF_WEEK)


def price_direction() -> Column:
    """Return UP, DOWN or FLAT by comparing the close to the open. A bar with a null open is FLAT."""
    return F.expr(_DIRECTION)


def safe_pct_change() -> Column:
    """Return the open-to-close percent change to two decimal places, or null unless the open is positive."""
    return F.when(F.col("open_price") > 0, F.expr(_PCT_CHANGE))
