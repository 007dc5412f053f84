"""Validate and deduplicate raw price records, including corrections, into one bar per symbol and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import price_ratio
from barhouse.functions.windows import lag_bars
from barhouse.operators.joins import broadcast_if_small
from barhouse.operators.large_groups import MAX_GROUP_ROWS
from barhouse.operators.tasks import exceeds_parallelism, repartition_by_row_count

BAR_KEY = ["symbol", "price_date"]
BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")

# Keep the most recently fetched record per bar. OHLCV values break ties, so input order never matters.
DEDUP_ORDER_COLUMNS = (
    "fetched_at",
    "close_price",
    "volume",
    "open_price",
    "high_price",
    "low_price",
)

NORMALISED_SYMBOL_SQL = "upper(trim(symbol))"

# Conditions a valid row must satisfy, keyed by rejection reason.
VALIDITY_RULES = {
    "null_symbol": "symbol IS NOT NULL",
    "null_date": "price_date IS NOT NULL",
    "bad_close": "close_price > 0",
    "bad_volume": "volume > 0",
}
VALID_ROW_CONDITION = " AND ".join(VALIDITY_RULES.values())


def normalise_symbol() -> Column:
    """Return the symbol trimmed and converted to upper case."""
    return F.expr(NORMALISED_SYMBOL_SQL)


def is_not_true(condition: str) -> Column:
    """Return whether a SQL condition evaluates to false or null."""
    return ~F.expr(condition).eqNullSafe(True)


def previous_close_ratio() -> Column:
    """Return the close divided by the symbol's previous close, regardless of date gaps. Null for the first bar."""
    return price_ratio("close_price", lag_bars("close_price"))


def log_return() -> Column:
    """Return the natural logarithm of `previous_close_ratio`."""
    return F.ln(previous_close_ratio())


def filter_non_null_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and date, and normalise the symbol. OHLCV values are not validated."""
    return df.filter("symbol IS NOT NULL AND price_date IS NOT NULL").withColumn(
        "symbol", normalise_symbol()
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a positive close and volume, and normalise the symbol."""
    return df.filter(VALID_ROW_CONDITION).withColumn("symbol", normalise_symbol())


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and the first failed rule as `reason`."""
    reasons = [
        F.when(is_not_true(condition), reason)
        for reason, condition in VALIDITY_RULES.items()
    ]
    return df.filter(is_not_true(VALID_ROW_CONDITION)).withColumn(
        "reason", F.coalesce(*reasons)
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts highest for each key, plus any extra `aggregates`.

    Columns are compared left to right, with nulls lowest. Map-side partial aggregation means that
    even a hot key with a billion rows shuffles only one row per task.
    """
    max_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("winner"), *aggregates
    )
    return max_rows_df.select(
        *("winner.*" if name == "winner" else name for name in max_rows_df.columns)
    )


def deduplicate_daily_bars(df: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest valid record for each symbol and date.

    Pass the required `value_columns` to prune later tie-breakers from the scan and shuffle, as they
    cannot affect the result's earlier columns. Deduplication sorts all rows in a task, so a large table
    is first repartitioned by symbol into bounded partitions. Windows partitioned by symbol reuse that sort.
    """
    order_by = DEDUP_ORDER_COLUMNS[
        : max(map(DEDUP_ORDER_COLUMNS.index, value_columns or DEDUP_ORDER_COLUMNS)) + 1
    ]
    valid_df = filter_valid_rows(df).select(*BAR_KEY, *order_by)
    row_count = df.count()
    if exceeds_parallelism(df.sparkSession, row_count):
        valid_df = repartition_by_row_count(
            _deduplicate_skewed_symbols(valid_df, order_by), row_count, "symbol"
        )
    return get_max_row_per_key(valid_df, BAR_KEY, order_by)


def _deduplicate_skewed_symbols(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate symbols with too many rows for one task, leaving other symbols unchanged."""
    skewed_counts_df = (
        df.groupBy("symbol").count().filter(F.col("count") > MAX_GROUP_ROWS)
    )
    (skewed_row_count,) = skewed_counts_df.agg(F.sum("count")).first()
    if not skewed_row_count:
        return df
    skewed_keys_df = broadcast_if_small(skewed_counts_df.select("symbol"))
    # Salt with the input partition ID so that even exact duplicates are spread across tasks.
    partition_keys = [*df.columns, F.spark_partition_id()]
    salted_df = repartition_by_row_count(
        df.join(skewed_keys_df, "symbol", "left_semi"),
        skewed_row_count,
        *partition_keys
    )
    return df.join(skewed_keys_df, "symbol", "left_anti").unionByName(
        get_max_row_per_key(salted_df, BAR_KEY, order_by)
    )
