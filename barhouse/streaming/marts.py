"""Incrementally update the current bars and the summary and performance marts from the fetch feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barhouse.history.incremental import refresh_performance, refresh_summary
from barhouse.history.merge import with_month
from barhouse.operators.bars import (
    BAR_KEY,
    DEDUP_ORDER_COLUMNS,
    get_max_row_per_key,
    filter_invalid_rows,
    filter_valid_rows,
)
from barhouse.sources.tables import BAR_COLUMNS, SCHEMAS
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming.feed import append_idempotently, for_each_batch, log_spec

CURRENT_BARS = TableSpec(
    "current_bars",
    f"{BAR_COLUMNS}, first_fetched_at TIMESTAMP_NTZ, bar_month INT",
    ("bar_month",),
    bucketed=True,
)
QUARANTINED_BARS = log_spec(
    "quarantine/streamed_bars", f"{SCHEMAS['fetched_bars']}, reason STRING"
)


def upsert_bars(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Upsert the highest-ranked record for each bar, preserving its first fetch time. Quarantine invalid rows."""

    def deduplicate_bars(
        df: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
        return get_max_row_per_key(
            df, keys, DEDUP_ORDER_COLUMNS, first_fetched_at, *aggregates
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = with_month(filter_valid_rows(batch_df)).withColumn(
            "first_fetched_at", F.col("fetched_at")
        )
        warehouse.together(
            lambda: warehouse.table(CURRENT_BARS).upsert(
                valid_df, BAR_KEY, deduplicate_bars
            ),
            lambda: append_idempotently(
                warehouse.table(QUARANTINED_BARS),
                filter_invalid_rows(batch_df),
                batch_id,
            ),
        )

    return for_each_batch(warehouse, "upsert_bars", fetched, process_batch)


def keep_summary(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Update moving averages, highs and lows, recomputing subsequent days when a bar arrives late or is revised."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_summary(warehouse, batch_df)

    return for_each_batch(warehouse, "keep_summary", fetched, process_batch)


def keep_performance(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Update each symbol's performance metrics, with corrections replacing earlier values."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_performance(warehouse, batch_df)

    return for_each_batch(warehouse, "keep_performance", fetched, process_batch)
