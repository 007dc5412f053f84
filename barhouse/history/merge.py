"""Incrementally merge each run's bars and corrections into the price history.

The highest-precedence record is kept for each key, so merges are idempotent and order-independent.
The table is partitioned by month and bucketed by symbol, and a merge rewrites only the parts that change.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    DEDUP_ORDER_COLUMNS,
    get_max_row_per_key,
    filter_invalid_rows,
    filter_valid_rows,
)
from barhouse.sources.tables import BAR_COLUMNS, SCHEMAS
from barhouse.storage.table import Table, TableSpec
from barhouse.storage.upserts import PartitionSizes
from barhouse.storage.warehouse import Warehouse

PRICE_HISTORY = TableSpec(
    "price_history", f"{BAR_COLUMNS}, bar_month INT", ("bar_month",), bucketed=True
)
QUARANTINED_FETCHES = TableSpec(
    "quarantine/fetched_bars",
    f"{SCHEMAS['fetched_bars']}, reason STRING",
    ("run_date",),
)

# Deliveries tracked per run. If an older one is redelivered, it is reprocessed as a no-op.
MAX_TRACKED_DELIVERIES = 8


@dataclass(frozen=True)
class PendingRun:
    """A run not yet applied to a table. Its `notes` mark it and all earlier pending runs as applied."""

    run_date: date
    rows: DataFrame
    row_count: int
    notes: dict


def with_month(bars: DataFrame) -> DataFrame:
    """Add the `bar_month` partition column, e.g. 202506."""
    return bars.withColumn(
        "bar_month", 100 * F.year("price_date") + F.month("price_date")
    )


def initialise_history(warehouse: Warehouse, raw: DataFrame) -> None:
    """Build the history from the raw table if it does not exist."""
    if not warehouse.holds(PRICE_HISTORY):
        merge_rows(warehouse, raw)


def merge_rows(
    warehouse: Warehouse, rows: DataFrame, sizes: PartitionSizes | None = None, **notes
) -> None:
    """Upsert the valid rows into the history. If `sizes` is provided, the input is read only once."""
    warehouse.table(PRICE_HISTORY).upsert(
        with_month(filter_valid_rows(rows)),
        BAR_KEY,
        _deduplicate_by_precedence,
        sizes,
        **notes,
    )


def compute_sizes_by_run(
    warehouse: Warehouse, fetched: DataFrame
) -> dict[date, PartitionSizes]:
    """Compute the partition sizes for each run's merge in a single scan."""
    return warehouse.table(PRICE_HISTORY).part_sizes(
        with_month(filter_valid_rows(fetched)), F.col("run_date"), BAR_KEY
    )


def merge_runs(warehouse: Warehouse, fetched: DataFrame) -> None:
    """Merge pending runs into the history one at a time, after quarantining their invalid rows."""
    runs = find_pending_runs(warehouse.table(PRICE_HISTORY), fetched)
    if not runs:
        return
    pending = filter_to_runs(runs, fetched)
    sizes = compute_sizes_by_run(warehouse, pending)
    # Every row that is not merged is invalid, so subtracting avoids a separate count.
    invalid_counts = {
        str(run.run_date): run.row_count - sizes[run.run_date].rows.total()
        for run in runs
    }
    invalid_sizes = PartitionSizes(
        Counter(
            {partition: count for partition, count in invalid_counts.items() if count}
        )
    )
    warehouse.table(QUARANTINED_FETCHES).upsert(
        filter_invalid_rows(pending), ["run_date", "record_id"], sizes=invalid_sizes
    )
    for run in runs:
        merge_rows(warehouse, run.rows, sizes[run.run_date], **run.notes)


def find_pending_runs(table: Table, fetched: DataFrame) -> list[PendingRun]:
    """Return the runs in `fetched` that `table` has not recorded as applied, in the order to apply them.

    A delivery is fingerprinted by its row count and an order-independent hash of its record IDs.
    A run therefore becomes pending again if late rows arrive, or if its IDs change but its count does not.
    """
    fingerprint_expr = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64("record_id").cast("DECIMAL(38,0)"))
    )
    applied = table.notes().get("runs", {})
    pending = []
    for run_date, count, fingerprint in sorted(
        fetched.groupBy("run_date").agg(F.count("*"), fingerprint_expr).collect()
    ):
        seen_fingerprints = applied.get(run_date.isoformat(), [])
        if fingerprint not in seen_fingerprints:
            applied = applied | {
                run_date.isoformat(): [*seen_fingerprints, fingerprint][
                    -MAX_TRACKED_DELIVERIES:
                ]
            }
            pending.append(
                PendingRun(
                    run_date,
                    fetched.filter(F.col("run_date") == run_date),
                    count,
                    {"runs": applied},
                )
            )
    return pending


def filter_to_runs(runs: list[PendingRun], fetched: DataFrame) -> DataFrame:
    """Return the rows of the given runs in a single scan."""
    return fetched.filter(F.col("run_date").isin([run.run_date for run in runs]))


def get_history_with_change_status(warehouse: Warehouse) -> DataFrame:
    """Return the history with each bar marked as inserted, updated or unchanged since the first table version.

    Partitions that still point to their original folders are unchanged, so only rewritten ones are compared.
    """
    history = warehouse.table(PRICE_HISTORY)
    initial_folders = history.folders_by_partition(version=1)
    current_folders = history.folders_by_partition()
    rewritten_months = [
        month
        for month in current_folders
        if current_folders[month] != initial_folders.get(month)
    ]
    initial_values = [F.col(name).alias(f"first_{name}") for name in BAR_VALUES]
    initial_bars = history.read(rewritten_months, version=1).select(
        *BAR_KEY, *initial_values
    )
    is_unchanged = F.struct(*BAR_VALUES) == F.struct(
        *(F.col(f"first_{name}").alias(name) for name in BAR_VALUES)
    )
    # Stored bars always have a close price, so a null means the bar was not in the first version.
    action = (
        F.when(F.isnull("first_close_price"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    columns = [*BAR_KEY, *BAR_VALUES, "fetched_at"]
    compared = (
        history.read(rewritten_months)
        .join(initial_bars, BAR_KEY, "left")
        .select(*columns, action.alias("action"))
    )
    unchanged = history.read({*current_folders} - {*rewritten_months}).select(
        *columns, F.lit("unchanged").alias("action")
    )
    return compared.unionByName(unchanged)


def _deduplicate_by_precedence(
    reports: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    return get_max_row_per_key(reports, keys, DEDUP_ORDER_COLUMNS, *aggregates)
