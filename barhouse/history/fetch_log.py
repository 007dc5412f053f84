"""Storage and compaction of the log of all fetched bars."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.tasks import get_parallelism, count_required_partitions
from barhouse.sources.tables import SCHEMAS
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec, Transform
from barhouse.storage.warehouse import Warehouse

# `delivery` holds a row's ingestion hour until its run date is compacted.
FETCH_LOG = TableSpec(
    "fetched_bars",
    f"{SCHEMAS['fetched_bars']}, delivery STRING",
    ("run_date", "delivery"),
)
COMPACTED = "compacted"

TARGET_FILE_BYTES = 1 << 28


def append_to_fetch_log(warehouse: Warehouse, fetched: DataFrame) -> None:
    """Append rows as received, including duplicates and invalid bars, partitioned by run date and ingestion hour."""
    log_rows = fetched.withColumn(
        "delivery", F.date_format("loaded_at", "yyyy-MM-dd'T'HH")
    )
    warehouse.table(FETCH_LOG).append(
        log_rows.hint("rebalance", F.col("run_date"), F.col("delivery"))
    )


def compact(
    warehouse: Warehouse,
    cutoff: date | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Deduplicate and compact each run-date partition before `cutoff` (default: the latest run date).

    Each partition is replaced atomically, and only if it has uncompacted rows. The job is therefore
    safe to restart, and picks up late-arriving rows on its next run.
    Replaced files are deleted if this run wrote them; older ones are listed by `Table.superseded`.
    Returns row and file counts per run date before and after compaction, plus two checksums of the remaining rows.
    """
    log_table = warehouse.table(FETCH_LOG)
    folders_by_date = log_table.folders_by_partition()
    cutoff_date = str(cutoff or max(folders_by_date, default=date.min))
    stats_before = materialise(_compute_file_stats(log_table.read(), "before"))
    for run_date, folders in sorted(folders_by_date.items()):
        locations = [log_table.folder(folder) for folder in folders]
        if run_date < cutoff_date and any(
            location.names("delivery=*") != [f"delivery={COMPACTED}"]
            for location in locations
        ):
            num_files, total_bytes = map(
                sum, zip(*(location.usage() for location in locations), strict=True)
            )
            log_table.rewrite_into(
                folders,
                _make_dedup_transform(
                    min(num_files, ceil(total_bytes / target_file_bytes))
                ),
                run_date,
                COMPACTED,
            )
            log_table.free_space()

    close_sum = F.sum(F.col("close_price").cast("DECIMAL(14,4)")).alias("close_sum")
    stats_after = _compute_file_stats(
        log_table.read(), "after", close_sum, F.max("loaded_at").alias("last_loaded_at")
    )
    is_closed = (F.col("run_date") < F.lit(cutoff_date).cast("DATE")).alias("closed")
    return stats_before.join(stats_after, "run_date").select(
        "run_date",
        is_closed,
        "rows_before",
        "rows_after",
        "close_sum",
        "last_loaded_at",
        "files_before",
        "files_after",
    )


def _make_dedup_transform(num_files: int) -> Transform:
    def deduplicate(df: DataFrame) -> DataFrame:
        # Duplicates are rare, so deduplicating before this shuffle would hold whole files in memory.
        repartitioned = df.drop("delivery").repartition(
            max(
                count_required_partitions(df.count()), get_parallelism(df.sparkSession)
            ),
            "record_id",
        )
        return repartitioned.distinct().repartition(num_files, "record_id")

    return deduplicate


def _compute_file_stats(df: DataFrame, suffix: str, *extra_aggs) -> DataFrame:
    counts = F.count("*").alias(f"rows_{suffix}"), F.count_distinct("file").alias(
        f"files_{suffix}"
    )
    return (
        df.withColumn("file", F.input_file_name())
        .groupBy("run_date")
        .agg(*counts, *extra_aggs)
    )
