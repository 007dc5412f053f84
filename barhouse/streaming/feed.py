"""Read a feed in micro-batches and process them with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same ID and rows, so every write must be
idempotent. A write either merges using min and max aggregates, or records the batch ID in the same
commit as its rows and is skipped if that batch has already been committed.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barhouse.sources.tables import (
    SCHEMAS,
    InputTables,
    read_with_schema,
    read_table,
    table_path,
)
from barhouse.storage.scratch import materialise, new_scratch_path
from barhouse.storage.table import Table, TableSpec
from barhouse.storage.upserts import Reducer
from barhouse.storage.warehouse import Warehouse

REPLAY_BATCHES = 3

# Maximum folders per run date in a log table before the newest ones are compacted.
MAX_FOLDERS = 8
# Minimum versions retained per streaming table, giving in-flight readers time to finish.
KEPT_VERSIONS = 30


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files arriving in `folder`, using the declared schema of `table`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str | InputTables,
    table: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of approximately `batches` micro-batches.

    Batches consist of whole files, so a table with too few is first copied in full into smaller files.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if isinstance(data_dir, InputTables) or len(df.inputFiles()) < batches:
        folder = new_scratch_path(spark)
        num_files = batches * max(df.rdd.getNumPartitions(), 1)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            folder
        )
        df = read_with_schema(spark, folder, table)
    return read_feed(spark, folder, table, math.ceil(len(df.inputFiles()) / batches))


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    feed: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer checkpointed in the warehouse. The caller sets the trigger and starts it.

    The job periodically deletes old table versions that it has written since it started.
    """

    def process_and_vacuum(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % KEPT_VERSIONS == 0:
            for spec in list(warehouse.own_versions):
                warehouse.table(spec).free_space(KEPT_VERSIONS)

    writer = feed.writeStream.queryName(warehouse.view_prefix + name)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).foreachBatch(process_and_vacuum)


def process_available_batches(job: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def log_spec(name: str, columns: str) -> TableSpec:
    """Define an append-only log table partitioned by `run_date`, which `columns` must include."""
    return TableSpec(name, f"{columns}, batch_id BIGINT", ("run_date",))


def append_idempotently(log_table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch to a log table, unless it has already been committed."""
    if _is_new_batch(log_table, batch_id):
        log_table.append(df.withColumn("batch_id", F.lit(batch_id)), batch_id=batch_id)
        _compact_small_folders(log_table)


def merge_idempotently(
    target_table: Table, df: DataFrame, batch_id: int, keys: list[str], reducer: Reducer
) -> None:
    """Merge a batch into an aggregate table, unless it has already been committed."""
    if _is_new_batch(target_table, batch_id):
        target_table.upsert(df, keys, reducer, batch_id=batch_id)


def deduplicate_batch(
    log_table: Table, df: DataFrame, batch_id: int, id_column: str
) -> DataFrame:
    """Deduplicate by ID within the batch and against earlier batches in `log_table`, and materialise for reuse.

    Duplicates match on every column, so the lookup is limited to the batch's run dates and ID range,
    regardless of how much history the log holds.
    """
    run_dates, min_id, max_id = df.agg(
        F.collect_set("run_date"), F.min(id_column), F.max(id_column)
    ).first()
    seen_df = log_table.read(run_dates).filter(
        F.col(id_column).between(min_id, max_id) & (F.col("batch_id") < batch_id)
    )
    return materialise(
        df.dropDuplicates([id_column]).join(seen_df, id_column, "left_anti")
    )


def _compact_small_folders(log_table: Table) -> None:
    """Compact run dates with too many folders, starting at the first folder no larger than all newer ones combined.

    Each compaction roughly doubles the size of a row's folder, which limits write amplification.
    """
    for folders in log_table.folders_by_partition().values():
        if len(folders) > MAX_FOLDERS:
            sizes = [log_table.folder(folder).usage()[1] for folder in folders]
            start_index = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            log_table.rewrite(
                folders[start_index:],
                lambda df: df.hint("rebalance", F.col("run_date")),
            )


def _is_new_batch(table: Table, batch_id: int) -> bool:
    return table.notes().get("batch_id", -1) < batch_id
