"""Read directory trees with large numbers of small files, on the file systems that `storage.objects` writes to.

Spark's file sources hold the entire listing on the driver and assign only a few dozen small files to
each task. Here, tasks list directories breadth-first, and each task then reads thousands of files.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.json_values import to_utc_ntz
from barhouse.operators.tasks import get_parallelism
from barhouse.sources.tables import create_small_dataframe
from barhouse.storage import objects
from barhouse.storage.files import Folder
from barhouse.storage.scratch import materialise

ENTRIES_PER_TASK = 5000
BYTES_PER_TASK = 1 << 25

_BATCH_BYTES = 1 << 22
_ENTRY_COLUMNS = "object_key STRING, millis BIGINT, size BIGINT, is_file BOOLEAN"


def walk_objects(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Return the same rows as `read_objects` for a folder under `root`, or no rows if the folder is missing."""
    uri = Folder(spark, root).uri
    location = objects.to_arrow_location(uri)
    files_df = _list_files_recursively(spark, location, folder)
    is_large = F.col("size") > objects.MAX_BODY_BYTES
    num_files, total_bytes = (
        files_df.filter(~is_large)
        .agg(F.count("*"), F.zeroifnull(F.sum("size")))
        .first()
    )
    repartitioned_df = files_df.filter(~is_large).repartition(
        _count_required_tasks(spark, num_files, total_bytes)
    )
    small_files_df = repartitioned_df.mapInArrow(
        partial(_read, location), f"{_ENTRY_COLUMNS}, content BINARY"
    )

    metadata = "object_key", F.when(
        F.col("size") > 0, to_utc_ntz(F.timestamp_millis("millis"))
    ).alias("landed_at")
    large_files_df = files_df.filter(is_large).select(
        *metadata, F.concat(F.lit(f"{uri}/"), "object_key").alias("path")
    )
    bodies_df = small_files_df.select(
        *metadata, F.col("content").cast("STRING").alias("body")
    )
    return bodies_df.unionByName(large_files_df, allowMissingColumns=True)


def _list_files_recursively(
    spark: SparkSession, location: str, folder: str
) -> DataFrame:
    folders_df = create_small_dataframe(
        spark, [{"object_key": folder}], "object_key STRING"
    )
    num_folders = 1
    listings = []
    while num_folders:
        repartitioned_df = folders_df.repartition(
            _count_required_tasks(spark, num_folders)
        )
        listings.append(
            materialise(
                repartitioned_df.mapInArrow(
                    partial(_list_entries, location), _ENTRY_COLUMNS
                )
            )
        )
        folders_df = listings[-1].filter("NOT is_file")
        num_folders = folders_df.count()
    return reduce(DataFrame.unionByName, listings).filter("is_file")


def _count_required_tasks(
    spark: SparkSession, num_entries: int, total_bytes: int = 0
) -> int:
    return max(
        min(num_entries, get_parallelism(spark)),
        ceil(num_entries / ENTRIES_PER_TASK),
        ceil(total_bytes / BYTES_PER_TASK),
        1,
    )


def _list_entries(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(location)
    for batch in batches:
        entries = [
            (
                f"{folder}/{entry.base_name}",
                (entry.mtime_ns or 0) // 1_000_000,
                entry.size or 0,
                entry.is_file,
            )
            for folder in batch["object_key"].to_pylist()
            for entry in fs.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            if not entry.base_name.startswith((".", "_"))
        ]
        if entries:
            yield pa.record_batch(
                list(zip(*entries, strict=True)),
                ["object_key", "millis", "size", "is_file"],
            )


def _read(location: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(location)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, key in enumerate(batch["object_key"].to_pylist(), 1):
            with fs.open_input_file(f"{base_path}/{key}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
