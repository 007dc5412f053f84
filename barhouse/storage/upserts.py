"""Merge existing and incoming rows in a single shuffle that also distributes them for writing.

A row's physical partition is the folder it is stored in, identified by `partition_columns`.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.tasks import get_parallelism, count_required_partitions
from barhouse.sources.tables import create_small_dataframe

# Takes a DataFrame, grouping columns and extra aggregates. Returns one row per group, including those aggregates.
Reducer = Callable[..., DataFrame]

_KEY_HASH_BUCKETS = 64


@dataclass
class PartitionSizes:
    """Incoming row counts per physical partition, and whether any key may have too many rows for one task."""

    rows: Counter = field(default_factory=Counter)
    has_hot_key: bool = False


def partition_name(partition_columns: list[str]) -> Column:
    """Return an expression for a row's physical partition name, such as 202506/3."""
    return F.concat_ws("/", *partition_columns).alias("part")


def part_sizes(
    df: DataFrame,
    partition_columns: list[str],
    batch_column: Column,
    keys: Sequence[str],
    weight: Column | int,
) -> dict[object, PartitionSizes]:
    """Compute partition sizes per batch, empty for batches with no rows. Hot key detection only considers `keys`."""
    row_count = F.sum(F.lit(weight)).alias("count")
    if keys:
        buckets_df = df.groupBy(
            batch_column.alias("batch"),
            *partition_columns,
            F.pmod(F.xxhash64(*keys), _KEY_HASH_BUCKETS)
        ).agg(row_count)
        counts_df = buckets_df.groupBy("batch", *partition_columns).agg(
            F.sum("count").alias("count"), F.max("count").alias("most")
        )
    else:
        counts_df = (
            df.groupBy(batch_column.alias("batch"), *partition_columns)
            .agg(row_count)
            .withColumn("most", F.lit(0))
        )
    sizes = defaultdict(PartitionSizes)
    for batch, partition, size, max_bucket_size in counts_df.select(
        "batch", partition_name(partition_columns), "count", "most"
    ).collect():
        sizes[batch].rows[partition] = size
        sizes[batch].has_hot_key |= count_required_partitions(max_bucket_size) > 1
    return sizes


def repartition_for_upsert(
    df: DataFrame, partition_columns: list[str], keys: list[str], sizes: Counter
) -> DataFrame:
    """Repartition by a new `cell` column: one cell per physical partition, with large ones split by key hash."""
    layout, num_cells = [], 0
    for partition, size in sizes.most_common():
        layout.append(
            {
                "part": partition,
                "first_cell": num_cells,
                "cells": count_required_partitions(size),
            }
        )
        num_cells += count_required_partitions(size)
    layout_df = create_small_dataframe(
        df.sparkSession, layout, "part STRING, first_cell INT, cells INT"
    )
    cell_id = F.col("first_cell") + F.pmod(F.hash(*keys), F.col("cells"))
    joined_df = df.select("*", partition_name(partition_columns)).join(
        F.broadcast(layout_df), "part"
    )
    num_tasks = min(
        num_cells,
        max(count_required_partitions(sizes.total()), get_parallelism(df.sparkSession)),
    )
    return joined_df.select(*df.columns, cell_id.alias("cell")).repartitionById(
        num_tasks, "cell"
    )


def combined(
    df: DataFrame, keys: list[str], values: Column, reducer: Reducer
) -> DataFrame:
    """Aggregate each key with `reducer`. `is_new` is null when the resulting `values` match the existing row."""
    existing_values = F.first(
        F.when(F.col("is_stored"), values), ignorenulls=True
    ).alias("before")
    return reducer(df, keys, existing_values).withColumn("is_new", _is_new(values))


def upsert_rows(df: DataFrame, keys: list[str], values: Column) -> DataFrame:
    """Return each key's new or changed incoming rows or, if there are none, its existing rows with a null `is_new`."""
    key_window = Window.partitionBy(*keys)
    is_stored = F.col("is_stored")
    return (
        df.withColumn(
            "before",
            F.first(F.when(is_stored, values), ignorenulls=True).over(key_window),
        )
        .withColumn("is_new", F.when(~is_stored, _is_new(values)))
        .drop("before")
        .withColumn("changes", F.count("is_new").over(key_window))
        .filter("is_new IS NOT NULL OR (is_stored AND changes = 0)")
    )


def _is_new(values: Column) -> Column:
    return F.when(~F.equal_null("before", values), F.isnull("before"))
