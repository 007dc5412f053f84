"""Row numbering and window functions for skewed groups that are too large for one task.

A Spark window sorts each group in a single task, and adaptive query execution does not split it. These
operators produce the same results while bounding the number of rows per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.prices import integer_divide
from barhouse.functions.windows import unbounded_frame, cumulative_frame
from barhouse.operators.joins import broadcast_if_small, null_safe_join
from barhouse.operators.tasks import repartition_by_row_count
from barhouse.storage.scratch import materialise

# About two centuries of trading days, so only duplicates can make a symbol this large.
MAX_GROUP_ROWS = 50_000

# Adds window columns, given a DataFrame, a window spec and that window's partition columns.
WindowTransform = Callable[[DataFrame, WindowSpec, Sequence[str]], DataFrame]


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the 1-based row number within each group as `position`, and the group size as `group_rows`.

    Rows are range-partitioned and sorted, and each partition is offset by the row counts of the
    preceding partitions. `order_by` must be unique within each group.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range partition boundaries are sampled, so materialise the result before counting.
    index_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialise(sorted_df.withColumns(index_columns))

    by_partition = indexed_df.groupBy(*keys, "slice")
    partition_stats_df = by_partition.agg(
        F.count("*").alias("slice_rows"), F.max("serial").alias("last_serial")
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    offsets_df = partition_stats_df.select(
        *keys,
        "slice",
        (
            F.sum("slice_rows").over(cumulative_frame(window)) - F.col("last_serial")
        ).alias("offset"),
        F.sum("slice_rows").over(unbounded_frame(window)).alias("group_rows"),
    )
    joined_df = null_safe_join(
        indexed_df, broadcast_if_small(offsets_df), [*keys, "slice"]
    )
    return joined_df.withColumn("position", F.col("serial") + F.col("offset")).drop(
        *index_columns, "offset"
    )


@dataclass(frozen=True)
class WindowRunner:
    """Applies window functions to groups that each fit in a single task."""

    keys: Sequence[str]

    def window(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        transform: WindowTransform,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply `transform`, which may read at most `before` preceding and `after` following rows.

        Its input includes the `position` and `group_rows` columns.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        position_columns = {
            "position": F.row_number().over(window),
            "group_rows": F.count("*").over(unbounded_frame(window)),
        }
        return transform(df.withColumns(position_columns), window, self.keys)


@dataclass(frozen=True)
class SplitWindowRunner(WindowRunner):
    """Applies window functions to blocks of a group, replicating the overlapping rows that each block needs."""

    block_rows: int

    def window(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        transform: WindowTransform,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        # Materialised row IDs let even exact duplicates be split, and keep the split stable across task retries.
        with_ids_df = materialise(
            df.withColumn("row_id", F.monotonically_increasing_id())
        )
        numbered_df = with_row_numbers(
            with_ids_df, self.keys, [*order_by, "row_id"]
        ).drop("row_id")

        position = F.col("position")
        first_dependent = F.greatest(position - after, F.lit(1))
        last_dependent = F.least(position + before, "group_rows")
        blocks_df = numbered_df.withColumn(
            "block",
            F.explode(
                F.sequence(self._block(first_dependent), self._block(last_dependent))
            ),
        )
        block_keys = [*self.keys, "block"]
        windowed_df = transform(
            blocks_df, Window.partitionBy(*block_keys).orderBy("position"), block_keys
        )
        return windowed_df.filter(F.col("block") == self._block(position)).drop("block")

    def _block(self, position: Column) -> Column:
        return integer_divide(position - 1, self.block_rows)


def run_skew_aware_windows(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[DataFrame, WindowRunner], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `transform`, using split windows for groups over `max_group_rows` and standard windows for the rest.

    `keys` must be non-null. Skew detection costs one count by the first key. Further keys are counted
    only within groups that are already skewed on the preceding keys.
    """
    skewed_df = df
    row_count = 0
    is_skewed = F.col("count") > max_group_rows
    for prefix_length in range(1, len(keys) + 1):
        group_sizes_df = skewed_df.groupBy(*keys[:prefix_length]).count()
        candidate_row_count, skewed_group_count = group_sizes_df.agg(
            F.zeroifnull(F.sum("count")), F.count_if(is_skewed)
        ).first()
        row_count = max(row_count, candidate_row_count)
        if not skewed_group_count:
            return transform(
                repartition_by_row_count(df, row_count, *keys), WindowRunner(keys)
            )
        skewed_keys_df = broadcast_if_small(
            group_sizes_df.filter(is_skewed).drop("count")
        )
        skewed_df = df.join(skewed_keys_df, keys[:prefix_length], "left_semi")
    unskewed_result_df = transform(
        repartition_by_row_count(
            df.join(skewed_keys_df, keys, "left_anti"), row_count, *keys
        ),
        WindowRunner(keys),
    )
    return unskewed_result_df.unionByName(
        transform(skewed_df, SplitWindowRunner(keys, max_group_rows))
    )
