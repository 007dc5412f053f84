"""Join helpers that handle null keys, skewed keys and inputs of unknown size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.storage.scratch import materialise

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 4096

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    Larger inputs use a shuffle join, where Spark splits skewed partitions. Adaptive query execution
    would also detect a small input, but only after shuffling the other side of the join.
    """
    materialised_df = materialise(df)
    return (
        F.broadcast(materialised_df)
        if materialised_df.count() <= MAX_BROADCAST_ROWS
        else materialised_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null join keys match each other."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group into one task.

    Groups are salted by the `row_id` column, so only one partial aggregate per salt bucket is merged.
    `df` is scanned twice.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(row_id), NUM_SALT_BUCKETS))
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return null_safe_join(salted_df, merged_df, [*keys, "salt"]).drop("salt")
