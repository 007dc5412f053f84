"""Partition sizing by row count, to keep per-task memory bounded as the data grows.

Adaptive query execution sizes tasks by compressed shuffle bytes. Bars compress so well that a task
would receive millions of them and hold them all in each of its sorts.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 300_000


def count_required_partitions(rows: int) -> int:
    """Return the number of partitions needed for the given row count."""
    return ceil(rows / ROWS_PER_TASK)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that run concurrently."""
    return spark.sparkContext.defaultParallelism


def exceeds_parallelism(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count requires more tasks than can run concurrently."""
    return count_required_partitions(rows) > get_parallelism(spark)


def repartition_by_row_count(
    df: DataFrame, rows: int, *keys: str | Column
) -> DataFrame:
    """Repartition a DataFrame of at most `rows` rows by `keys`. Windows and aggregations on them reuse the shuffle.

    A DataFrame too small to fill every core is left to Spark's own partitioning.
    """
    return (
        df.repartition(count_required_partitions(rows), *keys)
        if exceeds_parallelism(df.sparkSession, rows)
        else df
    )
