"""Pairwise comparison within groups, without materialising a row per pair.

A group's comparisons form a matrix of query members by candidate members. It is split into tiles of
bounded size, and each tile is one matrix product in a task that emits only its results. A small
group is a single tile, while a skewed group with a third of the table is spread across the cluster.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import broadcast_if_small


def compare_in_tiles(
    members: DataFrame,
    group_col: str,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    result_schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call `compare_fn(queries, candidates)` per tile, covering each query-candidate pair in a group exactly once.

    `members` must have the columns `group_col` and `symbol`, and the flags `asks` (query) and `answers`
    (candidate). It is read twice. Each side of a tile has at most about `tile_rows` members.
    """
    grid_sizes = members.groupBy(group_col).agg(
        F.ceil(F.count_if("asks") / tile_rows).alias("rows"),
        F.ceil(F.count_if("answers") / tile_rows).alias("columns"),
    )

    # Tiles are numbered in row-major order. A query is replicated along one grid row, a candidate along one column.
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    row_index = F.pmod(F.xxhash64("symbol"), num_rows)
    col_index = F.pmod(F.xxhash64("symbol"), num_cols)
    row_start = row_index * num_cols
    row_end = (row_index + 1) * num_cols - 1
    query_tiles = F.when(F.col("asks"), F.sequence(row_start, row_end)).otherwise(
        F.array()
    )
    candidate_tiles = F.when(
        F.col("answers"), F.sequence(col_index, num_rows * num_cols - 1, num_cols)
    ).otherwise(F.array())
    role_flags = {
        "asks": F.col("asks") & F.col("tile").between(row_start, row_end),
        "answers": F.col("answers") & (F.pmod("tile", num_cols) == col_index),
    }
    tiled = (
        members.join(
            broadcast_if_small(grid_sizes.filter("rows > 0 AND columns > 0")), group_col
        )
        .withColumn("tile", F.explode(F.array_union(query_tiles, candidate_tiles)))
        .withColumns(role_flags)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(tile.filter(tile["asks"]), tile.filter(tile["answers"]))

    return (
        tiled.select(*members.columns, "tile")
        .groupBy(group_col, "tile")
        .applyInArrow(compare_tile, result_schema)
    )
