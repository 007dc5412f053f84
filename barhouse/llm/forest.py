"""A sort-based LSH forest (Bawa, Condie and Ganesan 2005).

Each tree takes its labels from a different word offset in the signatures, and the sorted labels
represent its prefix tree. Nodes whose labels share the first word form a region (an LSH bucket). An
oversized region is split on one more MinHash value at a time, until its leaves are small or the label ends.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.shingles import VALUE_BITS, VALUES_PER_WORD


def compute_num_trees(similarity: float, miss_rate: float) -> int:
    """Return the number of trees that limits the false negative rate to `miss_rate` for sets of this similarity."""
    return (
        1
        if similarity == 1
        else ceil(log(miss_rate) / log(1 - similarity**VALUES_PER_WORD))
    )


def build_lsh_forest(nodes: DataFrame, num_trees: int, leaf_size: int) -> DataFrame:
    """Index `nodes` (`node`, `signature`), returning a row for each `region` that a node may share with others.

    `neighbour` is the smallest node id in the node's deepest subtree that contains a smaller id,
    and `depth` is the length of their common prefix. The smallest node id in a region has depth 0.
    """
    words = nodes.select(
        "node", "signature", F.posexplode("signature").alias("tree", "region")
    )
    labels = words.select(
        "region",
        F.col("signature")[(F.col("tree") + 1) % num_trees].alias("rest"),
        "node",
    )
    # All trees share one sort, since their labels differ. Range partitioning stays balanced even for identical labels.
    sorted_labels = labels.repartitionByRange(*labels.columns).sortWithinPartitions(
        *labels.columns
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _assign_regions(batch, leaf_size) for batch in batches if batch.num_rows
        )

    return sorted_labels.mapInArrow(
        process_partition, "region BIGINT, node BIGINT, neighbour BIGINT, depth BIGINT"
    )


def find_closest_neighbours(forest: DataFrame, max_neighbours: int) -> DataFrame:
    """Return the top `max_neighbours` neighbours of each `node`, by common prefix length summed over the trees."""
    pairs = (
        forest.filter(F.col("depth") > 0)
        .groupBy("node", "neighbour")
        .agg(F.sum("depth").alias("depth"))
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("depth"), "neighbour")
    )
    return (
        pairs.withColumn("place", rank)
        .filter(F.col("place") <= max_neighbours)
        .select("node", "neighbour")
    )


def _assign_regions(labels: pa.RecordBatch, leaf_size: int) -> pa.RecordBatch:
    """Compute the `build_lsh_forest` rows for one batch of sorted labels."""
    region, suffix, node = (column.to_numpy() for column in labels.columns)
    differing_bits = (suffix[1:] ^ suffix[:-1]).view(np.uint64)
    extra_depth = sum(
        differing_bits >> shift == 0 for shift in range(0, 64, VALUE_BITS)
    )
    common_prefix = (region[1:] == region[:-1]) * (VALUES_PER_WORD + extra_depth)

    neighbour = node.copy()
    depth = np.zeros_like(node)
    # The first and last regions may continue in other batches.
    is_shared = (region == region[0]) | (region == region[-1])
    needs_split = np.ones(len(node), bool)
    for level in range(VALUES_PER_WORD, 2 * VALUES_PER_WORD + 1):
        starts = np.flatnonzero(np.concatenate(([True], common_prefix < level)))
        sizes = np.diff(starts, append=len(node))
        min_node = np.repeat(np.minimum.reduceat(node, starts), sizes)
        update_mask = needs_split & (min_node < node)
        neighbour[update_mask], depth[update_mask] = min_node[update_mask], level
        is_shared |= np.repeat(sizes > 1, sizes)
        needs_split &= np.repeat(sizes > leaf_size, sizes)
    return pa.record_batch(
        {"region": region, "node": node, "neighbour": neighbour, "depth": depth}
    ).filter(is_shared)
