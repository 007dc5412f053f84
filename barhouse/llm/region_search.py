"""Exhaustive search of LSH forest regions that still contain multiple connected components.

Nodes that share too few shingles with other components are pruned first. The rest are compared on
their full shingle sets in bounded-size tiles, skipping comparisons within the largest component.
No connection is missed, and the cost is the region size times the number of remaining near misses.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.lookups import skew_safe_left_join
from barhouse.llm.shingles import (
    MULTIPLE_OWNERS,
    SimilarityConfig,
    compute_intersection_sizes,
    find_shingle_owners,
)
from barhouse.llm.texts import lengths_to_offsets
from barhouse.operators.components import find_component_roots
from barhouse.operators.joins import broadcast_if_small
from barhouse.storage.scratch import materialise

MAX_BLOCK_NODES = 512


def find_region_edges(
    members: DataFrame, shingle_sets: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Find edges (`source`, `target`) connecting all components that share a near-duplicate pair within a region.

    `members` has `region`, `node`, `size` and `component` columns. `shingle_sets` has each node's `shingles`.
    """
    members = materialise(
        _assign_search_areas(
            members.select("region", "node", "size", "component"), nearness
        )
    )
    if not (large_area_members := members.filter("crowded")).isEmpty():
        members = materialise(
            members.filter("NOT crowded").unionByName(
                _filter_candidate_members(large_area_members, shingle_sets, nearness)
            )
        )
    tiles = _tiles(members, nearness)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        sizes = pc.list_value_length(shingles).to_numpy()
        intersection_sizes = compute_intersection_sizes(shingles)
        labels, label_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        sources, targets = np.nonzero(
            nearness.reached(
                intersection_sizes, sizes[:, None] - intersection_sizes + sizes
            )
        )
        roots = labels[
            find_component_roots(
                len(labels), label_indices[sources], label_indices[targets]
            )
        ]
        return pa.table({"source": labels, "target": roots}).filter(labels != roots)

    # Assign each area's tiles to partitions round-robin, so that even a few expensive tiles are spread evenly.
    num_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = F.pmod(F.hash("area") + F.col("tile"), num_partitions).cast("INT")
    partitioned = (
        tiles.join(shingle_sets, "node")
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return partitioned.groupBy("task", "area", "tile").applyInArrow(
        find_tile_edges, "source BIGINT, target BIGINT"
    )


def _assign_search_areas(members: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return the members of multi-component regions, each assigned to a search `area`.

    A near-duplicate cluster forms roughly the same region in every tree. Regions with the same largest
    component (`hub`) are merged into one area if that shuffles fewer shingle sets to tiles. An area is
    flagged as `crowded` if it needs more than one tile.
    """
    num_nodes = F.col("nodes")
    num_non_hub = F.col("others")
    tiles_per_node = 1 + num_non_hub / nearness.block_nodes
    component_sizes = members.groupBy("region", "component").count()
    region_stats = component_sizes.groupBy("region").agg(
        F.max(F.struct("count", "component"))["component"].alias("hub"),
        F.sum("count").alias("nodes"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    members = materialise(
        members.join(materialise(region_stats.filter(num_non_hub > 0)), "region")
    )

    node_costs = members.groupBy("hub", "node", "component").agg(
        F.sum(tiles_per_node).alias("sent")
    )
    hub_stats = node_costs.groupBy("hub").agg(
        F.count("*").alias("nodes"),
        F.count_if(F.col("component") != F.col("hub")).alias("others"),
        F.sum("sent").alias("sent"),
    )
    merged_areas = hub_stats.filter(num_nodes * tiles_per_node < F.col("sent")).select(
        "hub", num_nodes.alias("united_nodes")
    )
    area = (
        F.when(F.isnull("united_nodes"), F.col("region"))
        .otherwise(F.col("hub"))
        .alias("area")
    )
    is_large_area = (
        F.coalesce("united_nodes", num_nodes) > 2 * nearness.block_nodes
    ).alias("crowded")
    return (
        skew_safe_left_join(members, merged_areas, "hub", "node")
        .select(area, is_large_area, "node", "size", "component")
        .distinct()
    )


def _filter_candidate_members(
    members: DataFrame, shingle_sets: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Prune members that cannot match another component, such as pages that share only a footer.

    The upper bound on Jaccard similarity assumes that a single set contains every shingle the node
    shares with other components, and is as small as the smallest set in the area.
    """
    nodes = broadcast_if_small(members.select("node", "size", "component").distinct())
    num_partitions = ceil(nodes.agg(F.sum("size")).first()[0] / nearness.block_shingles)
    num_partitions = max(
        num_partitions, shingle_sets.sparkSession.sparkContext.defaultParallelism
    )
    with_counts = members.join(
        _count_shared_shingles(shingle_sets.join(nodes, "node"), num_partitions), "node"
    )

    size, num_shared = F.col("size"), F.col("shared")
    candidates = materialise(with_counts.filter(nearness.reached(num_shared, size)))
    with_min_size = skew_safe_left_join(
        candidates,
        candidates.groupBy("area").agg(F.min(size).alias("smallest")),
        "area",
        "node",
    )
    return with_min_size.filter(
        nearness.reached(num_shared, size + F.col("smallest") - num_shared)
    ).select(*members.columns)


def _count_shared_shingles(shingle_sets: DataFrame, num_partitions: int) -> DataFrame:
    """For each `node`, count how many of its `shingles` are `shared` with another `component`.

    Each node partition sends its distinct shingles, packed into arrays, to their hash buckets, which
    return the shared ones. A shingle is sent at most once per partition, regardless of its frequency.
    """

    def build_requests(partition: pa.Table) -> pa.Table:
        shingle_lists = partition["shingles"].combine_chunks()
        components = partition["component"].take(pc.list_parent_indices(shingle_lists))
        shingles, owners = find_shingle_owners(
            shingle_lists.flatten().to_numpy(), components.to_numpy()
        )
        order = np.argsort(shingles % num_partitions)
        buckets, counts = np.unique(shingles % num_partitions, return_counts=True)
        packed = [
            pa.ListArray.from_arrays(lengths_to_offsets(counts), values[order])
            for values in (shingles, owners)
        ]
        requester_ids = pa.repeat(partition["part"][0], len(buckets))
        return pa.table(
            [requester_ids, buckets, *packed], ["asker", "range", "asked", "owners"]
        )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        shingle_lists = requests["asked"].combine_chunks()
        requested = shingle_lists.flatten().to_numpy()
        shingles, owners = find_shingle_owners(
            requested, pc.list_flatten(requests["owners"]).to_numpy()
        )
        is_shared = owners[np.searchsorted(shingles, requested)] == MULTIPLE_OWNERS
        offsets = lengths_to_offsets(is_shared)[
            lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
        ]
        return pa.table(
            {
                "asker": requests["asker"],
                "shared": pa.ListArray.from_arrays(offsets, requested[is_shared]),
            }
        )

    def count_shared(partition: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_lists = partition["shingles"].combine_chunks()
        row_indices = pc.list_parent_indices(shingle_lists).filter(
            pc.is_in(shingle_lists.flatten(), pc.list_flatten(responses["shared"]))
        )
        return pa.table(
            {
                "node": partition["node"],
                "shared": np.bincount(row_indices.to_numpy(), minlength=len(partition)),
            }
        )

    by_partition = materialise(
        shingle_sets.withColumn("part", F.pmod(F.xxhash64("node"), num_partitions))
    ).groupBy("part")
    requests = by_partition.applyInArrow(
        build_requests,
        "asker BIGINT, range BIGINT, asked ARRAY<BIGINT>, owners ARRAY<BIGINT>",
    )
    responses = requests.groupBy("range").applyInArrow(
        resolve_requests, "asker BIGINT, shared ARRAY<BIGINT>"
    )
    return by_partition.cogroup(responses.groupBy("asker")).applyInArrow(
        count_shared, "node BIGINT, shared BIGINT"
    )


def _tiles(members: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Hash each area's members into blocks and replicate them to every `tile` (block pair) that needs them.

    Members outside the largest component fill the first (`outer`) blocks, which are paired with every other
    block. The largest component's (`inner`) blocks are paired only with outer blocks. Block size grows with the area.
    """
    component_sizes = members.groupBy("area", "component").agg(
        F.count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    largest = F.max(F.struct("nodes", "shingles", "component"))
    nodes_per_block = F.greatest(
        F.least(2 * F.sqrt(F.sum("nodes")), F.lit(MAX_BLOCK_NODES)),
        F.lit(nearness.block_nodes),
    )

    def compute_num_blocks(num_nodes: Column, num_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(
                num_nodes / nodes_per_block, num_shingles / nearness.block_shingles
            )
        )

    layouts = component_sizes.groupBy("area").agg(
        largest["component"].alias("largest"),
        compute_num_blocks(largest["nodes"], largest["shingles"]).alias("inner"),
        compute_num_blocks(
            F.sum("nodes") - largest["nodes"], F.sum("shingles") - largest["shingles"]
        ).alias("outer"),
    )
    node_hash = F.xxhash64("node")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_largest = F.col("component") == F.col("largest")
    replicated = members.join(
        materialise(layouts.filter(num_outer > 0)), "area"
    ).select(
        "*",
        F.when(in_largest, num_outer + F.pmod(node_hash, num_inner))
        .otherwise(F.pmod(node_hash, num_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1,
            )
        ).alias("other"),
    )
    tile_id = (
        F.least("block", "other") * (num_outer + num_inner)
        + F.greatest("block", "other")
    ).alias("tile")
    return replicated.filter("block <> other").select(
        "area", tile_id, "node", "component"
    )
