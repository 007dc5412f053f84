"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each level merges every node into one of its neighbours, removing a constant fraction of the
nodes. The number of levels is therefore logarithmic, even for a path graph.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.storage.scratch import materialise

MAX_EDGES_PER_TASK = 200_000

_EDGE_COLUMNS = ("source", "target")


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return a `component` label for each `node` in an undirected edge list (`source`, `target`).

    The graph is contracted until the remaining edges fit in a single task.
    """
    edges = materialise(edges)
    if edges.count() <= max_edges_per_task:
        node_type = edges.schema["source"].dataType.simpleString()
        return edges.groupBy().applyInArrow(
            _label_nodes, f"node {node_type}, component {node_type}"
        )

    # Each node's representative is the node with the lowest hash among itself and its neighbours.
    priorities = [
        F.struct(F.xxhash64(endpoint, F.lit(level)), F.col(endpoint).alias("node"))
        for endpoint in _EDGE_COLUMNS
    ]
    candidates_df = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
        F.least(*priorities).alias("lot"),
    )
    representatives_df = materialise(
        candidates_df.groupBy("node").agg(F.min("lot")["node"].alias("leader"))
    )

    contracted_df = edges
    for endpoint in _EDGE_COLUMNS:
        joined_df = contracted_df.join(
            representatives_df.withColumnRenamed("node", endpoint), endpoint
        )
        contracted_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    contracted_df = contracted_df.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    components_df = connected_components(
        contracted_df.distinct(), max_edges_per_task, level + 1
    )
    return representatives_df.join(
        components_df.withColumnRenamed("node", "leader"), "leader", "left"
    ).selectExpr("node", "coalesce(component, leader) AS component")


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_nodes(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    roots = find_component_roots(len(nodes), *np.split(endpoints.indices.to_numpy(), 2))
    return pa.table({"node": nodes, "component": nodes.take(roots)})
