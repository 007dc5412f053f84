"""Market-wide similarity search on symbol profiles: nearest neighbours and co-movement clusters."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.analytics.profiles import compute_principal_axes
from barhouse.operators.cells import (
    MIN_CLUSTER_ROWS,
    build_cluster_members,
    compute_cluster_radii,
    compute_correlations,
    sample_profiles,
    fit_centroids,
    assign_clusters,
    normalise_profiles,
)
from barhouse.operators.components import connected_components, find_component_roots
from barhouse.operators.joins import with_group_aggregates
from barhouse.operators.tiles import compare_in_tiles
from barhouse.sources.tables import create_small_dataframe
from barhouse.storage.scratch import materialise

TILE_ROWS = 2048

_CANDIDATE_SCHEMA = "symbol STRING, neighbour STRING, correlation DOUBLE"
_EDGE_SUMMARY_SCHEMA = "symbol STRING, root STRING, links BIGINT"
_CLUSTER_SCHEMA = "symbol STRING, cluster STRING, cluster_size BIGINT, links BIGINT"


def find_similar_symbols(
    profiles: DataFrame,
    num_neighbours: int = 5,
    recall: float = 0.96,
    calibration_size: int = 500,
    min_cell_rows: int = MIN_CLUSTER_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by correlation. The reported correlations are exact.

    Symbols are partitioned into cells by nearest centroid, and each symbol probes only its nearest
    cells. The probe count depends on the data, so it is calibrated: a full scan finds the exact
    neighbours of `calibration_size` symbols, and enough cells are probed to reach the target `recall`.
    """
    num_symbols = profiles.count()
    if num_symbols < 2:
        return _select_top_k(
            create_small_dataframe(profiles.sparkSession, [], _CANDIDATE_SCHEMA),
            num_neighbours,
        )
    centres = fit_centroids(profiles, num_symbols, min_cell_rows)
    sample = sample_profiles(profiles, num_symbols, calibration_size, seed=2)
    num_probes = _calibrate_probe_count(
        profiles, sample, centres, num_neighbours, recall
    )
    # The sample is a subset of the profiles, so its counts are lower bounds on the cell sizes.
    min_cell_sizes = np.bincount(
        (normalise_profiles(sample) @ centres.T).argmax(axis=1), minlength=len(centres)
    )

    def select_nearest_cells(nearness: np.ndarray, _centres: np.ndarray) -> np.ndarray:
        order = np.argsort(-nearness, axis=1, kind="stable")
        prior_candidates = min_cell_sizes[order].cumsum(axis=1) - min_cell_sizes[order]
        probe_mask = np.zeros(nearness.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            (np.arange(order.shape[1]) < num_probes)
            | (prior_candidates <= num_neighbours),
            axis=1,
        )
        return probe_mask

    assigned = materialise(assign_clusters(profiles, centres, select_nearest_cells))
    # Symbols with identical profiles are equally good neighbours, so k + 1 candidates per profile are enough.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("symbol")
    )
    candidates = assigned.withColumn("copy_number", duplicate_rank).filter(
        F.col("copy_number") <= num_neighbours + 1
    )
    members = build_cluster_members(assigned, candidates)
    compare = partial(_find_tile_candidates, count=num_neighbours)
    return _select_top_k(
        compare_in_tiles(members, "cell", compare, _CANDIDATE_SCHEMA, tile_rows),
        num_neighbours,
    )


def find_comovement_clusters(
    profiles: DataFrame,
    min_correlation: float = 0.8,
    min_cell_rows: int = TILE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster symbols into connected components, where an edge is a correlation of at least `min_correlation`.

    The result is exact. Identical profiles are deduplicated before comparison. Cells are pruned by
    geometric bounds, and pairs by a bound from their leading principal coordinates. The pair filter
    is cheap, but runs on nearly every pair when few cells are pruned.
    Each tile emits edge counts and a spanning forest instead of the full edge list.
    """
    unique_profiles = materialise(
        profiles.groupBy("profile").agg(
            F.min("symbol").alias("symbol"), F.count("*").alias("copies")
        )
    )
    num_profiles = unique_profiles.count()
    if not num_profiles:
        return create_small_dataframe(profiles.sparkSession, [], _CLUSTER_SCHEMA)
    centres = fit_centroids(unique_profiles, num_profiles, min_cell_rows)
    select_cells = partial(
        _find_cells_to_probe,
        radii=compute_cluster_radii(unique_profiles, centres),
        min_correlation=min_correlation,
    )
    assigned = materialise(assign_clusters(unique_profiles, centres, select_cells))
    compare = partial(
        _find_tile_components,
        axes=compute_principal_axes(unique_profiles),
        min_correlation=min_correlation,
    )
    edge_summary = materialise(
        compare_in_tiles(
            build_cluster_members(assigned, assigned),
            "cell",
            compare,
            _EDGE_SUMMARY_SCHEMA,
            tile_rows,
        )
    )

    edges = (
        edge_summary.filter("symbol <> root")
        .selectExpr("symbol AS source", "root AS target")
        .distinct()
    )
    partial_stats = (
        unique_profiles.selectExpr("symbol", "copies", "copies - 1 AS links")
        .unionByName(edge_summary.drop("root"), allowMissingColumns=True)
        .unionByName(
            connected_components(edges).withColumnRenamed("node", "symbol"),
            allowMissingColumns=True,
        )
    )
    node_stats = partial_stats.groupBy("symbol").agg(
        F.coalesce(F.max("component"), "symbol").alias("component"),
        *(F.sum(name).alias(name) for name in ("links", "copies")),
    )
    clustered = with_group_aggregates(
        materialise(node_stats),
        ["component"],
        "symbol",
        cluster=(F.min, "symbol"),
        cluster_size=(F.sum, "copies"),
    )
    profile_clusters = clustered.join(
        unique_profiles.select("symbol", "profile"), "symbol"
    ).drop("symbol")
    return profiles.join(profile_clusters, "profile").select(
        "symbol", "cluster", "cluster_size", "links"
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_correlation: float
) -> np.ndarray:
    """Return a mask of the row pairs whose correlation may reach `min_correlation`.

    Rows are unit vectors in principal coordinates. The contribution of their trailing halves to
    the correlation is bounded by the product of those halves' norms (Cauchy-Schwarz).
    """
    half = left.shape[1] // 2
    reduced = [
        np.column_stack([vectors[:, :half], np.linalg.norm(vectors[:, half:], axis=1)])
        for vectors in (left, right)
    ]
    return (
        reduced[0].astype(np.float32) @ reduced[1].T.astype(np.float32)
        >= min_correlation - 1e-4
    )


def _select_top_k(candidates: DataFrame, count: int, *extra_columns: str) -> DataFrame:
    by_correlation_desc = Window.partitionBy("symbol").orderBy(
        F.desc("correlation"), "neighbour"
    )
    ranked = candidates.withColumn("place", F.row_number().over(by_correlation_desc))
    return ranked.filter(F.col("place") <= count).select(
        "symbol", "place", "neighbour", "correlation", *extra_columns
    )


def _find_nearest_in_tile(
    asking: pa.Table, answering: pa.Table, count: int
) -> pa.Table:
    """Return the nearest candidates in `answering` for each query in `asking`, with their row indices.

    Takes the top `count + 1` and then drops self-matches, so a query may keep one extra neighbour.
    """
    scores = compute_correlations(asking, answering)
    k = min(count + 1, answering.num_rows)
    query_idx = np.repeat(np.arange(asking.num_rows), k)
    candidate_idx = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
    matches = pa.table(
        {
            "symbol": asking["symbol"].take(query_idx),
            "neighbour": answering["symbol"].take(candidate_idx),
            "correlation": scores[query_idx, candidate_idx],
            "asker": query_idx,
            "answerer": candidate_idx,
        }
    )
    return matches.filter(
        matches["symbol"].to_numpy() != matches["neighbour"].to_numpy()
    )


def _find_tile_candidates(
    asking: pa.Table, answering: pa.Table, count: int
) -> pa.Table:
    return _find_nearest_in_tile(asking, answering, count).drop_columns(
        ["asker", "answerer"]
    )


def _calibrate_probe_count(
    profiles: DataFrame,
    sample: pa.Table,
    centres: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Return the number of nearest cells to probe to reach the target `recall` on the sample."""
    broadcast = profiles.sparkSession.sparkContext.broadcast((sample, centres))

    def compute_probe_depths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries, centroids = broadcast.value
        cell_ranks = (
            np.argsort(
                -normalise_profiles(queries) @ centroids.T, axis=1, kind="stable"
            ).argsort(axis=1)
            + 1
        )
        for batch in batches:
            matches = _find_nearest_in_tile(queries, pa.table(batch), count)
            neighbour_cells = (
                normalise_profiles(batch)[matches["answerer"].to_numpy()] @ centroids.T
            ).argmax(axis=1)
            depths = cell_ranks[matches["asker"].to_numpy(), neighbour_cells]
            yield from matches.drop_columns(["asker", "answerer"]).append_column(
                "depth", [depths]
            ).to_batches()

    true_neighbours = _select_top_k(
        profiles.mapInArrow(compute_probe_depths, f"{_CANDIDATE_SCHEMA}, depth BIGINT"),
        count,
        "depth",
    )
    return int(
        true_neighbours.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY depth)"
        ).first()[0]
    )


def _find_cells_to_probe(
    nearness: np.ndarray, centres: np.ndarray, radii: np.ndarray, min_correlation: float
) -> np.ndarray:
    """Return a mask of each row's assigned cell and the higher-indexed cells that may contain a match.

    A cell's members lie beyond its boundary with the assigned cell and inside its radius, so both
    must be within the angular distance that `min_correlation` allows. Skipping lower-indexed cells
    ensures that each pair is compared only once.
    """
    assigned_cell = nearness.argmax(axis=1)
    similarity_margin = nearness.max(axis=1, keepdims=True) - nearness
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centres[assigned_cell] @ centres.T, 0)
    )
    probe_mask = (
        similarity_margin
        <= np.sqrt(1 - max(min_correlation, 0) ** 2) * centroid_distances + 1e-7
    )
    probe_mask &= (
        np.arccos(np.clip(nearness, -1, 1)) <= radii + np.arccos(min_correlation) + 1e-6
    )
    return probe_mask & (np.arange(len(centres)) >= assigned_cell[:, None])


def _find_tile_components(
    asking: pa.Table, answering: pa.Table, axes: np.ndarray, min_correlation: float
) -> pa.Table:
    """Return the edge count and connected-component `root` of each symbol that has edges in this tile."""
    combined = pa.concat_tables([asking, answering])
    points = normalise_profiles(combined) @ axes
    assigned_cell = combined["home"].to_numpy()
    duplicate_counts = combined["copies"].to_numpy()
    unique_symbols, ids = np.unique(combined["symbol"].to_numpy(), return_inverse=True)
    pairs = np.argwhere(
        find_candidate_pairs(*np.split(points, [asking.num_rows]), min_correlation)
    ) + [0, asking.num_rows]
    pairs = pairs[
        (assigned_cell[pairs[:, 0]] != assigned_cell[pairs[:, 1]])
        | (ids[pairs[:, 0]] < ids[pairs[:, 1]])
    ]
    correlations = [
        points[chunk].prod(axis=1).sum(axis=1)
        for chunk in np.array_split(pairs, len(pairs) // TILE_ROWS + 1)
    ]
    pairs = pairs[np.concatenate(correlations) >= min_correlation - 1e-12]

    edge_counts = np.bincount(
        ids[pairs].ravel(),
        duplicate_counts[pairs[:, ::-1]].ravel(),
        len(unique_symbols),
    ).astype(np.int64)
    symbols = pa.array(unique_symbols, pa.string())
    roots = symbols.take(find_component_roots(len(unique_symbols), *ids[pairs].T))
    return pa.table({"symbol": symbols, "root": roots, "links": edge_counts}).filter(
        edge_counts > 0
    )
