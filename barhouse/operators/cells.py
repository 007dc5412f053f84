"""Cluster return profiles so that similarity search can avoid a full scan.

Mean-centred, L2-normalised profiles lie on the unit sphere, where their dot product equals their correlation.
They are clustered around k-means centroids, as in an inverted file (IVF) index (Jégou et al. 2011).
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Below this size, shuffling a profile to a cluster costs more than comparing it with every member.
MIN_CLUSTER_ROWS = 256

_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024


def normalise_profiles(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the `profile` column as a matrix of mean-centred, L2-normalised rows. `batch` must not be empty."""
    matrix = np.stack(batch["profile"].to_numpy(zero_copy_only=False))
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_correlations(
    left: pa.Table | pa.RecordBatch, right: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Return the pairwise correlation matrix between the `left` and `right` profiles."""
    if not (left.num_rows and right.num_rows):
        return np.empty((left.num_rows, right.num_rows))
    return np.clip(normalise_profiles(left) @ normalise_profiles(right).T, -1, 1)


def sample_profiles(
    profiles_df: DataFrame, profile_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Return a deterministic, hash-based sample of up to `sample_size` profiles."""
    sample_key = F.xxhash64("symbol", F.lit(seed)) / 2.0**64 + 0.5
    return (
        profiles_df.filter(
            sample_key <= (2 * sample_size + 100) / max(profile_count, 1)
        )
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def fit_centroids(
    profiles_df: DataFrame, profile_count: int, min_cluster_rows: int = MIN_CLUSTER_ROWS
) -> np.ndarray:
    """Fit at most ceil(sqrt(`profile_count`)) centroids to all profiles, about 25 MB for a billion symbols."""
    num_clusters = math.ceil(
        profile_count / max(min_cluster_rows, math.sqrt(profile_count))
    )
    if num_clusters == 1:
        return normalise_profiles(
            sample_profiles(profiles_df, profile_count, 1, seed=1)
        )
    mean = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / F.array_size(
        "profile"
    )
    with_mean_df = profiles_df.withColumn("mean", mean)
    features_df = with_mean_df.select(
        array_to_vector(F.transform("profile", lambda x: x - F.col("mean"))).alias(
            "features"
        )
    )
    k_means = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=_KMEANS_ITERATIONS,
        seed=1,
    )
    centroids = np.stack(k_means.fit(features_df).clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def compute_cluster_radii(profiles_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's maximum angle between its centroid and a member. Empty clusters get a negative radius."""
    broadcast_centroids = profiles_df.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, correlations in _iter_centroid_correlations(
            batches, broadcast_centroids.value
        ):
            yield pa.record_batch(
                {
                    "home": correlations.argmax(axis=1),
                    "nearness": correlations.max(axis=1),
                }
            )

    assignments_df = profiles_df.select("profile").mapInArrow(
        find_nearest_centroids, "home BIGINT, nearness DOUBLE"
    )
    cluster_ids, min_correlations = (
        column.to_numpy()
        for column in assignments_df.groupBy("home").min("nearness").toArrow().columns
    )
    radii = np.full(len(centroids), -2 * math.pi)
    radii[cluster_ids] = np.arccos(np.clip(min_correlations, -1, 1))
    return radii


def assign_clusters(
    profiles_df: DataFrame,
    centroids: np.ndarray,
    select_probes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add each profile's nearest cluster as `home` and the clusters to probe as `visits`.

    `select_probes` takes the profile-centroid correlations and the centroids, and returns a mask of clusters to probe.
    """
    broadcast_centroids = profiles_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, correlations in _iter_centroid_correlations(
            batches, broadcast_centroids.value
        ):
            probe_mask = select_probes(correlations, broadcast_centroids.value)
            probe_ids = pa.ListArray.from_arrays(
                np.append(0, probe_mask.sum(axis=1).cumsum()), np.nonzero(probe_mask)[1]
            )
            yield chunk.append_column(
                "home", pa.array(correlations.argmax(axis=1))
            ).append_column("visits", probe_ids)

    output_schema = StructType(
        [*profiles_df.schema, *StructType.fromDDL("home BIGINT, visits ARRAY<BIGINT>")]
    )
    return profiles_df.mapInArrow(assign_batches, output_schema.toNullable())


def build_cluster_members(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Union query and candidate profiles, keyed by cluster (`cell`).

    Queries (`asks`) appear in every cluster they probe, and candidates (`answers`) only in their nearest cluster.
    """
    profile_columns = queries_df.drop("visits").columns
    probes_df = queries_df.selectExpr(
        "explode(visits) AS cell", *profile_columns, "true AS asks"
    )
    members_df = candidates_df.selectExpr(
        "home AS cell", *profile_columns, "false AS asks"
    )
    return probes_df.unionByName(members_df).withColumn("answers", ~F.col("asks"))


def _iter_centroid_correlations(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded chunks of profiles along with their correlations to every centroid."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            yield chunk, normalise_profiles(chunk) @ centroids.T
