"""Cluster symbols into segments by price level, liquidity, volatility and win rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import is_up_bar
from barhouse.operators.bars import log_return
from barhouse.storage.scratch import materialise
from barhouse.storage.warehouse import Warehouse

SEGMENT_MODEL = "models/segments"

SEGMENT_FEATURES = ("log_close", "log_volume", "typical_move", "up_share")

_KMEANS_RESTARTS = 10


def compute_symbol_features(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Compute features for each symbol with at least `min_bars` bars, using medians for robustness to bad ticks."""
    return (
        bars.withColumn("move", F.abs(log_return()))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.ln(F.median(F.col("close_price").cast("DOUBLE"))).alias("log_close"),
            F.ln(F.median(F.col("volume").cast("DOUBLE"))).alias("log_volume"),
            F.median("move").alias("typical_move"),
            (F.count_if(is_up_bar()) / F.count("*")).alias("up_share"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def segment_symbols(
    warehouse: Warehouse, bars: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Fit and save the segmentation model, and return each symbol's features and `segment`."""
    features_df = materialise(compute_symbol_features(bars))
    fit_segments(warehouse, features_df, num_segments)
    return assign_segments(warehouse, features_df)


def fit_segments(
    warehouse: Warehouse, features_df: DataFrame, num_segments: int
) -> None:
    """Fit k-means on the standardised features, and save the scaling parameters and centroids."""
    scaling = (
        features_df.agg(
            *(_mean_and_stddev(name).alias(name) for name in SEGMENT_FEATURES)
        )
        .first()
        .asDict(recursive=True)
    )
    vectors = features_df.select(
        array_to_vector(F.array(*_standardise_features(scaling))).alias("features")
    )
    max_clusters = (
        features_df.select(*SEGMENT_FEATURES).distinct().limit(num_segments).count()
    )
    centroids = []
    # An initialisation can leave a cluster empty. If so, retry with another seed.
    for seed in range(_KMEANS_RESTARTS):
        if len(centroids) >= max_clusters:
            break
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        centroids = [
            centroid.tolist()
            for index, centroid in enumerate(model.clusterCenters())
            if cluster_sizes[index]
        ]
    warehouse.document(SEGMENT_MODEL).save(
        {"scaling": scaling, "means": sorted(centroids)}
    )


def assign_segments(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add a `segment` column with the index of the saved model's nearest centroid."""
    model = warehouse.document(SEGMENT_MODEL).load()
    if not model:
        raise FileNotFoundError("The segments have not been learnt.")
    scaled = _standardise_features(model["scaling"])
    squared_distances = [
        sum((x - c) ** 2 for x, c in zip(scaled, centroid, strict=True))
        for centroid in model["means"]
    ]
    nearest = F.array_position("distances", F.array_min("distances")).cast("INT") - 1
    with_distances = features_df.withColumn(
        "distances", F.array(*squared_distances).cast("ARRAY<DOUBLE>")
    )
    return with_distances.withColumn("segment", nearest).drop("distances")


def _mean_and_stddev(feature: str) -> Column:
    stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(
        0.0
    )
    return F.struct(
        F.zeroifnull(F.avg(feature)).alias("mean"), stddev.alias("deviation")
    )


def _standardise_features(scaling: dict[str, dict]) -> list[Column]:
    """Return the standardised feature columns. Zero-variance features become 0."""
    return [
        (
            (F.col(feature) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else F.lit(0.0)
        )
        for feature, stats in scaling.items()
    ]
