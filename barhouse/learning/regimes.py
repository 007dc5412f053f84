"""Detect calm and turbulent market-wide regimes."""

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import clip
from barhouse.functions.windows import unbounded_frame, trailing_frame, trailing_mean
from barhouse.operators.sessions import compute_session_returns
from barhouse.storage.scratch import materialise
from barhouse.storage.warehouse import Warehouse

REGIME_MODEL = "models/regimes"

# Market stress indicators: large per-symbol moves, a large market-wide move, one-sided breadth and high volume.
STRESS_INDICATORS = {
    "move_size": "typical_move",
    "common_move": "abs(market_return)",
    "one_sidedness": "abs(breadth)",
    "activity": "relative_volume",
}

_RECENT_BARS = 60
_MAX_RETURN = 0.15
_MAX_VOLUME_LIFT = 2.0


def compute_session_statistics(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each session's mean return, mean absolute return, breadth (net share advancing) and relative volume."""
    with_volume_lift = bars.withColumn(
        "volume_lift", F.ln("volume") - trailing_mean(F.ln("volume"), _RECENT_BARS)
    )
    clipped_return = clip(F.col("log_return"), _MAX_RETURN)
    return (
        compute_session_returns(with_volume_lift, sessions)
        .groupBy(F.col("price_date").alias("session_date"))
        .agg(
            F.count("*").alias("symbols"),
            F.avg(clipped_return).alias("market_return"),
            F.avg(F.abs(clipped_return)).alias("typical_move"),
            F.avg(F.signum(clipped_return)).alias("breadth"),
            F.exp(F.avg(clip(F.col("volume_lift"), _MAX_VOLUME_LIFT))).alias(
                "relative_volume"
            ),
        )
    )


def detect_market_regimes(
    warehouse: Warehouse, bars: DataFrame, sessions: DataFrame, window_size: int = 5
) -> DataFrame:
    """Return each session's statistics, `turbulence_probability` and `regime` (calm or turbulent).

    Fits a two-component Gaussian mixture to the stress indicators, each smoothed over the last
    `window_size` sessions to avoid frequent regime switches. The component with the larger moves is
    labelled turbulent, and both are saved. If fewer than two sessions differ in smoothed move size,
    no model is fitted and the probability and regime are null.
    """
    statistics = compute_session_statistics(bars, sessions)
    features_df = materialise(_with_stress_features(statistics, window_size))
    probability = F.lit(None).cast("DOUBLE")
    if features_df.select(F.round("move_size", 12)).distinct().count() >= 2:
        model = GaussianMixture(k=2, seed=1, maxIter=50, tol=0.1).fit(features_df)
        components = [
            {
                "weight": weight,
                "mean": dict(
                    zip(STRESS_INDICATORS, gaussian.mean.tolist(), strict=True)
                ),
            }
            for weight, gaussian in zip(model.weights, model.gaussians, strict=True)
        ]
        calm, turbulent = sorted(
            range(2), key=lambda index: components[index]["mean"]["move_size"]
        )
        warehouse.document(REGIME_MODEL).save(
            {"calm": components[calm], "turbulent": components[turbulent]}
        )
        features_df = model.transform(features_df)
        probability = vector_to_array("probability")[turbulent]
    regime = F.when(probability > 0.5, "turbulent").when(probability <= 0.5, "calm")
    return features_df.select(
        *statistics.columns,
        probability.alias("turbulence_probability"),
        regime.alias("regime")
    )


def _with_stress_features(statistics: DataFrame, window_size: int) -> DataFrame:
    """Add the smoothed stress indicators and a `features` vector of their standardised values."""
    # There is only one row per session, so these windows need no partitioning.
    by_session = Window.orderBy("session_date")
    trailing_window = trailing_frame(by_session, window_size)
    full_window = unbounded_frame(by_session)
    indicators = {
        name: F.avg(F.expr(expr)).over(trailing_window)
        for name, expr in STRESS_INDICATORS.items()
    }
    scaled = [
        (F.col(name) - F.avg(name).over(full_window))
        / F.greatest(F.stddev_pop(name).over(full_window), F.lit(1e-9))
        for name in indicators
    ]
    return statistics.withColumns(indicators).withColumn(
        "features", array_to_vector(F.array(*scaled))
    )
