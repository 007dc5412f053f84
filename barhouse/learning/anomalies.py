"""Detect anomalous bars that pass the rule-based checks by comparing them with their symbol's history and peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import clip, price_ratio
from barhouse.functions.windows import lag_bars, trailing_mean
from barhouse.operators.bars import BAR_KEY, log_return
from barhouse.operators.large_groups import with_row_numbers
from barhouse.storage.scratch import materialise

# Maps each feature to its minimum standard deviation. Without this floor, even a tiny move in a
# symbol with near-zero variance would get an extreme z-score.
ANOMALY_FEATURES = {
    "own_return": 0.002,
    "opening_gap": 0.002,
    "day_range": 0.1,
    "volume_lift": 0.1,
}

_MAD_TO_STDDEV = 1.4826
_MAX_PEER_RETURN = 0.15
_MIN_RANGE = 0.002
_RECENT_BARS = 20
# Weight of the market-wide prior, as an equivalent number of the symbol's own bars.
_PRIOR_BARS = 10


def score_bar_anomalies(
    bars: DataFrame, watchlist: DataFrame, min_score: float = 6.0
) -> DataFrame:
    """Rank all bars by anomaly score, flagging those that score at least `min_score` as `suspicious`.

    The features are the daily excess return over the symbol's industry, the opening gap, the log
    of the daily range, and volume relative to its trailing mean. Each is converted to a robust
    z-score around the symbol's median. The score is the Euclidean norm of the four z-scores, and
    `reason` names the most extreme one. Shorter histories are shrunk more towards market-wide
    statistics. A symbol's first bar has a null return and gap, which do not contribute to its score.
    """
    z_scores = {feature: F.zeroifnull(f"{feature}_z") for feature in ANOMALY_FEATURES}
    magnitudes = [
        F.struct(F.abs(z).alias("size"), F.lit(feature).alias("aspect"))
        for feature, z in z_scores.items()
    ]
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    scored = _with_z_scores(
        materialise(_with_excess_returns(_compute_daily_features(bars), watchlist))
    ).select(
        *BAR_KEY,
        "close_price",
        "volume",
        *(f"{feature}_z" for feature in ANOMALY_FEATURES),
        score.alias("score"),
        F.greatest(*magnitudes)["aspect"].alias("reason"),
        (score >= min_score).alias("suspicious"),
    )
    ranked = with_row_numbers(materialise(scored), [], [F.desc("score"), *BAR_KEY])
    return ranked.select(F.col("position").alias("anomaly_rank"), *scored.columns)


def _compute_daily_features(bars: DataFrame) -> DataFrame:
    """Compute per-bar features. Returns across gaps longer than a weekend are scaled to one day as a random walk."""
    scale = F.sqrt(
        F.greatest(F.datediff("price_date", lag_bars("price_date")) - 2, F.lit(1))
    )
    day_range = price_ratio(F.col("high_price") - F.col("low_price"), "close_price")
    return bars.select(
        *BAR_KEY,
        "close_price",
        "volume",
        (log_return() / scale).alias("day_return"),
        (F.ln(price_ratio("open_price", lag_bars("close_price"))) / scale).alias(
            "opening_gap"
        ),
        F.ln(day_range + _MIN_RANGE).alias("day_range"),
        (F.ln("volume") - trailing_mean(F.ln("volume"), _RECENT_BARS)).alias(
            "volume_lift"
        ),
    )


def _with_excess_returns(features_df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add each bar's excess return over its industry peers. A symbol without an industry has no peers."""
    with_industry = features_df.join(
        watchlist.select("symbol", "industry_id"), "symbol", "left"
    )
    clipped_return = clip(F.col("day_return"), _MAX_PEER_RETURN)
    by_industry_date = with_industry.dropna(
        subset=["industry_id", "day_return"]
    ).groupBy("industry_id", "price_date")
    totals = by_industry_date.agg(
        F.sum(clipped_return).alias("group_return"), F.count("*").alias("group_size")
    )
    peer_return = F.zeroifnull(
        (F.col("group_return") - clipped_return) / F.col("group_size")
    )
    with_totals = with_industry.join(totals, ["industry_id", "price_date"], "left")
    return with_totals.withColumn("own_return", F.col("day_return") - peer_return)


def _with_z_scores(df: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol")
    quartiles = df.agg(
        *(
            F.percentile_approx(feature, [0.25, 0.5, 0.75])
            for feature in ANOMALY_FEATURES
        )
    ).first()

    def shrink_to_prior(feature: str, estimate: Column, prior: float) -> Column:
        bar_count = F.count(feature).over(symbol_window)
        return (bar_count * estimate + _PRIOR_BARS * prior) / (bar_count + _PRIOR_BARS)

    centred, z_scores = {}, {}
    for (feature, min_stddev), feature_quartiles in zip(
        ANOMALY_FEATURES.items(), quartiles, strict=True
    ):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        centred[feature] = F.col(feature) - shrink_to_prior(
            feature, F.median(feature).over(symbol_window), median
        )
        stddev = _MAD_TO_STDDEV * shrink_to_prior(
            feature, F.median(F.abs(feature)).over(symbol_window), (q3 - q1) / 2
        )
        z_scores[f"{feature}_z"] = F.col(feature) / F.greatest(
            stddev, F.lit(min_stddev)
        )
    return df.withColumns(centred).withColumns(z_scores)
