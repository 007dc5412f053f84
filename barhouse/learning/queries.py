"""Train and apply models on a directory of input tables. Models are saved to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.learning import anomalies, forecasts, regimes, segments
from barhouse.learning.training import train_and_score
from barhouse.operators.bars import deduplicate_daily_bars
from barhouse.quality.rows import with_failed_checks
from barhouse.sources.tables import read_table, read_tables
from barhouse.storage.warehouse import Warehouse

DEFAULT_CUTOFF = date(2025, 3, 1)


def direction_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each bar on or after `cutoff` closes above its open, training on earlier bars.

    The model is saved and reloaded for scoring. Its log loss is reported against a constant baseline.
    """
    bars = deduplicate_daily_bars(
        read_table(spark, data_dir, "raw_prices"), "close_price", "open_price"
    )
    return train_and_score(Warehouse.scratch(spark), forecasts.DIRECTION, bars, cutoff)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the volume of each bar on or after `cutoff`, training on earlier bars.

    The saved model's error is reported against two baselines: the previous volume and the trailing mean.
    """
    bars = deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"), "volume")
    return train_and_score(Warehouse.scratch(spark), forecasts.VOLUME, bars, cutoff)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the mean absolute log return over the next ten bars for each bar on or after `cutoff`.

    The saved model's error is reported against a naive baseline: the mean over the last ten bars.
    """
    bars = deduplicate_daily_bars(
        read_table(spark, data_dir, "raw_prices"), "close_price"
    )
    return train_and_score(Warehouse.scratch(spark), forecasts.VOLATILITY, bars, cutoff)


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by price level, liquidity, volatility and win rate.

    The scaling parameters and centroids are saved so that new symbols can be assigned later.
    """
    bars = deduplicate_daily_bars(
        read_table(spark, data_dir, "raw_prices"), "close_price", "volume", "open_price"
    )
    return segments.segment_symbols(Warehouse.scratch(spark), bars)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bars that pass the row-level checks by descending anomaly score.

    Unlike fixed thresholds, which must suit all symbols, the score is relative to a bar's own symbol and peers.
    """
    raw, watchlist = read_tables(spark, data_dir, "raw_prices", "watchlist")
    valid_bars = with_failed_checks(raw, watchlist).filter("failed_checks = ''")
    return anomalies.score_bar_anomalies(deduplicate_daily_bars(valid_bars), watchlist)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session as calm or turbulent.

    The labels are learnt from returns, breadth and volume, and can be used to group other results by regime.
    """
    raw, sessions = read_tables(spark, data_dir, "raw_prices", "market_sessions")
    return regimes.detect_market_regimes(
        Warehouse.scratch(spark),
        deduplicate_daily_bars(raw, "close_price", "volume"),
        sessions,
    )
