"""Price anomalies that fixed thresholds miss: frozen feeds, misplaced decimal points and outlier returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import to_ticks, integer_divide, widen_volume
from barhouse.functions.windows import by_date, lead_bars, unchanged_since
from barhouse.operators.bars import BAR_KEY, log_return
from barhouse.sources.tables import ddl_to_arrow_schema

_LIMIT_COLUMNS = """symbol STRING, total_returns BIGINT, kept_returns BIGINT, rounds INT,
    deviation DOUBLE, lower_limit DOUBLE, upper_limit DOUBLE"""


def frozen_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least `min_bars` consecutive bars with the same close, and whether each is ongoing."""
    run_columns = {
        "start_date": unchanged_since("close_price"),
        "is_last": lead_bars("price_date").isNull(),
    }
    return (
        bars.withColumns(run_columns)
        .groupBy("symbol", "start_date")
        .agg(
            F.max("price_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.max("close_price").alias("close_price"),
            F.sum(widen_volume()).alias("total_volume"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("bars") >= min_bars)
    )


def detect_price_spikes(
    bars: DataFrame, half_window: int = 5, min_bars: int = 5
) -> DataFrame:
    """Return closes above twice, or below half, the median of a centred window with `half_window` bars on each side.

    Windows with fewer than `min_bars` bars are skipped as too small to be reliable.
    """
    close = F.col("close_ticks")
    window_size = F.array_size("closes")
    twice_median = F.get("closes", integer_divide(window_size - 1, 2)) + F.get(
        "closes", integer_divide(window_size, 2)
    )
    return (
        bars.withColumn("close_ticks", to_ticks("close_price"))
        .withColumn(
            "closes",
            F.sort_array(
                F.collect_list(close).over(
                    by_date().rowsBetween(-half_window, half_window)
                )
            ),
        )
        .filter(
            (window_size >= min_bars)
            & ((close > twice_median) | (4 * close < twice_median))
        )
        .select(
            *BAR_KEY,
            "close_price",
            (twice_median.cast("DECIMAL(11,0)") / 20_000)
            .cast("DECIMAL(11,5)")
            .alias("median_close"),
            window_size.alias("neighbourhood_bars"),
            (2 * close / twice_median).alias("ratio"),
        )
    )


def compute_clipped_return_limits(
    bars: DataFrame, num_sigmas: float = 3.0, min_returns: int = 50
) -> DataFrame:
    """Compute each symbol's limits for a plausible log return by sigma clipping until no outliers remain.

    Symbols converge after different numbers of iterations. To avoid a Spark job per iteration, each
    symbol's returns (at most one per day) are collected into a single row and clipped within the task.
    """
    schema = ddl_to_arrow_schema(_LIMIT_COLUMNS)

    def compute_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    batch["symbol"],
                    *_compute_sigma_clip_limits(batch["returns"], num_sigmas),
                ],
                schema=schema,
            )

    with_returns = bars.withColumn("log_return", log_return())
    histories = with_returns.groupBy("symbol").agg(
        F.collect_list("log_return").alias("returns")
    )
    return histories.filter(F.array_size("returns") >= min_returns).mapInArrow(
        compute_limits, _LIMIT_COLUMNS
    )


def _compute_sigma_clip_limits(
    histories: pa.ListArray, num_sigmas: float
) -> list[np.ndarray]:
    """Sigma-clip all histories in a batch at once, and return the output columns that follow `symbol`."""
    total_counts = histories.value_lengths().to_numpy()
    returns = histories.flatten().to_numpy()
    symbol_idx = np.repeat(np.arange(len(total_counts)), total_counts)
    iterations = np.zeros(len(total_counts), np.int32)
    while True:
        inlier_counts = np.bincount(symbol_idx, minlength=len(total_counts))
        mean = np.bincount(symbol_idx, returns, len(total_counts)) / inlier_counts
        residuals = returns - mean[symbol_idx]
        stddev = np.sqrt(
            np.bincount(symbol_idx, residuals**2, len(total_counts)) / inlier_counts
        )
        # The tolerance stops floating-point error from clipping a return that lies exactly on the limit.
        is_inlier = np.abs(residuals) <= num_sigmas * stddev[symbol_idx] * (1 + 1e-12)
        if is_inlier.all():
            return [
                total_counts,
                inlier_counts,
                iterations,
                stddev,
                mean - num_sigmas * stddev,
                mean + num_sigmas * stddev,
            ]
        iterations[np.unique(symbol_idx[~is_inlier])] += 1
        returns = returns[is_inlier]
        symbol_idx = symbol_idx[is_inlier]
