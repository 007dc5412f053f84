"""Per-symbol risk metrics: maximum drawdown, value at risk and market beta."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import price_ratio
from barhouse.functions.windows import unbounded_frame, by_date, cumulative_frame
from barhouse.operators.bars import BAR_KEY, previous_close_ratio
from barhouse.operators.sessions import compute_session_returns
from barhouse.operators.spans import with_rolling_metrics

INDEX_SYMBOL = "IDXALL"


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date, breaking ties by earliest trough."""
    trough_candidate = F.when(
        F.col("kept") < 1, F.struct("kept", "price_date", "close_price", "peak")
    )
    drawdowns = (
        bars.withColumn(
            "peak",
            F.max(F.struct("close_price", "price_date")).over(
                cumulative_frame(by_date())
            ),
        )
        .withColumn("kept", price_ratio("close_price", "peak.close_price"))
        .withColumn("trough", F.min(trough_candidate).over(unbounded_frame(by_date())))
    )
    is_recovered = F.expr(
        "price_date > trough.price_date AND close_price >= trough.peak.close_price"
    )
    return drawdowns.groupBy("symbol").agg(
        (1 - F.min("kept")).alias("max_drawdown"),
        F.first("trough.peak.price_date").alias("peak_date"),
        F.first("trough.peak.close_price").alias("peak_close"),
        F.first("trough.price_date").alias("trough_date"),
        F.first("trough.close_price").alias("trough_close"),
        F.min(F.when(is_recovered, F.col("price_date"))).alias("recovery_date"),
        (1 - F.max_by("kept", "price_date")).alias("current_drawdown"),
    )


def compute_value_at_risk(bars: DataFrame) -> DataFrame:
    """Compute 95% value at risk and expected shortfall from each bar's previous 100 returns, and flag breaches.

    The VaR threshold is the fifth-worst return, and expected shortfall is the mean loss of the worst five.
    """
    window_size, tail_size = 100, 5

    def compute_tail_metrics(ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tail_ratios = np.partition(ratios[:, :window_size], tail_size - 1, axis=1)[
            :, :tail_size
        ]
        return tail_ratios[:, -1], (tail_ratios[:, -1:] - tail_ratios).mean(axis=1)

    returns = bars.select(*BAR_KEY, previous_close_ratio().alias("ratio")).filter(
        "ratio IS NOT NULL"
    )
    ratio = F.col("ratio")
    threshold = F.col("limit_ratio")
    return with_rolling_metrics(
        returns,
        window_size + 1,
        ["ratio"],
        compute_tail_metrics,
        ["limit_ratio", "mean_excess"],
    ).select(
        *BAR_KEY,
        (ratio - 1).alias("daily_return"),
        (1 - threshold).alias("var_95"),
        (1 - threshold + F.col("mean_excess")).alias("shortfall_95"),
        (ratio < threshold).alias("breach"),
    )


def compute_rolling_beta(
    bars: DataFrame,
    sessions: DataFrame,
    index_symbol: str = INDEX_SYMBOL,
    window_size: int = 60,
) -> DataFrame:
    """Compute beta, alpha and correlation against the index over the last `window_size` paired session returns.

    A metric is null when the returns in its denominator have zero variance.
    """
    is_index = F.col("symbol") == index_symbol
    index_returns = compute_session_returns(bars.filter(is_index), sessions).select(
        "session_no", F.col("log_return").alias("market")
    )
    # The index has at most one return per session, so it is small enough to broadcast.
    paired_returns = compute_session_returns(bars.filter(~is_index), sessions).join(
        F.broadcast(index_returns), "session_no"
    )

    return_cols = ["log_return", "market"]
    moment_cols = [
        "own_mean",
        "market_mean",
        "own_scatter",
        "market_scatter",
        "joint_scatter",
    ]
    beta = F.try_divide("joint_scatter", "market_scatter")
    return with_rolling_metrics(
        paired_returns.select(*BAR_KEY, *return_cols),
        window_size,
        return_cols,
        _compute_joint_moments,
        moment_cols,
    ).select(
        "symbol",
        F.col("price_date").alias("session_date"),
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("market_mean")).alias("alpha"),
        F.try_divide(
            "joint_scatter", F.sqrt(F.col("own_scatter") * F.col("market_scatter"))
        ).alias("correlation"),
    )


def _compute_joint_moments(own: np.ndarray, market: np.ndarray) -> list[np.ndarray]:
    """Return both means and the centred sums of squares and cross-products for each window."""
    x = _centre_windows(own)
    y = _centre_windows(market)
    scatters = [
        np.einsum("ij,ij->i", left, right) for left, right in ((x, x), (y, y), (x, y))
    ]
    return [own.mean(axis=1), market.mean(axis=1), *scatters]


def _centre_windows(windows: np.ndarray) -> np.ndarray:
    """Mean-centre each window, shifting by its first value so that constant windows give exact zeros."""
    shifted = windows - windows[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)
