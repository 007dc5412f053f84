"""Per-symbol vectors of recent returns (profiles) and their principal component analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.cells import normalise_profiles
from barhouse.operators.sessions import join_sessions, compute_session_returns
from barhouse.storage.scratch import materialise

# Extra lookback to allow for sessions that have bars but no returns.
_BUFFER_SESSIONS = 20


def build_return_profiles(
    bars: DataFrame, sessions: DataFrame, length: int = 100, min_returns: int = 90
) -> DataFrame:
    """Build each symbol's `profile`: its log returns over the market's last `length` sessions, zero-filled.

    Symbols with fewer than `min_returns` observed returns in that window, or a constant profile, are excluded.
    """
    # Try the latest dates first: they usually cover enough sessions, letting the scan skip older bars.
    dates = sorted(
        row.price_date
        for row in join_sessions(
            bars.select("price_date").distinct(), sessions
        ).collect()
    )
    candidate_dfs = [bars]
    if len(dates) > length + _BUFFER_SESSIONS:
        candidate_dfs.insert(
            0, bars.filter(F.col("price_date") >= dates[-length - _BUFFER_SESSIONS])
        )
    for candidate_df in candidate_dfs:
        recent_returns = materialise(
            _get_latest_returns(candidate_df, sessions, length)
        )
        traded_sessions = recent_returns.select(
            F.explode(F.map_keys("returns")).alias("session_no")
        ).distinct()
        last_sessions = sorted(
            row.session_no
            for row in traded_sessions.orderBy(F.desc("session_no")).take(length)
        )
        if len(last_sessions) == length:
            break

    window_sessions = F.lit(last_sessions).cast("ARRAY<INT>")
    profile = F.transform(
        window_sessions, lambda session_no: F.zeroifnull(F.col("returns")[session_no])
    )
    return materialise(
        recent_returns.filter(
            F.array_size(F.array_intersect(F.map_keys("returns"), window_sessions))
            >= min_returns
        )
        .select("symbol", profile.alias("profile"))
        .filter(F.array_min("profile") < F.array_max("profile"))
    )


def compute_market_factors(profiles: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's `loading` on the top principal components, with their explained variance ratios.

    Uses the session-by-session Gram matrix instead of the symbol correlation matrix. It has the same
    non-zero eigenvalues, can be summed across partitions, and does not grow with the number of symbols.
    """
    gram, profile_sum = _compute_gram_matrix_and_sum(profiles)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    variance_ratios = eigenvalues[::-1][:num_factors] / max(eigenvalues.sum(), 1)
    variance_ratios = variance_ratios[variance_ratios > 1e-12]
    eigenvectors = eigenvectors[:, ::-1][:, : len(variance_ratios)]
    eigenvectors = eigenvectors * np.where(profile_sum @ eigenvectors < 0, -1, 1)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, factor_idx = np.indices(
                (batch.num_rows, len(variance_ratios)), np.int32
            ).reshape(2, -1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(row_idx),
                    "factor": factor_idx + 1,
                    "loading": (normalise_profiles(batch) @ eigenvectors).ravel(),
                    "variance_share": variance_ratios[factor_idx],
                }
            )

    return profiles.mapInArrow(
        compute_loadings,
        "symbol STRING, factor INT, loading DOUBLE, variance_share DOUBLE",
    )


def compute_principal_axes(profiles: DataFrame) -> np.ndarray:
    """Return the PCA rotation matrix for standardised profiles, with axes in order of decreasing variance."""
    return np.linalg.eigh(_compute_gram_matrix_and_sum(profiles)[0])[1][:, ::-1]


def _get_latest_returns(bars: DataFrame, sessions: DataFrame, length: int) -> DataFrame:
    """Get each symbol's last `length` returns keyed by session, which include any in the market's last sessions."""
    returns_desc = F.sort_array(
        F.collect_list(F.struct("session_no", "log_return")), asc=False
    )
    returns = F.map_from_entries(F.slice(returns_desc, 1, length))
    return (
        compute_session_returns(bars, sessions)
        .groupBy("symbol")
        .agg(returns.alias("returns"))
    )


def _compute_gram_matrix_and_sum(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and the element-wise sum of the standardised profiles."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalise_profiles(batch)
            sums = np.vstack([vectors.T @ vectors, vectors.sum(axis=0)])
            row_idx, col_idx = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch(
                {"line": row_idx, "column": col_idx, "value": sums.ravel()}
            )

    partials = profiles.select("profile").mapInArrow(
        compute_partial_sums, "line BIGINT, column BIGINT, value DOUBLE"
    )
    totals = partials.groupBy("line", "column").sum("value").toArrow()
    row_idx, col_idx, values = (column.to_numpy() for column in totals.columns)
    length = row_idx.max(initial=0)
    sums = np.zeros((length + 1, length))
    sums[row_idx, col_idx] = values
    return sums[:-1], sums[-1]
