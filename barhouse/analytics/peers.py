"""Pairwise return correlations between symbols in the same industry."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.sessions import compute_session_returns
from barhouse.operators.tiles import compare_in_tiles
from barhouse.storage.scratch import materialise

_PAIR_SCHEMA = """symbol_a STRING, symbol_b STRING, industry_id BIGINT,
    sessions BIGINT, covariance DOUBLE, correlation DOUBLE"""

# Target number of symbols per bucket of industries. Up to this size, call overhead outweighs the computation.
_ROWS_PER_PACK = 100


def compute_peer_correlations(
    bars: DataFrame,
    watchlist: DataFrame,
    sessions: DataFrame,
    min_sessions: int = 50,
    tile_rows: int = 256,
) -> DataFrame:
    """Compute covariance and correlation for each pair of peers, over sessions where both have a return.

    Each symbol's returns (at most one per session) are collected into one row, so pairs are never
    expanded per session. Large industries are split into tiles, and small ones share a tile.
    """
    industries = watchlist.filter("industry_id IS NOT NULL").select(
        "symbol", "industry_id"
    )
    histories = (
        compute_session_returns(bars, sessions)
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("session_no", "log_return")).alias("returns"))
        .filter(F.array_size("returns") >= min_sessions)
    )
    role_flags = {"asks": F.lit(True), "answers": F.lit(True)}
    members = materialise(histories.join(industries, "symbol"))
    bucket_id = F.pmod(F.xxhash64("industry_id"), members.count() // _ROWS_PER_PACK + 1)
    members = members.withColumns({"pack": bucket_id, **role_flags})
    compare = partial(_compute_pair_statistics, min_sessions=min_sessions)
    return compare_in_tiles(members, "pack", compare, _PAIR_SCHEMA, tile_rows)


def _compute_pair_statistics(
    left: pa.Table, right: pa.Table, min_sessions: int
) -> pa.Table:
    values, present = _to_session_matrices(
        pa.concat_tables([left, right])["returns"].combine_chunks()
    )
    (x, y), (has_x, has_y) = np.split(values, [left.num_rows]), np.split(
        present, [left.num_rows]
    )
    overlap_counts = has_x @ has_y.T
    in_order = left["symbol"].to_numpy()[:, None] < right["symbol"].to_numpy()[None, :]
    are_peers = (
        left["industry_id"].to_numpy()[:, None]
        == right["industry_id"].to_numpy()[None, :]
    )
    a, b = np.nonzero(are_peers & in_order & (overlap_counts >= min_sessions))

    count = overlap_counts[a, b]
    sum_x = (x @ has_y.T)[a, b]
    sum_y = (has_x @ y.T)[a, b]
    sum_sq_x = (x**2 @ has_y.T)[a, b]
    sum_sq_y = (has_x @ (y**2).T)[a, b]
    scatter_x = sum_sq_x - sum_x**2 / count
    scatter_y = sum_sq_y - sum_y**2 / count
    scatter_xy = (x @ y.T)[a, b] - sum_x * sum_y / count

    # These subtractions suffer catastrophic cancellation at low variance, so recompute such pairs from centred values.
    for pair in np.flatnonzero(
        (scatter_x < 1e-2 * sum_sq_x) | (scatter_y < 1e-2 * sum_sq_y)
    ):
        paired_returns = np.stack([x[a[pair]], y[b[pair]]])[
            :, has_x[a[pair]] * has_y[b[pair]] > 0
        ]
        scatter = (
            np.cov(paired_returns - paired_returns[:, :1], bias=True) * count[pair]
        )
        scatter_x[pair], scatter_y[pair], scatter_xy[pair] = (
            scatter[0, 0],
            scatter[1, 1],
            scatter[0, 1],
        )

    scale = np.sqrt(scatter_x * scatter_y)
    return pa.table(
        {
            "symbol_a": left["symbol"].take(a),
            "symbol_b": right["symbol"].take(b),
            "industry_id": left["industry_id"].take(a),
            "sessions": count.astype(np.int64),
            "covariance": scatter_xy / (count - 1),
            "correlation": pa.array(
                np.clip(scatter_xy / np.where(scale > 0, scale, 1), -1, 1),
                mask=scale == 0,
            ),
        }
    )


def _to_session_matrices(histories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-filled symbol-by-session matrix of returns, and a mask that is 1 where a return exists."""
    entries = histories.flatten()
    sessions, col_indices = np.unique(
        entries.field("session_no").to_numpy(), return_inverse=True
    )
    indices = (
        np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy()),
        col_indices,
    )
    values, present = np.zeros((2, len(histories), len(sessions)))
    values[indices], present[indices] = entries.field("log_return").to_numpy(), 1
    return values, present
