"""Exact k-nearest-neighbour search by cosine similarity, using a block join of queries and candidates.

Each task multiplies its two int8-quantised blocks tile by tile. Per-vector quantisation errors bound
how far each product can be from the true cosine similarity, so most pairs can be safely pruned.
The remaining pairs are rescored in double precision, and heaps select each query's top k, first
within the task and then across blocks. The result is identical to a brute-force search.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.sources.tables import ddl_to_arrow_schema
from barhouse.storage.scratch import materialise

# Default number of vector components per block: 32,768 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 21
TILE_CELLS = 1 << 20

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_RANKED_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"

# Exceeds the worst-case float32 rounding error from scaling a product and adding its error bounds.
_ROUNDING_TOLERANCE = 1e-5


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the top `k` candidates by cosine similarity for each query, or all of them if there are fewer.

    Both inputs have an integer `vec_id` and an `embedding`. A query never matches its own id. Returns
    `query_id`, a 1-based `rank`, `vec_id` and the cosine similarity as `score`. Ties go to the smaller id.

    Rows are ignored if the id is null, or the vector is null, empty, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping
    the lexicographically largest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries = materialise(_clean_vectors(queries))
    candidates = materialise(_clean_vectors(candidates))
    grid_rows = _compute_num_blocks(queries, block_values)
    grid_columns = _compute_num_blocks(candidates, block_values)
    grid_columns = max(
        grid_columns,
        ceil(queries.sparkSession.sparkContext.defaultParallelism / grid_rows),
    )
    match_schema = ddl_to_arrow_schema(_MATCH_SCHEMA)
    ranked_schema = ddl_to_arrow_schema(_RANKED_SCHEMA)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = (
            _search_block(query_block, candidate_block, k)
            if len(query_block) and len(candidate_block)
            else []
        )
        return pa.table(_to_record_batch(list(matches), match_schema))

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        ranked = []
        for _, query_matches in groupby(matches, itemgetter(0)):
            top_k = heapq.nsmallest(k, query_matches, key=lambda row: (-row[2], row[1]))
            ranked += [
                (query_id, rank, vec_id, score)
                for rank, (query_id, vec_id, score) in enumerate(top_k, 1)
            ]
            if len(ranked) >= 10_000:
                yield _to_record_batch(ranked, ranked_schema)
                ranked = []
        yield _to_record_batch(ranked, ranked_schema)

    grid_keys = ("dimensions", "row", "column")
    query_blocks = _assign_and_replicate_blocks(
        queries, "row", grid_rows, "column", grid_columns
    ).groupBy(*grid_keys)
    candidate_blocks = _assign_and_replicate_blocks(
        candidates, "column", grid_columns, "row", grid_rows
    ).groupBy(*grid_keys)
    matches = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search_block_pair, _MATCH_SCHEMA
    )
    return (
        matches.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_top_k, _RANKED_SCHEMA)
    )


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as `codes` times `scales`, with the L2 norm of each residual in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise non-zero vectors and quantise each component to int8."""
        normalised = vectors / _norms(vectors)[:, None]
        scales = np.abs(normalised).max(axis=1) / 127
        codes = np.rint(normalised / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales.astype(np.float32),
            _norms(normalised - codes * scales[:, None]).astype(np.float32),
        )

    def cosine_bounds(
        self, other: "Quantised"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper cosine similarity bounds for each tile of these vectors against all of `other`."""
        # Floating-point matrix multiplication is fastest, and this dtype represents the integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        other_codes = other.codes.T.astype(dtype)
        tile_rows = max(TILE_CELLS // len(other.codes), 1)
        for start in range(0, len(self.codes), tile_rows):
            tile = slice(start, start + tile_rows)
            estimates = (
                (self.codes[tile].astype(dtype) @ other_codes)
                * self.scales[tile, None]
                * other.scales
            )
            # With u = a + r and v = b + s, u.v - a.b = r.v + a.s, and |a| <= 1 + |r|.
            errors = self.errors[tile, None]
            error_bound = (1 + errors) * other.errors + (errors + _ROUNDING_TOLERANCE)
            yield estimates - error_bound, estimates + error_bound


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("BIGINT").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _compute_num_blocks(vectors: DataFrame, block_values: int) -> int:
    return ceil(
        (vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


def _assign_and_replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector to a block and replicate it for every block on the other side of the join."""
    return vectors.select(
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), num_blocks).cast("INT").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
        "vec_id",
        "embedding",
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[int, int, float]]:
    """Yield each query's top `k` matches within one block of candidates."""
    query_ids, query_vectors = _unpack(queries)
    ids, vectors = _unpack(candidates)
    # Identical vectors tie, so keep only their smallest ids: k, plus one in case the query's own id is among them.
    is_eligible = _count_prior_duplicates(vectors) <= k
    ids = ids[is_eligible]
    vectors = vectors[is_eligible]
    query_norms = _norms(query_vectors)
    norms = _norms(vectors)

    tiles = Quantised.of(query_vectors).cosine_bounds(Quantised.of(vectors))
    for query_idx, (lower, upper) in enumerate(
        bounds for tile in tiles for bounds in zip(*tile, strict=True)
    ):
        not_self = ids != query_ids[query_idx]
        threshold = (
            np.partition(np.where(not_self, lower, -np.inf), -k)[-k]
            if len(ids) > k
            else -np.inf
        )
        shortlist = np.flatnonzero(not_self & (upper >= threshold))
        scores = (vectors[shortlist] * query_vectors[query_idx]).sum(axis=1) / (
            norms[shortlist] * query_norms[query_idx]
        )
        for neg_score, vec_id in heapq.nsmallest(
            k, zip((-scores).tolist(), ids[shortlist].tolist(), strict=True)
        ):
            yield int(query_ids[query_idx]), vec_id, -neg_score


def _unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ids and their vectors. Power-of-two scaling avoids overflow and underflow and preserves cosines."""
    block = block.sort_by("vec_id")
    vectors = (
        block["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(block), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return block["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    prior_counts = np.empty(len(group_ids), np.int64)
    prior_counts[order] = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return prior_counts


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
