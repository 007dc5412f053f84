"""Build word shingle sets as sorted 64-bit hashes, and compute their MinHash signatures and intersections."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from barhouse.llm.texts import lengths_to_offsets, split_words, to_python_strings

# Signatures store 16 bits of each MinHash value, packed four per 64-bit word.
VALUE_BITS = 16
VALUES_PER_WORD = 64 // VALUE_BITS

# Sentinel owner id for a shingle with more than one owner.
MULTIPLE_OWNERS = -1

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are linked when their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. `miss_rate` bounds the probability that a pair exactly at
    the threshold shares no region of the LSH forest.

    The other settings only affect performance: the size at which a region stops splitting
    (`leaf_size`), the number of neighbours a node is compared with first (`neighbours`), and the
    minimum nodes and maximum shingles per block, which is half a tile (`block_nodes`, `block_shingles`).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0
    leaf_size: int = 16
    neighbours: int = 3
    block_nodes: int = 64
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and the threshold and miss rate lie between 0 and 1."
            )

    def reached(
        self, part: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether `part` / `total` is at least the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return part * threshold.denominator >= total * threshold.numerator


def build_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, after lowercasing ASCII letters.

    A text with at least one word but fewer than `words_per_shingle` forms a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = to_python_strings(words.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]

    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    shingles = _mix64(hashes)
    for step in range(1, words_per_shingle):
        shingles[:-step] += hashes[step:] * (remaining_words[:-step] > step)
        shingles = _mix64(shingles)

    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        doc_shingles = np.sort(
            shingles[
                start : max(end - words_per_shingle + 1, min(start + 1, end))
            ].view(np.int64)
        )
        shingle_sets.append(
            np.concatenate(
                (
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                )
            )
        )
    return shingle_sets


def hash_shingle_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    """Return a 128-bit fingerprint of each shingle set."""
    return [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_words: int, seed: int
) -> np.ndarray:
    """Return each set's MinHash signature, packed into `num_words` 64-bit words.

    The probability that two sets agree on a MinHash value is their Jaccard similarity.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    keys = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(keys)
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=num_words * VALUES_PER_WORD, dtype=np.uint32
        )
        | 1
    )
    minhashes = [
        np.minimum.reduceat(np.multiply(keys, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures = np.zeros((len(shingle_sets), len(multipliers)), np.uint16)
    signatures[sizes > 0] = np.stack(minhashes, axis=1)
    return signatures.view(np.int64)


def compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a small group of sets. The diagonal is not meaningful."""
    shingles = sets.flatten().to_numpy()
    owners = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_duplicate = np.concatenate(([False], shingles[1:] == shingles[:-1]))
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    owners = owners[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[owners[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles and the sole owner of each, or `MULTIPLE_OWNERS` if it is shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    min_owners = np.minimum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owners == np.maximum.reduceat(owners, starts), min_owners, MULTIPLE_OWNERS
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
