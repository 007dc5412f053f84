"""Utilities for processing whole texts with Arrow and NumPy in size-bounded batches."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.sources.tables import ddl_to_arrow_schema

SLICE_BYTES = 1 << 21
BATCH_BYTES = 1 << 22

# Computes the output columns for a slice of texts.
TextFeatureFn = Callable[[pa.Array], Sequence]


def sanitise_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit("")).alias(col_name)


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice's total weight, excluding its last row, is below `max_weight`."""
    weight_offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(weight_offsets // max_weight, prepend=-1))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(weights)])
    )


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on long texts, setting the session's Arrow batch size to `BATCH_BYTES` if it is unset.

    A task holds several off-heap copies of its batch, which at Spark's default batch size can
    exhaust an executor's memory overhead.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        yield from split_batch_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        )


def extract_text_features(
    docs: DataFrame,
    extractor_factory: Callable[[], TextFeatureFn],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `doc_id` and the feature columns declared in `ddl`, computed from `text`, for each row of `docs`.

    Each task calls `extractor_factory` at most once and applies the returned function to all its slices.
    """
    ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ddl}"
    schema = ddl_to_arrow_schema(ddl)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = None
        for batch in iter_text_slices(batches, slice_bytes):
            extractor = extractor or extractor_factory()
            yield pa.record_batch(
                [batch["doc_id"], *extractor(batch["text"])], schema=schema
            )

    return map_texts(docs.select("doc_id", sanitise_text()), extract_features, ddl)


def compute_histogram(
    df: DataFrame, get_bins: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Count how often `get_bins` yields each bin index from 0 to `size` - 1. `df` must have a `text` column.

    Counts are pre-aggregated in each task, and at most `size` sums are collected to the driver.
    """

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in iter_text_slices(batches):
            for bins in get_bins(batch):
                np.add.at(counts, bins, 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "count": counts[nonzero_bins]})

    partial_counts = map_texts(df, count_bins, "cell BIGINT, count BIGINT")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    histogram = np.zeros(size, np.int64)
    histogram[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return histogram


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_python_strings(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Much faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_letter(character: str) -> bool:
    """Check whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def encode_texts(
    texts: Sequence[str], encode_character: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, each padded with a space at both ends, and return one flat symbol array and their offsets."""
    code_points = to_code_points(f" {'  '.join(texts)} ")
    lookup_table = np.zeros(code_points.max() + 1, np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table[unique_code_points] = [
        encode_character(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, and return a flat dictionary-encoded word array and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty).dictionary_encode(),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )
