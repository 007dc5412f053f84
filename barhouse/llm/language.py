"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lower-cased words padded with a boundary symbol at both ends, so digits,
punctuation and layout carry no signal. Training counts n-grams across all examples. The resulting
log probability matrix is bounded in size and is broadcast to the scoring tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.texts import (
    compute_histogram,
    extract_text_features,
    is_letter,
    to_python_strings,
    encode_texts,
    sanitise_text,
)

UNDETERMINED = "und"

MAX_LANGUAGES = 256
LONGEST_NGRAM = 4
BUCKET_BITS = 17

# Sentinel bucket for positions where no n-gram starts. It has zero weight in every language.
_NO_NGRAM = 0
_WINDOW = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The log prior and the n-gram bucket log probabilities of each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(examples: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train the classifier on the rows of `examples` (`text`, `lang`) with a non-null language.

    `smoothing` is the fraction of each language's probability mass spread uniformly over the buckets.
    Duplicate rows are counted each time, and a null text contributes only to the prior. With no examples,
    the model has no languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = examples.select(sanitise_text(), "lang").filter(
        F.col("lang").isNotNull()
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages.")
    languages = list(doc_counts)
    num_buckets = 1 << BUCKET_BITS

    def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for language in batch["lang"].unique():
            symbols, _ = encode_texts(
                to_python_strings(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ),
                _encode_character,
            )
            for _, ngrams in _iter_hashed_ngrams(symbols):
                yield ngrams.ravel() + languages.index(language.as_py()) * num_buckets

    counts = (
        compute_histogram(labelled, iter_cell_indices, len(languages) * num_buckets)
        .reshape(-1, num_buckets)
        .astype(np.float32)
    )
    counts[:, _NO_NGRAM] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log((1 - smoothing) * frequencies + smoothing / num_buckets)
    log_probabilities[:, _NO_NGRAM] = 0
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(languages, np.log(priors), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language `lang_pred` and its posterior `score` for each row of `docs` (`doc_id`, `text`).

    Texts are scored in full, regardless of length. Ties go to the first language by name. A text
    that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Duplicate rows and null ids are processed like any other row. Empty input gives an
    empty result.
    """
    languages = model.languages
    log_priors = model.log_priors
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: pa.Array) -> list:
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        log_joint = (
            _compute_log_likelihoods(texts, broadcast_weights.value) + log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(languages).take(log_joint.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]

    return extract_text_features(
        docs, lambda: predict_batch, "lang_pred STRING, score DOUBLE"
    )


def _encode_character(character: str) -> int:
    return ord(character.lower()[0]) if is_letter(character) else 0


def _iter_hashed_ngrams(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's start offset and its hash buckets, indexed by n-gram length and start position."""
    padded = np.pad(symbols, (0, LONGEST_NGRAM))
    for start in range(0, len(symbols), _WINDOW):
        end = min(start + _WINDOW, len(symbols))
        buckets = np.empty((LONGEST_NGRAM, end - start), np.intp)
        hashes, in_word = np.uint32(1), False
        for offset in range(LONGEST_NGRAM):
            last_symbols = padded[start + offset : end + offset]
            # An n-gram must contain a letter, and may have a word boundary only at its ends.
            in_word = (
                in_word | (last_symbols > 0)
                if offset < 2
                else in_word & (padded[start + offset - 1 : end + offset - 1] > 0)
            )
            hashes = ((hashes ^ (hashes >> 15)) + last_symbols) * _MULTIPLIER
            buckets[offset] = (hashes >> (32 - BUCKET_BITS)) * in_word
        yield start, buckets


def _compute_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Sum each text's n-gram log probabilities per language, equivalent to a sparse-dense matrix product."""
    symbols, offsets = encode_texts(to_python_strings(texts), _encode_character)
    log_likelihoods = np.zeros((len(texts), len(log_probabilities)))
    for start, buckets in _iter_hashed_ngrams(symbols):
        first_text, last_text = (
            np.searchsorted(offsets, [start, start + buckets.shape[1] - 1], "right") - 1
        )
        segment_starts = np.maximum(offsets[first_text : last_text + 1] - start, 0)
        for language_index, weights in enumerate(log_probabilities):
            position_scores = weights.take(buckets).sum(axis=0).astype(np.float64)
            log_likelihoods[
                first_text : last_text + 1, language_index
            ] += np.add.reduceat(position_scores, segment_starts)
    return log_likelihoods
