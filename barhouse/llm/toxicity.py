"""Score texts for toxicity after deobfuscating them.

Spark counts words and stems in labelled examples, and selects those associated with the toxic label
as features for a sparse logistic regression. Weights are non-negative, so padding an insult with
benign words cannot cancel it out. A text's score is the maximum over its passages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.deobfuscation import TextRestorer, deobfuscate, train_character_model
from barhouse.llm.texts import (
    extract_text_features,
    map_texts,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
    sanitise_text,
)
from barhouse.storage.scratch import materialise

# Stems are word prefixes of these lengths. A trailing space distinguishes them from whole words.
STEM_LENGTHS = (3, 5, 7)
PASSAGE_WORDS = 400

# Smoothing term added to a passage's length, so that one word cannot dominate a very short passage.
_PADDING_WORDS = 50
_L1_PENALTY = 0.01
_L2_PENALTY = 0.3
_TRAINING_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the feature terms (`cues`) and their logistic regression weights."""

    character_model: np.ndarray
    cues: list[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1) for a subset of them.

    The character model is trained on all documents. The classifier is fitted on at most
    `max_examples` labelled documents, sampled by a hash of their id, and only their values for at
    most `max_features` features are collected to the driver. Null labels and ids are ignored, an id
    with conflicting labels is treated as toxic, and examples are deduplicated by text and label.
    If either class is missing, every text gets the same score.
    """
    character_model = train_character_model(docs)
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("INT")).dropna().groupBy("doc_id")
    )
    sampled = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled = F.broadcast(materialise(sampled))
    deobfuscated = deobfuscate(
        docs.join(sampled, "doc_id", "left_semi"), character_model
    )
    examples = materialise(
        deobfuscated.join(sampled, "doc_id").select("text", "toxic").distinct()
    )

    num_toxic, total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    features = (
        _select_features(examples, num_toxic / total, max_features)
        if 0 < num_toxic < total
        else {}
    )
    if not features:
        return ToxicityModel(
            character_model,
            [],
            np.zeros(0),
            float(np.log((num_toxic + 0.5) / (total - num_toxic + 1))),
        )
    weights, bias = _fit_logistic_regression(
        _build_training_table(examples, list(features)),
        np.array(list(features.values())),
    )
    return ToxicityModel(
        character_model, list(compress(features, weights)), weights[weights > 0], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a `score` from 0 to 1 for each row of `docs` (`doc_id`, `text`), based only on its text.

    Long texts are split evenly into passages of at most `PASSAGE_WORDS` words, all of which are
    scored. Null or empty text gets the lowest possible score. Duplicate rows and null ids are
    processed like any other row, and empty input returns an empty result.
    """
    scorer_factory = _make_scorer_factory(docs.sparkSession, model)
    return extract_text_features(docs, scorer_factory, "score DOUBLE")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_toxicity` scores below `threshold`, unchanged and without a shuffle."""
    scorer_factory = _make_scorer_factory(docs.sparkSession, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_factory()
        for batch in iter_text_slices(batches):
            yield batch.select(["row"]).filter(scorer(batch["text"])[0] < threshold)

    packed = docs.select(F.struct("*").alias("row"), sanitise_text())
    return map_texts(packed, filter_batches, packed.select("row").schema).select(
        "row.*"
    )


def _make_scorer_factory(spark: SparkSession, model: ToxicityModel) -> Callable:
    """Return a factory that each task calls to create the scoring function for its text slices."""
    character_model = spark.sparkContext.broadcast(model.character_model)
    features = model.cues
    weights = model.weights
    bias = model.bias

    def create_scorer() -> Callable[[pa.Array], list[np.ndarray]]:
        restorer = TextRestorer(character_model.value)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            passage_idx, feature_idx, values, offsets = _build_feature_matrix(
                restorer.restore(texts), features, PASSAGE_WORDS
            )
            log_odds = bias + np.bincount(
                passage_idx, weights[feature_idx] * values, offsets[-1]
            )
            return [_sigmoid(np.maximum.reduceat(log_odds, offsets[:-1]))]

        return score_texts

    return create_scorer


def _build_feature_matrix(
    texts: pa.Array, features: list[str], passage_words: float
) -> tuple[np.ndarray, ...]:
    """Return a sparse COO matrix (passage indices, feature indices, values) and each text's passage offsets.

    Each value is the square root of the feature's smoothed term frequency in the passage.
    """
    words, word_offsets = split_words(texts)
    lengths = np.diff(word_offsets)
    num_passages = np.maximum(np.ceil(lengths / passage_words), 1).astype(np.int64)
    offsets = lengths_to_offsets(num_passages)

    vocabulary = words.dictionary
    feature_terms = pa.array(features, words.dictionary.type)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(vocabulary, 0, n), "", " ")
        for n in STEM_LENGTHS
    ]
    flat_idx = []
    for terms in (vocabulary, *stems):
        feature_idx = (
            pc.index_in(terms, feature_terms)
            .fill_null(-1)
            .to_numpy()[words.indices.to_numpy()]
        )
        word_idx = np.flatnonzero(feature_idx >= 0)
        doc_idx = np.searchsorted(word_offsets, word_idx, "right") - 1
        passage_idx = (
            offsets[doc_idx]
            + (word_idx - word_offsets[doc_idx])
            * num_passages[doc_idx]
            // lengths[doc_idx]
        )
        flat_idx.append(passage_idx * len(features) + feature_idx[word_idx])

    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    passage_idx, feature_idx = np.divmod(flat_idx, max(len(features), 1))
    return (
        passage_idx,
        feature_idx,
        np.sqrt(
            counts
            / (
                np.repeat(lengths / num_passages, num_passages)[passage_idx]
                + _PADDING_WORDS
            )
        ),
        offsets,
    )


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> dict[str, float]:
    """Return the most significant terms that at least double the odds of the toxic label, with their significance."""
    words = examples.select(
        "toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    stems = [
        F.concat(F.substring("word", 1, length), F.lit(" ")) for length in STEM_LENGTHS
    ]
    word_counts = words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    terms = word_counts.select(
        F.explode(F.array("word", *stems)).alias("term"), "toxic", "all"
    )
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )

    num_toxic = F.col("toxic")
    num_clean = F.col("all") - F.col("toxic")
    significance = sum(
        F.when(
            observed > 0, observed * F.log(observed / (F.col("all") * prior))
        ).otherwise(0.0)
        for observed, prior in ((num_toxic, toxic_rate), (num_clean, 1 - toxic_rate))
    )
    candidates = term_counts.filter(
        (num_toxic >= 2) & (num_toxic * (1 - toxic_rate) >= 2 * num_clean * toxic_rate)
    )
    return dict(
        candidates.orderBy(significance.desc(), "term")
        .select("term", significance)
        .take(max_features)
    )


def _build_training_table(examples: DataFrame, features: list[str]) -> pa.Table:
    """Collect each example's label, feature indices (`cues`) and feature values (`strengths`).

    Rows are sorted by hash so that their order does not depend on the partitioning.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            example_idx, feature_idx, values, offsets = _build_feature_matrix(
                batch["text"], features, np.inf
            )
            starts = np.searchsorted(example_idx, offsets)
            list_columns = [
                pa.ListArray.from_arrays(starts, array)
                for array in (feature_idx, values)
            ]
            yield pa.record_batch(
                [batch["lot"], batch["toxic"], *list_columns],
                ["lot", "toxic", "cues", "strengths"],
            )

    schema = "lot BIGINT, toxic INT, cues ARRAY<BIGINT>, strengths ARRAY<DOUBLE>"
    return (
        examples.withColumn("lot", F.xxhash64("text", "toxic"))
        .mapInArrow(vectorise, schema)
        .toArrow()
        .sort_by("lot")
    )


def _fit_logistic_regression(
    examples: pa.Table, significance: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a bias and non-negative weights with L1 and L2 penalties, using multiplicative updates.

    Each weight is scaled according to the ratio of its gradient from false negative errors to its
    gradient from false positive errors and the penalty. Less significant features are regularised
    more strongly, to avoid overfitting to incidental words in a few examples.
    """
    labels = examples["toxic"].to_numpy().astype(np.float64)
    example_idx = pc.list_parent_indices(examples["cues"].combine_chunks()).to_numpy()
    feature_idx, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "strengths")
    )
    num_features = len(significance)
    weights = np.full(num_features, 0.1)
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(_TRAINING_ITERATIONS):
        scores = _sigmoid(
            bias + np.bincount(example_idx, weights[feature_idx] * values, len(labels))
        )
        pos_error, neg_error = labels * (1 - scores), (1 - labels) * scores
        pos_grad, neg_grad = (
            np.bincount(feature_idx, error[example_idx] * values, num_features)
            for error in (pos_error, neg_error)
        )
        penalty = _L1_PENALTY + _L2_PENALTY * weights / significance**2
        weights *= np.clip((pos_grad / (neg_grad + penalty)) ** 0.2, 0.8, 1.25)
        weights = np.maximum(weights, 1e-3)
        bias += 0.3 * float(np.log((pos_error.sum() + 0.5) / (neg_error.sum() + 0.5)))
    return np.where(weights > 1e-2, weights, 0.0), bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
