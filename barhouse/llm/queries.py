"""Corpus processing jobs that run on a directory of input tables with production settings."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import bpe
from barhouse.llm.exact_dedup import find_exact_duplicates
from barhouse.llm.language import identify_languages, train_language_model
from barhouse.llm.mixing import plan_mix
from barhouse.llm.near_dedup import SimilarityConfig, find_near_duplicates
from barhouse.llm.neighbours import find_nearest_neighbours
from barhouse.llm.secret_samples import synthesise_samples
from barhouse.llm.secrets import KNOWN_PATTERNS, scan_secrets, train_secret_model
from barhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from barhouse.llm.warc import assemble_captures, read_warc, write_warc
from barhouse.sources.tables import table_path
from barhouse.storage.scratch import new_scratch_path

# Cycle weights 3, 1 and 2 over the sources, with a budget of 1.5 times the corpus and at most two epochs per source.
MIX = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by known pattern, a digest of those spans, and all `spans` as kind:start:end."""
    docs = read_corpus(spark, data_dir)
    scanned = scan_secrets(docs, train_secret_model(synthesise_samples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("BIGINT").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the one with the largest id among those with identical text."""
    return find_exact_duplicates(read_corpus(spark, data_dir), keep="largest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all other embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4, threshold=0.8)
    )


def load_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labels from four of the five document folds."""
    labels = read_corpus(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return train_toxicity_model(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify at a 0.5 threshold. `held_out` flags the fold excluded from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), load_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("INT").alias("predicted")
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_corpus(spark, data_dir), **MIX)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch storage, then read them back and report how each page is stored."""
    warc_dir = new_scratch_path(spark)
    write_warc(
        read_corpus(spark, data_dir, "pages"), warc_dir, captured_at=datetime.now(UTC)
    )
    captures = assemble_captures(read_warc(spark, warc_dir, payloads=False))

    def get_metadata_field(field: str) -> Column:
        return F.get(F.get("metadata", 0)["fields"][field], 0).cast("BIGINT")

    return captures.select(
        get_metadata_field("page-id").alias("page_id"),
        "content.payload_bytes",
        "content.payload_digest",
        "response.record_type",
        get_metadata_field("original-page-id").alias("refers_to"),
        "response.target_uri",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. `held_out` flags the third excluded from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the token ids.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    vocabulary = bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("BIGINT").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests for verifying its token ids and decoded text."""
    return tokenise(read_corpus(spark, data_dir)).drop("token_ids")


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a train/test fold, using CRC32 so the split is reproducible across engines."""
    return F.crc32(F.col("doc_id").cast("STRING")) % num_folds
