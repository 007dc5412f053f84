"""Training corpus pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. Its
output is checkpointed as Parquet in shared scratch storage and read back by the next stage, so
losing an executor requires recomputing at most part of one stage.

Every stage but the last preserves its input columns. Null and empty texts are treated as equal,
are non-toxic and have no tokens. Exact deduplication collapses rows with the same id and text,
and prefers non-null ids over null ids. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barhouse.llm import queries
from barhouse.llm.exact_dedup import drop_exact_duplicates
from barhouse.llm.mixing import mix
from barhouse.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from barhouse.llm.toxicity import drop_toxic
from barhouse.session import build_session
from barhouse.storage.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5, using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, queries.load_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster of documents connected by Jaccard similarity >= 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return mix(docs, **queries.MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and of the decoded text."""
    return queries.tokenise(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = queries.read_corpus(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "data", help="folder with the tables documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
