"""End-to-end tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from barhouse.llm.queries import read_corpus
from barhouse.sources.tables import table_path
from tests.llm.support import generate_text, table, count_row_occurrences

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
TOXIC_SUFFIX = " you stupid worthless idiot"


def write_corpus(spark, output_dir, docs: list[tuple], labels: list[tuple]) -> str:
    table(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        table_path(str(output_dir), "documents")
    )
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        table_path(str(output_dir), "labels")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    docs = [
        (n, generate_text(n, 100) + TOXIC_SUFFIX * (n % 10 == 0), "abc"[n % 3])
        for n in range(200)
    ]
    docs += [
        (201, generate_text(1, 100), "a"),
        (202, generate_text(2, 101), "b"),
        (203, None, None),
        (204, "", "a"),
        docs[3],
    ]
    docs += [
        (None, generate_text(300, 100), None),
        (205, generate_text(301, 30_000), "a"),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        [(n, int(n % 10 == 0)) for n in range(150)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    outputs = [read_corpus(spark, corpus_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], corpus_dir).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.columns == outputs[0].columns for df in outputs[:-1])

    raw, non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in outputs
    )
    assert raw - non_toxic == Counter(range(0, 200, 10))
    assert non_toxic - exact_deduped == Counter([1, 3, 203])
    assert exact_deduped - near_deduped == Counter([202])
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}

    digests = Counter(
        (row.doc_id, sha256((row.text or "").encode()).hexdigest())
        for row in outputs[-2].collect()
    )
    assert count_row_occurrences(outputs[-1], "doc_id", "decoded_sha256") == digests
    assert (
        count_row_occurrences(
            corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256"
        )
        == digests
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
