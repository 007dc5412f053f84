from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barhouse.llm import exact_dedup, queries
from barhouse.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import run_reference_sql, table, count_row_occurrences
from tests.support.frames import assert_same_rows

LONG = "long " * 400_000
EDGE_CASE_DOCS = [
    (1, "same"),
    (2, "same"),
    (None, "same"),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
    (7, LONG + "a"),
    (8, LONG + "b"),
    (9, "twice"),
    (9, "twice"),
    (-(2**63), "ends"),
    (2**63 - 1, "ends"),
]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_dedup"),
    )


@pytest.mark.parametrize(
    ("keep", "lanes", "fan_in"),
    [("smallest", 8, 2), ("largest", 10, 3), ("largest", 1, 4)],
)
def test_handles_edge_cases_and_hot_key_for_any_merge_tree(spark, keep, lanes, fan_in):
    rows = EDGE_CASE_DOCS + [
        (100 + n, "hot" if n % 3 == 0 else f"text {n % 250}") for n in range(600)
    ]
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = (min if keep == "smallest" else max)(
            id_ for id_ in group_ids if id_ is not None
        )
        expected[
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id,
            sha256((text or "").encode()).hexdigest(),
        ] += 1
    assert (
        count_row_occurrences(
            find_exact_duplicates(table(spark, rows), keep, lanes, fan_in, run_length=5)
        )
        == expected
    )


def test_keeps_texts_with_only_null_ids(spark):
    result_df = find_exact_duplicates(
        table(spark, [(None, "alone"), (None, "pair"), (None, "pair")])
    )
    assert count_row_occurrences(result_df, "keep_id", "group_size", "kept") == {
        (None, 1, True): 1,
        (None, 2, True): 2,
    }


def test_drop_keeps_one_full_row_per_text(spark, either_join):
    docs = table(
        spark,
        [
            *EDGE_CASE_DOCS,
            (None, "no id"),
            (None, "no id"),
            (1, "another text under a losing id"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs, "largest")
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [None, 1, 2, 3, 4, 6, 7, 8, 9, 2**63 - 1]
    )


def test_digest_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    def colliding_fingerprint(text):
        return F.struct(F.lit(b"0").alias("sha256"), F.length(text).alias("bytes"))

    monkeypatch.setattr(exact_dedup, "_fingerprint", colliding_fingerprint)
    result_df = find_exact_duplicates(table(spark, [(1, "a"), (2, "bb"), (3, "a")]))
    assert count_row_occurrences(result_df, "doc_id", "keep_id") == Counter(
        [(1, 1), (2, 2), (3, 1)]
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(table(spark, [(1, "a"), (2, "b")]))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
