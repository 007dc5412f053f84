from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barhouse.llm import queries
from barhouse.llm.mixing import select_counts_for_budget, mix, plan_mix
from tests.llm.support import table, count_row_occurrences
from tests.support.frames import read_rows

COLUMNS = "doc_id BIGINT, source STRING, text STRING"
HISTOGRAMS = st.dictionaries(
    st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=5
)


def collect_totals_by_source(plan_df) -> dict:
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: totals for source, *totals in totals_df.collect()}


def test_sample_meets_all_source_targets(spark, sample_dir):
    sizes = Counter()
    for row in read_rows(sample_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    uncapped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(uncapped.values())
        if not (
            capped := [
                source
                for source, weight in uncapped.items()
                if weight * scale > 2 * sizes[source]
            ]
        ):
            break
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }
    targets |= {source: weight * scale for source, weight in uncapped.items()}

    plan_df = queries.source_mix(spark, sample_dir)
    assert plan_df.filter("taken <> copies * size OR copies > 2").isEmpty()
    expected = {
        s: [sizes[s], pytest.approx(target), pytest.approx(target, abs=3)]
        for s, target in targets.items()
    }
    assert collect_totals_by_source(plan_df) == expected


@given(HISTOGRAMS, st.floats(0, 1), st.integers(0, 9))
def test_knapsack_finds_sum_closest_to_budget(histogram, share, seed):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(share * (lengths @ counts))
    selected = select_counts_for_budget(lengths, counts, budget, seed)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert (
        (0 <= selected).all()
        and (selected <= counts).all()
        and abs(lengths @ selected - budget) == min_error
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 20_001)
    counts = np.maximum(10**9 // lengths**3, 1)
    budget = int(0.3 * (lengths @ counts))
    selected = select_counts_for_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected == budget
    assert [
        selected[bins].sum() / counts[bins].sum()
        for bins in (slice(50), slice(5000, None))
    ] == pytest.approx([0.3, 0.3], abs=0.02)


def test_handles_edge_case_rows(spark):
    # "B" sorts before "a" by code point and gets weight 3, but hits the epoch cap. The others split the remainder 1:2.
    rows = (
        [(1, "B", "x y"), (2, "B", None), (3, "a", "")]
        + [(4, "a", "one\xa0word")] * 20
        + [(None, None, "z")] * 14
    )
    plan_df = plan_mix(
        table(spark, rows, COLUMNS), (3, 1, 2), share=34 / 36, max_epochs=2
    )
    assert plan_df.count() == len(rows)
    assert collect_totals_by_source(plan_df) == {
        "B": [2, 4, 4],
        "a": [20, pytest.approx(10), 10],
        None: [14, pytest.approx(20), 20],
    }


def test_handles_named_weights_and_document_exceeding_budget(spark):
    rows = [
        (1, "books", "word " * 300_000),
        (2, "books", "short one"),
        (3, "spam", "buy now"),
        (4, "blank", " "),
    ]
    plan_df = plan_mix(table(spark, rows, COLUMNS), {"books": 1, "blank": 1}, share=0.1)
    assert count_row_occurrences(plan_df, "doc_id", "taken") == Counter(
        [(1, 0), (2, 2), (3, 0), (4, 0)]
    )


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark):
    rng = Random(0)
    rows = [
        (n, rng.choice("aaabc"), "w " * (7 if n % 3 else rng.randint(1, 50)))
        for n in range(400)
    ]
    docs = table(
        spark, rows + rows[:20] + [(None, "a", "no id"), (None, None, None)], COLUMNS
    )

    planned_counts = Counter()
    for row in plan_mix(docs, **queries.MIX).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    mixed_df = mix(docs.repartition(7), **queries.MIX)
    assert mixed_df.columns == docs.columns
    assert (
        count_row_occurrences(mixed_df, "doc_id", "source")
        == planned_counts
        != count_row_occurrences(mix(docs, **queries.MIX, seed=1), "doc_id", "source")
    )


def test_handles_empty_input(spark):
    assert plan_mix(table(spark, [], COLUMNS), (1,)).collect() == []
