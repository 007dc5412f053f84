import re
import string
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import queries, region_search, shingles
from barhouse.llm.forest import build_lsh_forest, compute_num_trees
from barhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import generate_text, table, count_row_occurrences, words
from tests.support.frames import read_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_dedup(
    rows: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return Counter(
        (doc_id, len(shingle_sets[i]), min_ids[i], doc_id == min_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(tokens: list[str], rng: Random, num_edits: int) -> list[str]:
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.randrange(4)}"
    return edited


def build_clustered_corpus() -> list[tuple]:
    """Build a large cluster straddling the similarity threshold, a long edit chain, and pages sharing a footer."""
    rng = Random(1)
    original, chain_doc, footer = words(rng, 120), words(rng, 100), words(rng, 70)
    texts = [apply_random_edits(original, rng, rng.randint(0, 5)) for _ in range(250)]
    texts += [chain_doc := apply_random_edits(chain_doc, rng, 2) for _ in range(60)]
    texts += [words(rng, rng.randint(5, 40)) + footer for _ in range(150)]
    return list(
        zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts), strict=True)
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert count_row_occurrences(
        queries.near_dedup(spark, sample_dir)
    ) == brute_force_near_dedup(rows, 4)


@pytest.mark.parametrize(
    "nearness",
    [
        SimilarityConfig(4),
        SimilarityConfig(4, neighbours=0, block_nodes=24),
        SimilarityConfig(5, 0.7, leaf_size=2, block_shingles=5000),
    ],
    ids=["default", "search of regions alone", "other threshold"],
)
def test_finds_all_near_duplicates_in_dense_regions(spark, configure, nearness):
    # Use a small Arrow batch size so that many regions span batch boundaries.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rows = build_clustered_corpus()
    expected = brute_force_near_dedup(
        rows, nearness.shingle_words, round(100 * nearness.threshold)
    )
    assert (
        count_row_occurrences(find_near_duplicates(table(spark, rows), nearness))
        == expected
    )


def test_skips_pairwise_comparison_of_large_clusters_just_below_threshold(
    spark, monkeypatch
):
    rng = Random(2)
    original = words(rng, 300)
    texts = [
        [*text, f"page{n}"]
        for text in (original, apply_random_edits(original, rng, 11))
        for n in range(300)
    ]
    searched_dfs = []
    original_tiles = region_search._tiles
    monkeypatch.setattr(
        region_search,
        "_tiles",
        lambda df, *args: searched_dfs.append(df) or original_tiles(df, *args),
    )

    result_df = find_near_duplicates(
        table(spark, list(enumerate(map(" ".join, texts)))), SimilarityConfig(4)
    )
    assert count_row_occurrences(result_df, "component_id") == {(0,): 300, (300,): 300}
    assert [df.count() for df in searched_dfs] == [0]


def test_handles_edge_case_rows(spark, either_join):
    long_text = generate_text(1, 60_000)
    eleven_words = "a b c d e f g h i j k"
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "Two Words"),
            (5, "two\x0b\r words "),
            (6, "two\xa0words"),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (9, "twice the same row here"),
            (9, "twice the same row here"),
        ],
        *[
            (10, long_text),
            (11, long_text + " end"),
            (12, long_text[: len(long_text) // 2] + generate_text(2, 30_000)),
        ],
        # A Jaccard similarity of 8/10 is exactly at the threshold; 8/11 is below it.
        *[
            (13, eleven_words),
            (14, eleven_words + " l m"),
            (15, "x y z " + eleven_words),
            (None, "TWO WORDS"),
            (None, "no id at all"),
        ],
    ]
    expected = brute_force_near_dedup(rows, 4)
    assert {
        (14, 10, 13, False),
        (15, 11, 15, True),
        (2, 0, 2, True),
        (None, 1, 4, False),
    } <= expected.keys()
    assert (
        count_row_occurrences(
            find_near_duplicates(table(spark, rows), SimilarityConfig(4))
        )
        == expected
    )


def test_drop_keeps_one_full_row_per_cluster_with_null_or_duplicate_ids(spark):
    expected = [
        (1, generate_text(1, 199)),
        (3, generate_text(2, 200)),
        (4, None),
        (None, generate_text(3, 200)),
    ]
    docs = table(
        spark,
        [
            *expected,
            expected[0],
            (3, generate_text(1, 200)),
            (None, generate_text(1, 198)),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_splits_only_regions_exceeding_leaf_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    # All signatures share their first 64-bit word. Nodes 1 and 2 also share the second; nodes 3 and 4 share half of it.
    rows = [
        (1, [7, 1 << 48]),
        (2, [7, 1 << 48]),
        (3, [7, 2 << 48]),
        (4, [7, (2 << 48) + (1 << 16)]),
    ]
    nodes_df = table(spark, rows, "node BIGINT, signature ARRAY<BIGINT>")

    def collect_first_tree(leaf_size: int) -> set:
        return set(
            count_row_occurrences(
                build_lsh_forest(nodes_df, 2, leaf_size).filter("region = 7"),
                "node",
                "neighbour",
                "depth",
            )
        )

    assert collect_first_tree(4) == {(1, 1, 0), (2, 1, 4), (3, 1, 4), (4, 1, 4)}
    assert collect_first_tree(1) == {(1, 1, 0), (2, 1, 8), (3, 1, 4), (4, 3, 6)}
    assert compute_num_trees(0.8, 1e-6) == 27


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    left_sig, right_sig = shingles.compute_minhash_signatures(
        shingles.build_shingle_sets(pa.array(texts), 1), 2000, seed=0
    )
    assert (
        left_sig.view(np.uint16) == right_sig.view(np.uint16)
    ).mean() == pytest.approx(0.8, abs=0.02)
    assert (left_sig == right_sig).mean() == pytest.approx(0.8**4, abs=0.04)


def test_intersection_sizes_are_correct_across_multiple_passes(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 20)
    sets = [Random(seed).sample(range(60), 25) for seed in range(6)]
    counts = shingles.compute_intersection_sizes(pa.array(sets))
    assert all(
        counts[a, b] == len({*sets[a]} & {*sets[b]})
        for a in range(6)
        for b in range(6)
        if a != b
    )
