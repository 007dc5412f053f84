from math import inf, nan

import numpy as np
import pytest

from barhouse.llm import queries
from barhouse.llm.neighbours import Quantised, find_nearest_neighbours
from tests.llm.support import run_reference_sql, table
from tests.support.frames import assert_same_rows

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_reference_sql(sample_dir, "nearest_vectors"),
    )


@pytest.mark.parametrize("block_values", [300, 1 << 21])
def test_full_recall_with_duplicates_and_vectors_within_quantisation_error(
    spark, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(450, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-3 * rng.normal(size=(150, 16))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id in range(0, 450, 10):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_ids = sorted(set(range(450)) - {query_id}, key=lambda i: (-scores[i], i))[
            :5
        ]
        expected += [
            dict(query_id=query_id, rank=rank, vec_id=i, score=scores[i])
            for rank, i in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_values
        ),
        expected,
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_bounds_contain_exact_cosine_similarity(dimensions):
    vectors = np.random.default_rng(dimensions).standard_cauchy(size=(60, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ((lower, upper),) = Quantised.of(vectors).cosine_bounds(Quantised.of(vectors))
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    rows += [(1, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(spark, rows, EMBEDDING_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, 5
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 3, -1.0),
    ]


def test_handles_empty_queries_or_corpus(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    one_row_df = table(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, one_row_df, 5).collect()
        == find_nearest_neighbours(one_row_df, empty_df, 5).collect()
        == []
    )
