from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import language, queries
from barhouse.llm.language import identify_languages, train_language_model
from tests.llm.support import table, count_row_occurrences

COLUMNS = "text STRING, lang STRING"
EXAMPLES = [
    ("the weather is fine and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    (None, "en"),
    ("text without a language", None),
]


def test_held_out_accuracy(spark, sample_dir):
    predictions = (
        queries.language_id(spark, sample_dir)
        .join(queries.read_corpus(spark, sample_dir), "doc_id")
        .collect()
    )
    held_out_correct = [
        row.lang == row.lang_pred for row in predictions if row.held_out
    ]
    assert (
        0.28 < len(held_out_correct) / len(predictions) < 0.39
        and np.mean(held_out_correct) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows(spark):
    model = train_language_model(table(spark, EXAMPLES, COLUMNS))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½ ☃"),
        (4, "ДЕТИ!"),
        (4, "ДЕТИ!"),
        (None, "THE%%% GARDEN***"),
    ]
    rows.append(
        (5, "the children are playing " * 10_000 + "die Kinder spielen " * 40_000)
    )
    predictions_df = identify_languages(table(spark, rows), model)
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "ru"),
        (4, "ru"),
        (None, "en"),
        (5, "de"),
    ]
    assert model.languages == ["de", "en", "ru"]
    assert count_row_occurrences(predictions_df, "doc_id", "lang_pred") == Counter(
        expected
    )
    assert count_row_occurrences(
        predictions_df.filter("lang_pred = 'und'"), "score"
    ) == {(0.0,): 3}


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        table(spark, [("same words", "yy"), ("same words", "xx")], COLUMNS)
    )
    assert count_row_occurrences(
        identify_languages(table(spark, [(1, "words")]), model)
    ) == {(1, "xx", 0.5): 1}


def test_scores_count_each_ngram_once_regardless_of_batching(monkeypatch):
    monkeypatch.setattr(language, "_WINDOW", 5)
    texts = ["ab, c", "", "hello"]
    # N-gram counts for n = 1 to 4: " ab " has 2, 3, 2, 1; " c " has 1, 2, 1, 0; " hello " has 5, 6, 5, 4.
    unit_weights = (np.arange(1 << language.BUCKET_BITS) > 0).astype(np.float32)[None]
    assert language._compute_log_likelihoods(
        pa.array(texts), unit_weights
    ).ravel().tolist() == [12, 0, 20]
    weights = unit_weights * np.random.default_rng(0).random(
        unit_weights.shape, np.float32
    )
    unbatched_scores = [
        language._compute_log_likelihoods(pa.array([text]), weights)[0, 0]
        for text in texts
    ]
    assert language._compute_log_likelihoods(
        pa.array(texts), weights
    ).ravel() == pytest.approx(unbatched_scores)


def test_handles_empty_inputs(spark):
    model = train_language_model(table(spark, [], COLUMNS))
    assert count_row_occurrences(
        identify_languages(table(spark, [(1, "words")]), model)
    ) == {(1, "und", 0.0): 1}
    assert identify_languages(table(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            table(
                spark,
                [("text", str(n)) for n in range(language.MAX_LANGUAGES + 1)],
                COLUMNS,
            )
        )
