"""Tests for toxicity filtering. The insults and their obfuscated variants are synthetic test data."""

from collections import Counter
from random import Random

import pytest

from barhouse.llm import queries
from barhouse.llm.deobfuscation import deobfuscate
from barhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import generate_text, table, count_row_occurrences, words

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot",
    "$tup1d L0SER": "stupid loser",
    "w0rthle$$": "worthless",
    "such a m o r o n, you": "such a moron you",
    "i.d.i.o.t and s-t-u-p-i-d": "idiot and stupid",
    "stuuuuupid looooser idiiot": "stupid loser idiot",
    "1 d i 0 t": "idiot",
    "m*r*n": "moron",
    "goooood book, 2024 (hello)": "good book 2024 hello",
    "moron### hello,you": "moron hello you",
    "Привет, नमस्ते": "привет नमस्ते",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs = [(900, None), (None, "no id")]
    labels = [(900, 0), (1, None), (None, 1), (5000, 1)]
    for doc_id in range(400):
        tokens = (
            words(rng, rng.randint(10, 150)) + "you and such a good book hello".split()
        )
        tokens += rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        docs.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    return train_toxicity_model(
        table(spark, docs), table(spark, labels + labels[:9], LABEL_SCHEMA)
    )


def test_held_out_accuracy(spark, sample_dir):
    large_dir = sample_dir.replace("sf0.01", "sf0.1")
    predictions_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_row_occurrences(
        predictions_df.filter("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.88
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.01
    )


def test_deobfuscates_text_and_preserves_plain_words(spark, model):
    deobfuscated_df = deobfuscate(
        table(spark, list(enumerate([*OBFUSCATION_CASES, None, "..."]))),
        model.character_model,
    )
    assert [row.text for row in deobfuscated_df.orderBy("doc_id").collect()] == [
        *OBFUSCATION_CASES.values(),
        "",
        "",
    ]


def test_handles_edge_case_rows_and_obfuscated_insults(spark, model):
    clean_text = generate_text(1, 60)
    insult = "you 1d10t, $tup1d l o s e r and w0rthle$$ mooooron"
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, generate_text(2, 100_000)),
        (None, "..."),
        (5, f"{clean_text} {insult}"),
    ]
    rows += [rows[-1], (6, f"{generate_text(2, 100_000)} {insult}")]
    docs = table(spark, rows)
    scores = score_toxicity(docs, model).collect()
    assert Counter(doc_id for doc_id, score in scores if score >= 0.5) == {5: 2, 6: 1}
    assert (
        len(scores) == len(rows)
        and dict(scores)[1] == dict(scores)[2] == min(score for _, score in scores) >= 0
    )

    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and count_row_occurrences(
        non_toxic_df, "doc_id", "text"
    ) == Counter(rows[:5])


def test_handles_empty_inputs(spark):
    untrained_model = train_toxicity_model(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(table(spark, [(1, "any t3xt")]), untrained_model).first().score
        < 0.5
    )
    assert score_toxicity(table(spark, []), untrained_model).collect() == []
