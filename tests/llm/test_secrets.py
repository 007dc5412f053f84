"""Tests for secret scanning. All keys and passwords in this file are fake."""

import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from barhouse.llm import queries
from barhouse.llm.markov import MarkovChainSpec
from barhouse.llm.secret_samples import KEY_ALPHABETS, synthesise_samples
from barhouse.llm.secrets import scan_secrets, train_secret_model
from tests.llm.support import table
from tests.support.frames import read_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_API_KEY = "q8Zr2LxV0pKd7TnB4wYh1GsJ"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        synthesise_samples(queries.read_corpus(spark, sample_dir))
    )


def expected_secret_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, model, rows) -> Counter:
    results = scan_secrets(table(spark, rows), model).collect()
    return Counter(
        (row.doc_id, tuple(span[:3] for span in row.secrets)) for row in results
    )


def test_sample_matches_reference_regexes(spark, sample_dir):
    actual = {
        row.doc_id: tuple(row[1:])
        for row in queries.secret_scan(spark, sample_dir).collect()
    }
    expected = {}
    for row in read_rows(sample_dir, "documents"):
        spans = expected_secret_spans(row["text"])
        kind_counts = Counter(span[0] for span in spans)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(spans_str.encode()).hexdigest()
        expected[row["doc_id"]] = (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            spans_str,
        )
    assert actual == expected


def test_known_pattern_boundary_cases(spark, model):
    texts = [
        "😀 PassWord' :  'aaaaaaaaaaaa' passwd=aaaaaaaaaaa",
        "token=secret: aaaaaaaaaaaaa to\N{KELVIN SIGN}en=aaaaaaaaaaaaa token=\taaaaaaaaaaaaa",
        f"AKIA{'1' * 16} api_key={'ab' * 8} {'c' * 15}",
    ]
    expected = [
        (("assign", 2, 28),),
        (),
        (("access", 0, 20), ("hex", 4, 20), ("assign", 21, 45), ("hex", 29, 45)),
    ]
    assert [tuple(expected_secret_spans(text)) for text in texts] == expected
    assert scan(spark, model, list(enumerate(texts))) == Counter(enumerate(expected))


def test_distinguishes_held_out_keys_from_identifiers(model):
    rng = Random(7)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in KEY_ALPHABETS
        for _ in range(100)
    ]
    identifiers = [
        name
        for module in (np, np.testing, pytest, re, string)
        for name in dir(module)
        if len(name) >= 16
    ]
    identifiers += [
        "getElementsByTagName",
        "MAX_RETRY_ATTEMPTS",
        "usr/local/share/fonts",
        "2024-01-15-quarterly-report",
    ]
    assert (model.randomness(keys) > 1).mean() > 0.95
    assert len(identifiers) > 40 and (model.randomness(identifiers) > 1).mean() < 0.03


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, f"use {FAKE_API_KEY}"),
        (3, f"use {FAKE_API_KEY}"),
        (None, f"secret={FAKE_API_KEY}"),
    ]
    rows.append((4, "é " * 1_500_000 + FAKE_API_KEY))
    expected = [
        (1, ()),
        (2, ()),
        *[(3, (("random", 4, 28),))] * 2,
        (None, (("assign", 0, 31),)),
    ]
    assert scan(spark, model, rows) == Counter(
        [*expected, (4, (("random", 3_000_000, 3_000_024),))]
    )


def test_handles_empty_inputs(spark):
    untrained_model = train_secret_model(synthesise_samples(table(spark, [])))
    assert scan(spark, untrained_model, [(1, f"{FAKE_API_KEY} {'f' * 16}")]) == {
        (1, (("hex", 25, 41),)): 1
    }
    assert scan(spark, untrained_model, []) == {}


def test_markov_chain_resets_context_at_separators_and_probabilities_sum_to_one():
    chain = MarkovChainSpec(symbols=10, order=2)
    cells = chain.cells(np.array([0, 1, 2, 3, 0, 4, 0, 0]))
    assert cells.tolist() == [0, 1, 12, 123, 230, 4, 40, 0]
    probabilities = np.exp(
        chain.log_probabilities(np.bincount(cells, minlength=chain.size))
    ).reshape(100, 10)
    assert (
        probabilities[1:].sum(axis=1) == pytest.approx(1, abs=1e-5)
        and probabilities[12].argmax() == 3
    )
