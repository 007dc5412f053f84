import os
import sys
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barhouse.llm import bpe, queries
from barhouse.llm.bpe import Encoder, Vocabulary, decode, encode
from tests.llm.support import generate_text, table, count_row_occurrences
from tests.support.frames import read_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
END_OF_TEXT_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *"''sstdmlrev  \n\t\xa0\x1c\u3000.-1é中😀\x00",
    "'ll",
    "'re",
    "the",
    "aaa",
    "00",
    "<|",
    END_OF_TEXT_TOKEN,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(TOKENIZER_DIR / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def assert_same_ids(vocabulary, library):
    encoder = Encoder(vocabulary)

    def assert_ids_match(texts: list[str]) -> None:
        for text, ids in zip(
            texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
        ):
            assert ids == library.encode(text, add_special_tokens=False).ids, ascii(
                text[:200]
            )

    return assert_ids_match


def test_sample_matches_tokenizers_library(spark, sample_dir, library):
    expected = Counter()
    for row in read_rows(sample_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected[
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        ] += 1
    assert count_row_occurrences(queries.bpe_round_trip(spark, sample_dir)) == expected


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_batches_match_library(assert_same_ids, texts):
    assert_same_ids(texts)


def test_word_boundaries_match_library_across_unicode_planes(assert_same_ids):
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 53),
    ]
    assert_same_ids(
        [
            "".join(f"{chr(cp)}'s" for cp in codepoints[i : i + 50])
            for i in range(0, len(codepoints), 50)
        ]
    )


def test_long_pretokens_and_concatenated_tokens_match_library(
    assert_same_ids, vocabulary
):
    alpha_tokens = [token.decode() for token in vocabulary.tokens if token.isalpha()]
    assert_same_ids(["a" * 100_001, "=-" * 30_000, "0" * 9999, " " * 5000])
    assert_same_ids(["".join(Random(0).choices(alpha_tokens, k=50_000))])


def test_cache_eviction_does_not_change_token_ids(assert_same_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 10)
    for seed in range(3):
        assert_same_ids([generate_text(seed, 500)])


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, f"a{END_OF_TEXT_TOKEN} b"),
        (3, f"a{END_OF_TEXT_TOKEN} b"),
        (None, "né 😀"),
        (4, generate_text(1, 500_000)),
    ]
    decoded_df = decode(encode(table(spark, rows), vocabulary), vocabulary)
    assert count_row_occurrences(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_invalid_token_ids(spark, vocabulary, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(1, None), (2, [64, None, -1, 99_999, 65]), (3, partial_char_ids)]
    decoded_df = decode(
        table(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>"), vocabulary
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "ab",
        3: library.decode(partial_char_ids),
    }


def test_handles_empty_input(spark, vocabulary):
    assert decode(encode(table(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(TOKENIZER_DIR / "word_bpe_49k.json")
