"""Deobfuscation of words disguised by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel: each run of identical characters has a few candidate
decodings, each with a cost. The candidates form a lattice, and the Viterbi algorithm finds the most
likely path under the channel model and a character language model trained on the corpus.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barhouse.llm.markov import MarkovChainSpec
from barhouse.llm.texts import (
    compute_histogram,
    extract_text_features,
    is_letter,
    split_words,
    to_python_strings,
    encode_texts,
    sanitise_text,
)

# Leetspeak characters mapped to the letters they can replace. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel model costs, as negative log probabilities.
LOOKALIKE_COST = 1.0
LITERAL_SIGN_COST = 6.0
FILLER_COST = 0.5
DOUBLING_COST = 5.0
STRETCHING_COST = 1.0

_PUNCTUATION = ".,;:?\"'()[]{}"

# The alphabet is the word boundary, the letters a to z, and five buckets shared by all other letters.
_CHAIN = MarkovChainSpec(symbols=32, order=3)

# Matches three or more space-separated characters, which are then joined with no-break spaces into one token.
_SPACED_OUT = re.compile(r"(?<![\w$@])\S(?:[ \t]\S(?![\w$@])){2,}")
_SPACED_OUT_HINT = r"(^|[^\pL\pN])\S[ \t]\S[ \t]\S([^\pL\pN]|$)"
_DOUBLED = re.compile(r"(.)\1")


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character language model on the words in `text`: 4 MB of log probabilities at any corpus size."""

    def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _CHAIN.cells(
            encode_texts(to_python_strings(batch["text"]), _encode_character)[0]
        )

    return _CHAIN.log_probabilities(
        compute_histogram(docs.select(sanitise_text()), iter_cell_indices, _CHAIN.size)
    )


def deobfuscate(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Return the deobfuscated `text` for each row of `docs` (`doc_id`, `text`), lower-cased and single-spaced.

    Punctuation around words is stripped, and tokens without letters, such as numbers, are left
    unchanged. Texts are never truncated, and a null text becomes empty. Duplicate rows and null ids
    are processed like any other row. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(character_model)

    def make_extractor():
        restorer = TextRestorer(broadcast_model.value)
        return lambda texts: [restorer.restore(texts)]

    return extract_text_features(docs, make_extractor, "text STRING")


class TextRestorer:
    """Per-task text deobfuscator with an LRU cache of decoded words."""

    def __init__(self, character_model: np.ndarray):
        log_probabilities = (
            memoryview(np.ascontiguousarray(character_model, np.float32))
            .cast("B")
            .cast("f")
        )
        self._decode = lru_cache(1 << 17)(
            partial(
                _viterbi,
                log_probabilities,
                lru_cache(1 << 12)(_get_candidate_decodings),
            )
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a batch of texts, processing each distinct word once."""
        words, offsets = split_words(_join_spaced_letters(pc.utf8_lower(texts)))
        tokens = to_python_strings(pc.utf8_trim(words.dictionary, _PUNCTUATION))
        # Skip decoding for alphabetic words with no doubled letters: their lattice has only one path.
        restored = [
            (
                token
                if token.isalpha() and not _DOUBLED.search(token)
                else self._decode(token)
            )
            for token in tokens
        ]
        padded_words = pa.array(
            [f"{word} " if word else "" for word in restored], pa.string()
        ).take(words.indices)
        return pc.ascii_rtrim(
            pc.binary_join(pa.ListArray.from_arrays(offsets, padded_words), ""), " "
        )


def _viterbi(log_probabilities: memoryview, readings_of: Callable, written: str) -> str:
    """Return the most likely decoding of the token `written`, which may be several words."""
    if not any(map(str.isalpha, written)):
        return " ".join(written.split())
    num_contexts = _CHAIN.size // _CHAIN.symbols
    # Best path to each language model context: its score and a linked list of its decodings.
    paths = {0: (0.0, None)}
    for character, run in groupby(written + " "):
        next_paths = {}
        for decoding, symbols, cost in readings_of(character, min(len(list(run)), 3)):
            for context, (score, backpointer) in paths.items():
                score -= cost
                for symbol in symbols:
                    cell_index = context * _CHAIN.symbols + symbol
                    score += log_probabilities[cell_index]
                    context = cell_index % num_contexts if symbol else 0
                if context not in next_paths or score > next_paths[context][0]:
                    next_paths[context] = (score, (decoding, backpointer))
        paths = next_paths

    decodings, backpointer = [], paths[0][1]
    while backpointer:
        decoding, backpointer = backpointer
        decodings.append(decoding)
    return " ".join("".join(reversed(decodings)).split())


def _encode_character(character: str) -> int:
    if not is_letter(character):
        return 0
    code_point = ord(character.lower()[0])
    return code_point - ord("a") + 1 if code_point < 128 else 27 + code_point % 5


def _get_candidate_decodings(
    character: str, run: int
) -> list[tuple[str, tuple[int, ...], float]]:
    """Return (text, symbols, cost) candidates for `character` repeated `run` times, where 3 means three or more."""
    # Costs of decoding the run as a single letter and as a double letter.
    length_costs = ([0.0], [DOUBLING_COST, 0.0], [STRETCHING_COST, STRETCHING_COST])[
        run - 1
    ]
    if is_letter(character):
        costs = {
            character * length: cost for length, cost in enumerate(length_costs, 1)
        }
    elif character == " ":
        costs = {" ": 0.0}
    else:
        letters = LOOKALIKES.get(character, "")
        is_likely_leet = letters and character not in "!*+|"
        costs = (
            {" ": LITERAL_SIGN_COST} if is_likely_leet else {" ": 0.0, "": FILLER_COST}
        )
        for letter in letters:
            costs |= {
                letter * length: LOOKALIKE_COST + cost
                for length, cost in enumerate(length_costs, 1)
            }
    return [
        (decoding, tuple(map(_encode_character, decoding)), cost)
        for decoding, cost in costs.items()
    ]


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Join each sequence of spaced-out characters, such as "w o r d", into a single token."""
    candidate_mask = pc.match_substring_regex(texts, _SPACED_OUT_HINT)
    joined = [
        _SPACED_OUT.sub(lambda run: "\xa0".join(run[0].split()), text)
        for text in to_python_strings(texts.filter(candidate_mask))
    ]
    return pc.replace_with_mask(texts, candidate_mask, pa.array(joined, texts.type))
