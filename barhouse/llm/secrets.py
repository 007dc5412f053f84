"""Detect credentials in text, using regexes for known formats and a randomness score for the rest.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is reported when it is much more likely under the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barhouse.llm.markov import MarkovChainSpec
from barhouse.llm.texts import (
    compute_histogram,
    extract_text_features,
    to_python_strings,
    encode_texts,
    sanitise_text,
)


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: the leftmost matches of `pattern` whose `group` has at least `shortest` characters.

    `hint` is a prefilter regex that lets Arrow skip most texts quickly. It must match every text
    that contains such a match.
    """

    kind: str
    pattern: str
    shortest: int
    hint: str
    group: int = 0

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield a (row index, match) pair for each match in `texts`."""
        pattern = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.hint)
        ).to_pylist():
            matches = pattern.finditer(texts[row].as_py())
            yield from (
                (row, match)
                for match in matches
                if len(match[self.group]) >= self.shortest
            )


# Known secret formats: a value assigned to a credential-like name, a cloud access key id, and a hexadecimal key.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=12,
        hint="(?i)passw|secret|token|api_?key",
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", shortest=18, hint="AKIA"),
    SecretPattern("hex", "[0-9a-f]{16,}", shortest=16, hint="[0-9a-f]{16}"),
)

# Candidate tokens for the Markov models to classify.
RANDOM_STRING_PATTERN = SecretPattern(
    "random", "[A-Za-z0-9+/_-]{16,}", shortest=16, hint="[A-Za-z0-9+/_-]{16}"
)

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_MARKOV_CHAIN = MarkovChainSpec(symbols=len(_ALPHABET) + 1, order=2)

# Stops a single transition from dominating the score, since any identifier may contain one unseen in training.
_MAX_LOG_LIKELIHOOD_RATIO = 4.0


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios of the random string model to the identifier model."""

    log_ratios: np.ndarray

    def randomness(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio per character. Positive means more likely random."""
        symbols, offsets = encode_texts(tokens, _encode_character)
        ratios = self.log_ratios[_MARKOV_CHAIN.cells(symbols)].astype(np.float64)
        return np.add.reduceat(ratios, offsets[:-1]) / (np.diff(offsets) - 1)


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov models by counting transitions in a single pass over `samples` (`text`, `is_random`).

    Unlabelled samples are ignored. If either class is missing, the model scores every token as 0.
    """

    def get_transition_bins(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        symbols, offsets = encode_texts(
            to_python_strings(batch["text"]), _encode_character
        )
        is_random = batch["is_random"].to_numpy(zero_copy_only=False)
        yield _MARKOV_CHAIN.cells(symbols) + np.repeat(
            is_random * _MARKOV_CHAIN.size, np.diff(offsets)
        )

    labelled = samples.select(sanitise_text(), "is_random").dropna()
    identifier_counts, random_counts = compute_histogram(
        labelled, get_transition_bins, 2 * _MARKOV_CHAIN.size
    ).reshape(2, -1)
    if not (identifier_counts.any() and random_counts.any()):
        return SecretModel(np.zeros(_MARKOV_CHAIN.size, np.float32))
    ratios = _MARKOV_CHAIN.log_probabilities(
        random_counts
    ) - _MARKOV_CHAIN.log_probabilities(identifier_counts)
    return SecretModel(
        np.clip(ratios, -_MAX_LOG_LIKELIHOOD_RATIO, _MAX_LOG_LIKELIHOOD_RATIO)
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_randomness: float = 1.0
) -> DataFrame:
    """Return a `secrets` array of spans (`kind`, `start`, `end`, `randomness`) per row of `docs` (`doc_id`, `text`).

    All matches of `KNOWN_PATTERNS` are reported, even if they overlap. Any other token of 16 or more
    characters is reported as `random` if its randomness exceeds `min_randomness`. Positions are
    zero-based code point offsets with an exclusive end. Spans are sorted by start, then pattern order.

    Texts are never truncated. Null or empty text has no spans. Duplicate rows and null ids are
    processed like any other row, and empty input returns an empty result.
    """
    rules = (*KNOWN_PATTERNS, RANDOM_STRING_PATTERN)

    def scan_texts(texts: pa.Array) -> list:
        matches = [
            (row, rule_idx, match)
            for rule_idx, rule in enumerate(rules)
            for row, match in rule.spans(texts)
        ]
        matches.sort(key=lambda item: (item[0], item[2].start(), item[1]))
        scores = model.randomness(
            [match[rules[rule_idx].group] for _, rule_idx, match in matches]
        )
        spans = [[] for _ in range(len(texts))]
        max_span_end = [0] * len(texts)
        for (row, rule_idx, match), score in zip(matches, scores.tolist(), strict=True):
            if rules[rule_idx] != RANDOM_STRING_PATTERN or (
                score > min_randomness and match.end() > max_span_end[row]
            ):
                spans[row].append((rules[rule_idx].kind, *match.span(), score))
                max_span_end[row] = max(max_span_end[row], match.end())
        return [spans]

    span_type = "STRUCT<kind STRING, start INT, end INT, randomness DOUBLE>"
    return extract_text_features(
        docs, lambda: scan_texts, f"secrets ARRAY<{span_type}>"
    )


def _encode_character(character: str) -> int:
    return _ALPHABET.find(character) + 1
