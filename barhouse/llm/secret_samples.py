"""Synthetic labelled training data for the secret detection models, for users without their own.

Real credentials should not be stored as training data, and are not needed: they are generated
randomly from a few well-known alphabets. Ordinary identifiers are simulated by joining corpus
words or programming terms in common naming styles.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.texts import to_python_strings, iter_text_slices, sanitise_text

# Alphabets for generated keys: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in source code, paths and URLs.
PROGRAMMING_WORDS = """
    abstract access account add address api application array async attribute author back base batch block buffer
    build builder button cache call change check class client close column com command config connection content
    context controller count create current data database date default delete directory display document download
    element engine error event example exception export factory field file filter find first font format frame from
    function get global group handler header height home http image index input instance interface item java json key
    label last layout length library line link list load local log main manager map max message method min model
    module name network new next node number object of open option order output package page parse path policy pool
    post print process product property provider public query queue read request resource response result retry
    schema search select server service session set settings size source start state static status stream string
    style system table target task template test text thread time timeout to type update user util value version
    view width window with worker write zone
""".split()

_WORD = re.compile(r"\b[A-Za-z][a-z]{1,30}\b")


def synthesise_samples(
    docs: DataFrame, num_docs: int = 2000, pairs_per_doc: int = 64, seed: int = 0
) -> DataFrame:
    """Generate samples (`text`, `is_random`) from the words in about `num_docs` rows of `docs` (`doc_id`, `text`).

    Each sampled row produces `pairs_per_doc` identifiers and the same number of random strings.
    Rows are sampled by a hash of their id, and the output depends only on `seed` and the text.
    Null or empty text falls back to programming words. Empty input produces no samples.
    """
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), max(docs.count(), 1)) < num_docs
    )

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            samples = []
            for text in to_python_strings(batch["text"]):
                rng = Random(f"{seed} {text}")
                words = _WORD.findall(text) or PROGRAMMING_WORDS
                for _ in range(pairs_per_doc):
                    samples += [
                        _generate_identifier(
                            rng.choice((words, PROGRAMMING_WORDS)), rng
                        ),
                        _generate_random_key(rng),
                    ]
            yield pa.record_batch(
                {"text": samples, "is_random": [False, True] * (len(samples) // 2)}
            )

    return sampled_docs.select(sanitise_text()).mapInArrow(
        generate_samples, "text STRING, is_random BOOLEAN"
    )


def _generate_identifier(words: list[str], rng: Random) -> str:
    case_fn = rng.choice(
        (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
    )
    parts = [case_fn(word) for word in rng.choices(words, k=rng.randint(2, 5))]
    if case_fn is str.capitalize and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    if rng.random() < 0.2:
        parts.insert(
            rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 4)))
        )
    if rng.random() < 0.05:
        parts = [str(rng.randrange(10_000)).zfill(rng.choice((2, 4))) for _ in parts]
    return rng.choice(("", "", "_", "_", "-", "/")).join(parts)


def _generate_random_key(rng: Random) -> str:
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
