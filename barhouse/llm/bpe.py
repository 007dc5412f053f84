"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

Applying merges in rank order yields the unique token sequence in which every adjacent pair is
compatible: encoding just their bytes returns the same two tokens (Berglund and van der Merwe 2023).
The encoder therefore takes the longest token at each position, found in one Aho-Corasick scan, and
backtracks to shorter ones when a pair is incompatible. Each position is abandoned at most once, so
encoding runs in linear time.
"""

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.pieces import build_character_classes, split_pieces
from barhouse.llm.texts import (
    extract_text_features,
    lengths_to_offsets,
    expand_ranges,
    split_batch_by_weight,
    to_python_strings,
)

# Bytes that vocabulary files store unescaped. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Intermediate arrays use about 50 bytes per byte of text, and each cached piece or pair about 100 bytes.
_SLICE_BYTES = 1 << 19
_REMEMBERED = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, `merges` as (left, right, merged) rows in rank order, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE tokenizer from a `tokenizers` JSON file. Other tokenizer types raise ValueError."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        byte_decoder = {
            0x100 + index: byte
            for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
        }
        ids = model["vocab"]
        special = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = {
            id_: name.translate(byte_decoder).encode("latin-1")
            for name, id_ in ids.items()
            if name not in special
        }
        token_bytes |= {id_: name.encode() for name, id_ in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        return cls(
            [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 1)],
            merges.reshape(-1, 3),
            special,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode each row of `docs` (`doc_id`, `text`) as `token_ids`. With `round_trip`, also add the `decoded` text.

    Special token strings in the text map to their ids, and no special tokens are added. Texts are
    never truncated, and null or empty text yields no tokens. Duplicate rows and null document ids
    are processed like any other row. Empty input produces an empty result.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": vars(vocabulary)}
    )

    def init_tokeniser():
        # Workers reuse a broadcast value across tasks, so the lookup tables built here are cached with it.
        cache = broadcast_state.value
        if "encoder" not in cache:
            worker_vocabulary = Vocabulary(**cache["vocabulary"])
            cache["encoder"], cache["decoder"] = Encoder(worker_vocabulary), Decoder(
                worker_vocabulary.tokens
            )

        def tokenise(texts: pa.Array) -> list[pa.Array]:
            ids = cache["encoder"].encode(texts)
            return [ids, cache["decoder"].decode(ids)] if round_trip else [ids]

        return tokenise

    return extract_text_features(
        docs,
        init_tokeniser,
        "token_ids ARRAY<INT>" + ", decoded STRING" * round_trip,
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of `encoded` (`doc_id`, `token_ids`) to `text`, including special tokens.

    Null and unknown token ids are skipped, a null list decodes to an empty string, and invalid
    UTF-8 becomes U+FFFD. Duplicate rows and null document ids are processed like any other row.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(broadcast_tokens.value)
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for chunk in split_batch_by_weight(batch, lengths, _SLICE_BYTES // 4):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": decoder.decode(chunk["token_ids"]),
                    }
                )

    df = encoded.select("doc_id", F.col("token_ids").cast("ARRAY<BIGINT>"))
    return df.mapInArrow(
        decode_partition,
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, text STRING",
    )


class Encoder:
    """A backtracking BPE encoder. Bytes are represented as Latin-1 strings because the automaton requires strings."""

    def __init__(self, vocabulary: Vocabulary):
        token_strings = [token.decode("latin-1") for token in vocabulary.tokens]
        self._lengths = list(map(len, token_strings))
        self._special = {name.encode(): id_ for name, id_ in vocabulary.special.items()}
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special_names = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._classes = build_character_classes()

        # Record the rank and parts of the merge that forms each token. Skip merges that others always pre-empt.
        self._ranks = [-1] * len(token_strings)
        self._parts = {}
        self._pair_ranks = {}
        reachable = {
            id_ for id_, length in enumerate(self._lengths) if length == 1
        } - set(self._special.values())
        if len(reachable) < 256:
            raise ValueError("The vocabulary lacks a token for some byte.")
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                (
                    self._ranks[merged],
                    self._parts[merged],
                    self._pair_ranks[left, right],
                ) = (rank, (left, right), rank)
                reachable.add(merged)

        # The input is scanned in reverse, so matches ending at a position are the tokens that start there.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        token_to_id = {token_strings[id_]: id_ for id_ in reachable}
        self._shorter = [-1] * len(token_strings)
        for token, id_ in token_to_id.items():
            self._automaton.add_word(token[::-1], id_)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[id_] = next(
                (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id),
                -1,
            )
        self._automaton.make_automaton()

        # A full pair compatibility table would have billions of entries, so populate it lazily.
        self._compatible: dict[int, bool] = {}
        self._known_pieces: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        pieces, offsets = split_pieces(
            to_python_strings(texts), self._classes, self._special_names
        )
        pieces = pieces.dictionary_encode()
        distinct = to_python_strings(pieces.dictionary)
        piece_cache = self._known_pieces
        encoded = [
            piece_cache.pop(piece, None) or array("i", self._backtrack(piece)).tobytes()
            for piece in distinct
        ]
        piece_cache.update(zip(distinct, encoded, strict=True))
        for cache in (piece_cache, self._compatible):
            for oldest_key in list(islice(cache, max(len(cache) - _REMEMBERED, 0))):
                del cache[oldest_key]

        ids = np.frombuffer(b"".join(encoded), np.intc)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        piece_indices = pieces.indices.to_numpy()
        ordered_ids = ids[
            expand_ranges(
                lengths_to_offsets(lengths)[piece_indices], lengths[piece_indices]
            )
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[piece_indices])[offsets], ordered_ids
        )

    def _backtrack(self, piece: bytes) -> list[int]:
        if piece in self._special:
            return [self._special[piece]]
        # Positions are offsets from the end of the piece. The automaton reports each position's longest match first.
        longest_match = dict(
            reversed(list(self._automaton.iter(piece[::-1].decode("latin-1"))))
        )
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        tokens = []
        dead_ends = set()
        position = len(piece) - 1
        token = longest_match[position]
        while True:
            next_position = position - lengths[token]
            is_valid = next_position not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * len(lengths) + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if next_position < 0:
                    return tokens
                position = next_position
                token = longest_match[next_position]
            elif longest_prefix[token] >= 0:
                token = longest_prefix[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position += lengths[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens, undoing their merges in reverse to check."""
        ranks, rank_limit = self._ranks, inf
        while self._pair_ranks.get((left, right), inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                # When two merges have the same rank, the left one is applied first.
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Decoder:
    """Decodes token ids using one byte buffer and per-token offsets. Unknown ids map to an empty sentinel token."""

    def __init__(self, tokens: list[bytes]):
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([*map(len, tokens), 0])
        self._offsets = lengths_to_offsets(self._lengths)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._lengths) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        text_bytes = self._bytes[expand_ranges(self._offsets[ids], lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                text_bytes[start:end].decode(errors="replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )
