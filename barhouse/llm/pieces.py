r"""Pre-tokenisation for byte-level BPE: split texts into the pieces within which merges are applied.

The pieces are the matches of the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a piece starts at a character depends only on a few surrounding characters, so boundary
detection is vectorised over a whole batch of texts.
"""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barhouse.llm.texts import to_code_points, lengths_to_offsets

# Contraction suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def build_character_classes() -> np.ndarray:
    """Map every code point to its character class using Arrow's Unicode tables, which are newer than Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 1 << 16):
        code_points = plane[(plane < 0xD800) | (plane > 0xDFFF)]
        characters = _split_at_offsets(
            code_points.tobytes().decode("utf-32-le"), np.arange(len(code_points))
        ).cast(pa.large_string())
        classes[
            code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
        ] = _LETTER
        classes[
            code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
        ] = _NUMBER
    classes[to_code_points(WHITE_SPACE)] = _WHITE
    return classes


def split_pieces(
    texts: list[str], classes: np.ndarray, atomic_pattern: re.Pattern
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces as UTF-8 and each text's offsets into them. Each `atomic_pattern` match is a single piece."""
    joined = "".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = to_code_points(joined)
    char_classes = classes.take(code_points)

    # Pieces never cross a hard boundary: the start or end of a text or an atomic token.
    hard_boundaries = np.zeros(len(code_points) + 1, bool)
    in_atomic_token = np.zeros(len(code_points), bool)
    hard_boundaries[offsets] = True
    for text, offset in zip(texts, offsets.tolist(), strict=False):
        for match in atomic_pattern.finditer(text):
            hard_boundaries[[offset + match.start(), offset + match.end()]] = True
            in_atomic_token[offset + match.start() + 1 : offset + match.end()] = True

    # Start a piece wherever the character class changes, except that one leading space attaches to the next piece.
    is_start = hard_boundaries.copy()
    is_whitespace = char_classes == _WHITE
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run when non-whitespace follows.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for distance, letter in enumerate(suffix, 1):
            positions = positions[~hard_boundaries[positions + distance]]
            positions = positions[code_points[positions + distance] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(suffix) + 1] = False, True

    starts = np.flatnonzero(is_start[:-1] & ~in_atomic_token)
    return _split_at_offsets(joined, starts), np.searchsorted(starts, offsets)


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.Array:
    """Split `text` at the given character offsets, returning zero-copy views of its UTF-8 encoding."""
    encoded = text.encode()
    char_byte_offsets = np.flatnonzero(
        (np.frombuffer(encoded, np.uint8) & 0xC0) != 0x80
    )
    offsets = np.append(char_byte_offsets[starts], len(encoded))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(encoded)],
    )
