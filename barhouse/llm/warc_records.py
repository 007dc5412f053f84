"""The bytes of WARC records (ISO 28500), as tasks write and read them one at a time."""

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"

# Header fields by their name in lower case. Only WARC-Concurrent-To may occur more than once.
Fields = dict[str, list[str]]

_MAX_LINE_BYTES = 1 << 24


class MalformedArchiveError(ValueError):
    """A file is cut off, or is not a sequence of WARC records."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, the customary digest of web archives."""
    return b32encode(sha1(payload).digest()).decode()


def compress_record(
    fields: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """One record as a gzip member of its own, so that an index can point to it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    record = (
        f"WARC/1.1\r\n{head}Content-Length: {len(block)}".encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )
    return zlib.compress(record, level, wbits=31)


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """The fields and block of each record of an uncompressed stream. Blocks are taken by length, never searched."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(f"A record begins with {version[:40]!r}.")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length, *_ = fields.get("content-length", [""])
        if (
            not line
            or not length.isdecimal()
            or len(block := stream.read(int(length))) < int(length)
        ):
            raise MalformedArchiveError("A record is cut off, or has no length.")
        yield fields, block


def parse_fields(head: bytes) -> Fields:
    """Lines of `Name: value`. One that begins with white space continues the line before it."""
    fields, values = {}, [""]
    for line in head.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t"):
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        elif ":" in line:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields
