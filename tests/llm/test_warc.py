"""WARC read and write tests. All pages and archives, including the malformed ones, are synthetic."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from barhouse.llm import queries
from barhouse.llm.warc import assemble_captures, read_warc, write_warc
from barhouse.sources.tables import table_path
from tests.llm.support import generate_text, table, count_row_occurrences
from tests.support.frames import read_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
CRAWL_TIMESTAMP = datetime(2025, 6, 2, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def expected_report(pages: list[tuple]) -> Counter:
    report = Counter()
    for page_id, _, html in set(pages):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        report[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    return report


def record(kind: str, name: str, block: bytes = b"", *extra_headers: str) -> bytes:
    content_type = (
        "application/warc-fields" if kind == "metadata" else "application/http"
    )
    headers = [
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{name}>",
        f"Content-Type: {content_type}",
        *extra_headers,
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert count_row_occurrences(
        queries.warc_round_trip(spark, sample_dir), *REPORT_COLUMNS
    ) == expected_report(pages)


def test_round_trip_handles_edge_cases_and_payload_skew(spark, tmp_path, either_join):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/ b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
        (None, "u", "hot"),
    ]
    pages += [(4, "twice", "<p>")] * 2 + [(5, "long", generate_text(1, 500_000))]
    pages += [
        (n, f"http://example.org/{n}", "hot" if n % 3 == 0 else f"page {n}")
        for n in range(300, 10, -1)
    ]
    table(spark, pages, PAGE_SCHEMA).write.parquet(table_path(str(tmp_path), "pages"))
    assert count_row_occurrences(
        queries.warc_round_trip(spark, str(tmp_path)), *REPORT_COLUMNS
    ) == expected_report(pages)


def test_archives_roll_over_and_contain_one_gzip_member_per_record(spark, tmp_path):
    archive_dir = tmp_path / "my archives 100%"
    pages = [
        (n, f"http://example.org/{n}?q#top", f"{n}{WARC_LIKE_PAYLOAD}")
        for n in range(30)
    ]
    write_warc(
        table(spark, pages, PAGE_SCHEMA),
        str(archive_dir),
        CRAWL_TIMESTAMP,
        archive_bytes=2000,
    )

    members = []
    for archive in archive_dir.iterdir():
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(list(archive_dir.glob("*.warc.gz"))) >= 10 and len(members) == 90
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    captures = {
        row.response.target_uri: row
        for row in assemble_captures(read_warc(spark, str(archive_dir))).collect()
    }
    assert {
        url: row.response.payload.decode() for url, row in captures.items()
    } == dict(page[1:] for page in pages)
    capture = captures[pages[7][1]]
    assert capture.request.http_head == "GET /7?q HTTP/1.1\r\nHost: example.org"
    assert (capture.response.date, capture.metadata[0].fields) == (
        "2025-06-02T12:00:00Z",
        {"page-id": ["7"]},
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, pages, PAGE_SCHEMA), str(archive_dir), CRAWL_TIMESTAMP)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), CRAWL_TIMESTAMP, min_revisit_bytes=4)
    assert count_row_occurrences(
        read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'"), "target_uri"
    ) == {("d",): 1}


def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    response = record(
        "response", "a", b"HTTP/1.1 200 OK\r\n\r\nbody", "WARC-Concurrent-To: <ask-a>"
    )
    (tmp_path / "one.warc").write_bytes(
        record("warcinfo", "info")
        + response * 2
        + record("request", "ask-b2", b"", "WARC-Concurrent-To: <b>")
        + record("request", "ask-b1", b"", "WARC-Concurrent-To: <b>")
        + record("request", "stray", b"", "WARC-Concurrent-To: <nothing>")
    )
    second_archive = (
        record("request", "ask-a")
        + record("revisit", "b", b"", "WARC-Refers-To: <a>")
        + record("revisit", "c", b"", "WARC-Refers-To: <elsewhere>")
        + record(
            "metadata",
            "both",
            b"via: x\r\n y\r\nvia: z",
            "WARC-Concurrent-To: <a>",
            "WARC-Concurrent-To: <b>",
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive))

    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    columns = (
        "capture_id",
        "request.record_id",
        "metadata.fields",
        "content.record_id",
        "content.payload_bytes",
    )
    expected_metadata = [{"via": ["x y", "z"]}]
    assert sorted(map(tuple, captures_df.select(*columns).collect())) == [
        ("<a>", "<ask-a>", expected_metadata, "<a>", 4),
        ("<b>", "<ask-b1>", expected_metadata, "<a>", 4),
        ("<c>", None, [], None, None),
    ]


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "torn.warc").write_bytes(record("response", "a", b"a long block")[:-10])
    with pytest.raises(PythonException, match="torn.warc: A record is cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table_produces_no_captures(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), CRAWL_TIMESTAMP)
    assert assemble_captures(read_warc(spark, str(tmp_path / "none"))).collect() == []
