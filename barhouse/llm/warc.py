"""Write pages to WARC archives, read archives, and assemble their records into captures.

A capture represents one fetch: a response (or a revisit, if the payload was already archived) plus
its concurrent request and metadata records. These can be in any file and the reference can go in
either direction, so captures are assembled by joining on record ids rather than reading sequentially.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import count
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.lookups import skew_safe_left_join
from barhouse.llm.warc_records import (
    HEADER_TERMINATOR,
    Fields,
    MalformedArchiveError,
    compress_record,
    parse_fields,
    parse_records,
    payload_digest,
)
from barhouse.sources.tables import ddl_to_arrow_schema
from barhouse.storage.files import Folder
from barhouse.storage.objects import to_arrow_location
from barhouse.storage.scratch import materialise

RECORD_COLUMNS = """
    archive STRING, position BIGINT, record_type STRING, record_id STRING, concurrent_to ARRAY<STRING>,
    refers_to STRING, target_uri STRING, date STRING, http_head STRING, fields MAP<STRING, ARRAY<STRING>>,
    payload_bytes BIGINT, payload_digest STRING, payload BINARY"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 28,
    compression_level: int = 1,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to an empty directory as WARC files of up to about `archive_bytes`.

    Each page gets a request, a response with its HTML in UTF-8, and a metadata record with its
    `page-id`. Payloads of at least `min_revisit_bytes` are deduplicated: only the page with the
    lowest id gets the response. The others get a revisit record that refers to it, and store that id
    as `original-page-id`. File names and contents are determined by each task's rows, and files are
    written atomically, so tasks are safe to retry.

    Null HTML is written as empty, and HTML is never truncated. A null URL becomes `about:blank`, and
    whitespace in URLs is percent-encoded. Null ids sort last. Duplicate rows produce duplicate
    records with the same ids, which are read back as one capture. Empty input writes no files.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.last_name("*"):
        raise FileExistsError(f"{output_dir} is not empty.")
    location = to_arrow_location(target.uri)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce("html", F.lit("")).cast("BINARY")
    url = F.coalesce(
        F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit("about:blank")
    )
    content_hash = F.unhex(F.sha2(payload, 256))
    df = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    # Sort key among pages with the same payload, also used to derive their record ids.
    df = df.withColumn(
        "identity", F.struct(F.isnull("page_id"), "page_id", F.xxhash64("url"))
    )

    grouped = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = grouped.agg(
        F.min("identity").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    revisit_target = F.nullif(F.col("original"), F.col("identity"))
    with_originals = skew_safe_left_join(
        df, originals.drop("pages"), "content", "page_id"
    ).withColumns(
        {
            "identity": F.col("identity").cast("STRING"),
            "original": revisit_target.cast("STRING"),
            "original_page_id": revisit_target["page_id"],
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        captures = (
            _serialise_capture(page, date, compression_level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for name in _write_archives(
            captures,
            location,
            f"part-{TaskContext.get().partitionId():06d}",
            archive_bytes,
        ):
            yield pa.record_batch({"archive": [name]})

    archives = with_originals.sortWithinPartitions(
        "page_id", "url", "content"
    ).mapInArrow(write_partition, "archive STRING")
    archives.write.format("noop").mode("append").save()


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a directory into one `RECORD_COLUMNS` row per record.

    Tasks stream their files and hold only a few records in memory at a time. `payload_bytes` and
    `payload_digest` are computed from the bytes after any HTTP headers, without decoding the transfer
    encoding. If `payloads` is false, `payload` is null. `fields` holds the parsed content of
    `application/warc-fields` records. A corrupt file raises `MalformedArchiveError` with the file
    name, and a directory without archives returns no rows.
    """
    schema = ddl_to_arrow_schema(RECORD_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for position, (fields, block) in enumerate(_read_archive_records(path)):
                rows.append((path, position, *_record_to_row(fields, block, payloads)))
                buffered_bytes += len(block) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    if not Folder(spark, input_dir).last_name("*"):
        return spark.createDataFrame(schema.empty_table(), RECORD_COLUMNS)
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path").mapInArrow(read_partition, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response or revisit in the `records` returned by `read_warc`.

    Returns `capture_id`, `response` (the record itself), its `request`, its `metadata` array, and
    `content`. `content` has the `record_id`, `payload_bytes` and `payload_digest` of the response
    that holds the payload: the record itself or, for a revisit, the original response.

    A request or metadata record belongs to a capture if either references the other as concurrent.
    If there are several requests, the one with the lowest id is used. Orphaned records and records
    without an id are dropped. A revisit whose original response is missing has null `content`.
    Repeated records are deduplicated.
    """
    records = materialise(records.dropna(subset="record_id"))
    capture_id = F.col("record_id").alias("capture_id")
    is_primary = F.col("record_type").isin("response", "revisit")
    primary = records.filter(is_primary)
    related = records.filter(F.col("record_type").isin("request", "metadata"))

    # Spark cannot compare maps, so convert `fields` to an array of entries for the aggregation.
    record_struct = F.struct(
        "record_id", "date", "http_head", F.map_entries("fields").alias("fields")
    ).alias("part")
    referencing = related.select(
        F.explode("concurrent_to").alias("capture_id"), "record_type", record_struct
    )
    primary_refs = primary.select(
        capture_id, F.explode("concurrent_to").alias("record_id")
    )
    referenced = related.join(primary_refs, "record_id").select(
        "capture_id", "record_type", record_struct
    )
    is_request = F.col("record_type") == "request"
    related_by_capture = (
        referencing.unionByName(referenced)
        .groupBy("capture_id")
        .agg(
            F.min(F.when(is_request, F.col("part")))
            .dropFields("fields")
            .alias("request"),
            F.sort_array(F.collect_set(F.when(~is_request, F.col("part")))).alias(
                "metadata"
            ),
        )
    )

    is_response = F.col("record_type") == "response"
    content = F.struct("record_id", "payload_bytes", "payload_digest")
    original_ids = (
        primary.filter(~is_response)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    originals = (
        primary.filter(is_response)
        .join(original_ids, "record_id")
        .groupBy(F.col("record_id").alias("refers_to"))
    )
    resolved = skew_safe_left_join(
        primary,
        originals.agg(F.min(content).alias("revisited")),
        "refers_to",
        "record_id",
    ).select(
        capture_id,
        F.struct(*(name for name in records.columns if name != "fields")).alias(
            "response"
        ),
        F.when(is_response, content).otherwise(F.col("revisited")).alias("content"),
    )

    metadata = F.transform(
        F.coalesce("metadata", F.array()),
        lambda record: record.withField(
            "fields", F.map_from_entries(record["fields"])
        ).dropFields("http_head"),
    )
    captures = resolved.dropDuplicates(["capture_id"]).join(
        related_by_capture, "capture_id", "left"
    )
    return captures.select(
        "capture_id", "response", "request", metadata.alias("metadata"), "content"
    )


def _make_record_id(content_hash: bytes, page_key: str, record_type: str) -> str:
    return f"<{UUID(bytes=sha256(content_hash + f'{page_key}{record_type}'.encode()).digest()[:16], version=5).urn}>"


def _serialise_capture(page: dict, date: str, compression_level: int) -> bytes:
    """Serialise a page as compressed request, response (or revisit) and metadata records."""
    payload = page["payload"]
    url = re.sub(r"[\x00-\x20\x7f\s]", lambda match: quote(match[0]), page["url"])
    request_id, response_id, metadata_id = (
        _make_record_id(page["content"], page["identity"], record_type)
        for record_type in ("request", "response", "metadata")
    )
    common_fields = [("WARC-Date", date), ("WARC-Target-URI", url)]

    response_fields = [
        ("WARC-Record-ID", response_id),
        *common_fields,
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
    ]
    response_fields.append(("Content-Type", "application/http;msgtype=response"))
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["original"] is None:
        response = compress_record(
            [("WARC-Type", "response"), *response_fields],
            http_head + payload,
            compression_level,
        )
    else:
        original_id = _make_record_id(page["content"], page["original"], "response")
        response_fields += [
            ("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE),
            ("WARC-Refers-To", original_id),
        ]
        response = compress_record(
            [("WARC-Type", "revisit"), *response_fields], http_head, compression_level
        )

    def build_related_record(
        record_type: str, record_id: str, content_type: str, block: str
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            *common_fields,
            ("WARC-Concurrent-To", response_id),
        ]
        return compress_record(
            [*fields, ("Content-Type", content_type)], block.encode(), compression_level
        )

    host, path = _HOST_AND_PATH.match(url).groups("")
    request_block = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    ids = {"page-id": page["page_id"], "original-page-id": page["original_page_id"]}
    metadata_block = "".join(
        f"{name}: {quote(str(value))}\r\n"
        for name, value in ids.items()
        if value is not None
    )
    request = build_related_record(
        "request", request_id, "application/http;msgtype=request", request_block
    )
    return (
        request
        + response
        + build_related_record(
            "metadata", metadata_id, "application/warc-fields", metadata_block
        )
    )


def _write_archives(
    captures: Iterator[bytes], location: str, prefix: str, archive_bytes: int
) -> Iterator[str]:
    """Write captures to files that roll over at `archive_bytes`, and yield the file names.

    Each file is written under a hidden temporary name and renamed once complete.
    """
    fs, base_dir = FileSystem.from_uri(location)
    for file_idx, first_capture in zip(count(), captures):
        fs.create_dir(base_dir)
        temp_path = f"{base_dir}/.draft-{uuid4().hex}"
        name = f"{prefix}-{file_idx:04d}.warc.gz"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            bytes_written = stream.write(first_capture)
            while bytes_written < archive_bytes and (capture := next(captures, None)):
                bytes_written += stream.write(capture)
        fs.move(temp_path, f"{base_dir}/{name}")
        yield name


def _read_archive_records(uri: str) -> Iterator[tuple[Fields, bytes]]:
    fs, path = FileSystem.from_uri(to_arrow_location(uri))
    with fs.open_input_stream(path, compression="detect") as stream:
        try:
            yield from parse_records(io.BufferedReader(stream, _BUFFER_BYTES))
        except (MalformedArchiveError, OSError) as error:
            raise MalformedArchiveError(f"{uri}: {error}") from error


def _record_to_row(fields: Fields, block: bytes, include_payload: bool) -> tuple:
    """Convert a record to its `RECORD_COLUMNS` values, starting at `record_type`."""
    record_type, record_id, refers_to, uri, date, content_type = (
        fields[name][0] if name in fields else None
        for name in (
            "warc-type",
            "warc-record-id",
            "warc-refers-to",
            "warc-target-uri",
            "warc-date",
            "content-type",
        )
    )
    http_head = None
    block_fields = None
    payload = block
    content_type = (content_type or "").lower()
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(HEADER_TERMINATOR)
        http_head = http_head.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        block_fields = parse_fields(block)
    metadata = (
        record_type,
        record_id,
        fields.get("warc-concurrent-to", []),
        refers_to,
        uri,
        date,
        http_head,
        block_fields,
    )
    return (
        *metadata,
        len(payload),
        payload_digest(payload),
        payload if include_payload else None,
    )
