"""Read and write text files with exact names, represented as rows of `object_key` and `body`.

Spark's writers generate their own file names. The closest alternative, one partition per key, makes
the driver track and move every directory. Instead, each task writes its own files directly through
Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TextIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.json_values import to_utc_ntz
from barhouse.storage.files import Folder

MAX_BODY_BYTES = 1 << 25


def to_arrow_location(uri: str) -> str:
    """Convert a Hadoop URI to a path or URI that Arrow's file systems accept."""
    if uri.startswith("file:"):
        return re.sub("^file:/+", "/", uri)
    return quote(re.sub("^s3a:", "s3:", uri), safe=":/@")


def read_objects(
    spark: SparkSession,
    root: str,
    folder: str = "",
    names: str = "*",
    stream_large: bool = True,
) -> DataFrame:
    """Recursively read the files under `root`/`folder` that match the glob `names`.

    Each row has `object_key` (relative to `root`), `landed_at` and `body`. With `stream_large`, files
    larger than `MAX_BODY_BYTES` have a null body and a `path` to pass to `open_text`. Zero-byte files have
    an empty body and a null `landed_at`. Names that start with a dot or an underscore are skipped.
    """
    files_df = spark.read.load(
        f"{root}/{folder}", "binaryFile", recursiveFileLookup=True, pathGlobFilter=names
    )
    root_pattern = re.sub("/+", "/+", re.escape(f"{Folder(spark, root).uri}/"))

    def extract_object_key(uri_col: str) -> Column:
        # A plus sign is literal in a URI, so escape it to stop url_decode from turning it into a space.
        path = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
        return F.regexp_replace(path, f"^{root_pattern}", "").alias("object_key")

    metadata_cols = extract_object_key("_metadata.file_path"), to_utc_ntz(
        F.col("modificationTime")
    ).alias("landed_at")
    is_large = (F.col("length") > MAX_BODY_BYTES) & stream_large
    small_df = files_df.filter(~is_large).select(
        *metadata_cols, F.col("content").cast("STRING").alias("body")
    )
    large_df = files_df.filter(is_large).select(*metadata_cols, "path")

    # Spark lists zero-byte files but never scans them, so recover them from the listing, which stays in the JVM.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris, spark._jvm.Encoders.STRING()).toDF(),
        spark,
    )
    zero_byte_df = listing_df.select(extract_object_key("value")).join(
        files_df.select(metadata_cols[0]), "object_key", "left_anti"
    )
    unread_df = large_df.unionByName(
        zero_byte_df.withColumn("body", F.lit("")), allowMissingColumns=True
    )
    return small_df.unionByName(unread_df, allowMissingColumns=True)


def open_seekable_file(path: str) -> pa.NativeFile:
    """Open a file for random access from within a Spark task."""
    fs, fs_path = FileSystem.from_uri(to_arrow_location(path))
    return fs.open_input_file(fs_path)


@contextmanager
def open_text(path: str, start: int, end: int) -> Iterator[TextIO]:
    """Open the byte range [`start`, `end`) of a file as a text stream from within a Spark task."""
    with open_seekable_file(path) as file:
        yield io.TextIOWrapper(
            file.get_stream(start, end - start), "utf-8", errors="replace", newline=""
        )


def write_objects(objects_df: DataFrame, root: str, overwrite: bool = False) -> None:
    """Write each body unchanged to its object key under `root`, which must be empty unless `overwrite` is set."""
    folder = Folder(objects_df.sparkSession, root)
    if not overwrite and folder.last_name("*"):
        raise FileExistsError(f"{root} is not empty.")
    location = to_arrow_location(folder.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ObjectWriter(location)
        for batch in batches:
            for key, body in zip(
                batch["object_key"].to_pylist(), batch["body"], strict=True
            ):
                writer.put(key, body.as_py())
            yield batch.select(["object_key"])

    written_keys_df = objects_df.select("object_key", "body").mapInArrow(
        write_partition, "object_key STRING"
    )
    written_keys_df.write.format("noop").mode("append").save()


class ObjectWriter:
    """Writes one task's files under a location returned by `to_arrow_location`. Task retries are idempotent."""

    def __init__(self, location: str):
        self._files, self._base = FileSystem.from_uri(location)

    def put(self, key: str, text: str) -> None:
        """Write `text` to `key` via a hidden temporary file, so a killed task leaves no partial file at `key`."""
        if ".." in key.split("/"):
            raise ValueError(f"The key {key!r} leads out of its folder.")
        path = f"{self._base}/{key}"
        temp_path = f"{self._base}/.draft-{uuid4().hex}"
        self._files.create_dir(posixpath.dirname(path))
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        self._files.move(temp_path, path)
