"""The warehouse landing zone: raw JSON under object keys that other jobs can derive from symbol and run date.

    raw/stocks/SYMBOL/DATE.json             one symbol's records for a run
    raw/combined/DATE_all_stocks_N.json     chunk N of the run's combined records

Each file is a JSON array and is written atomically. A progress document tracks the runs that have
started but not finished landing, so that downstream loads never read a partial run.
"""

import re
from collections.abc import Iterator
from datetime import date
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.sources.landed_files import dataset_files
from barhouse.sources.landing_folder import read_landing_folder
from barhouse.sources.records import RECORD_COLUMNS
from barhouse.sources.tables import create_small_dataframe
from barhouse.storage.files import Folder
from barhouse.storage.objects import ObjectWriter, to_arrow_location, write_objects
from barhouse.storage.scratch import materialise
from barhouse.storage.walk import walk_objects
from barhouse.storage.warehouse import Warehouse

CHUNK_CHARACTERS = 1 << 23


def encode_symbol_folder(symbol: str) -> str:
    """Percent-encode a symbol as a folder name, reversible with `urllib.parse.unquote`. An empty symbol becomes "%"."""
    return (
        re.sub(
            rb"\A\.|[^A-Za-z0-9.-]",
            lambda match: b"%%%02X" % ord(match[0]),
            symbol.encode(),
        ).decode()
        or "%"
    )


class LandingZone:
    """Reads and writes raw files in a warehouse's `landing` folder."""

    def __init__(self, warehouse: Warehouse):
        self.location = f"{warehouse.root}/landing"
        self._spark = warehouse.spark
        self._progress = warehouse.document("landing/progress")

    def unfinished(self) -> set[date]:
        """Return the run dates whose files may be incomplete."""
        return set(map(date.fromisoformat, self._progress.load().get("unfinished", [])))

    def objects(self) -> DataFrame:
        """Return all landed files in the format the audits expect."""
        return walk_objects(self._spark, self.location, "raw")

    def records(
        self, run_date: date | None = None, columns: str = RECORD_COLUMNS
    ) -> DataFrame:
        """Read the combined records of one or all runs with the schema `columns`, plus `object_key` and `run_date`."""
        folder = f"{self.location}/raw/combined"
        file_glob = f"{run_date or '*'}_all_stocks_*.json"
        if not Folder(self._spark, folder).last_name(file_glob):
            return create_small_dataframe(
                self._spark, [], f"{columns}, object_key STRING, run_date DATE"
            )
        # Each chunk is a single line. Spark's multiline reader is much slower at reading numbers as strings.
        df = self._spark.read.json(
            folder, columns, mode="FAILFAST", pathGlobFilter=file_glob
        )
        name_col = "_metadata.file_name"
        return df.selectExpr(
            "*",
            f"'raw/combined/' || {name_col} AS object_key",
            f"date(left({name_col}, 10)) AS run_date",
        )

    def replace(self, symbol_files: DataFrame, days: list[date]) -> None:
        """Overwrite the given runs with `symbol_files`: one non-empty JSON array `body` per `run_date` and `symbol`.

        Previously landed files are never deleted. Stale files are overwritten with an empty array.
        """
        file_glob = f"{{{','.join(map(str, days))}}}*.json"
        unfinished = self.unfinished()
        is_rerun = unfinished & {*days} or Folder(
            self._spark, f"{self.location}/raw/combined"
        ).last_name(file_glob)
        self._note(unfinished | {*days})
        written_keys = _write_runs(
            symbol_files,
            to_arrow_location(Folder(self._spark, self.location).uri),
            CHUNK_CHARACTERS,
        )
        if days and is_rerun:
            written_keys = materialise(written_keys)
            existing = dataset_files(
                read_landing_folder(self._spark, self.location, file_glob),
                "stocks",
                "combined",
            )
            stale_keys = existing.select("object_key").join(
                written_keys, "object_key", "left_anti"
            )
            write_objects(
                stale_keys.withColumn("body", F.lit("[]")),
                self.location,
                overwrite=True,
            )
        else:
            written_keys.write.format("noop").mode("append").save()
        self._note(unfinished - {*days})

    def _note(self, unfinished: set[date]) -> None:
        self._progress.save({"unfinished": sorted(map(str, unfinished))})


def _write_runs(
    symbol_files: DataFrame, location: str, chunk_characters: int
) -> DataFrame:
    """Write the per-symbol files, concatenate each task's files into combined chunks, and return all object keys."""

    def write_run(
        writer: ObjectWriter, run_date: date, files: Iterator[tuple]
    ) -> Iterator[str]:
        for chunk_index in count():
            records, chunk_size = [], 0
            while chunk_size < chunk_characters and (file := next(files, None)):
                _, symbol, body = file
                key = f"raw/stocks/{encode_symbol_folder(symbol)}/{run_date}.json"
                try:
                    writer.put(key, body)
                except OSError as error:
                    raise OSError(
                        f"The storage refuses the file of the symbol {symbol!r}."
                    ) from error
                records.append(body[1:-1])
                chunk_size += len(body)
                yield key
            if not records:
                return
            key = f"raw/combined/{run_date}_all_stocks_{TaskContext.get().partitionId()}{chunk_index:06d}.json"
            writer.put(key, f"[{','.join(records)}]")
            yield key

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ObjectWriter(location)
        files = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        for run_date, run_files in groupby(files, itemgetter(0)):
            yield pa.record_batch(
                {"object_key": list(write_run(writer, run_date, run_files))}
            )

    # Sort so that a retried task produces the same chunks.
    sorted_files = symbol_files.select(
        "run_date", "symbol", "body"
    ).sortWithinPartitions("run_date", "symbol")
    return sorted_files.mapInArrow(write_partition, "object_key STRING")
