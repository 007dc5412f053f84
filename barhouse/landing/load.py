"""Load a run's combined JSON into the typed raw table as a full refresh.

The first load creates the table. Every load atomically replaces all rows after verifying the written
row counts against the source. A failed load leaves the existing data in place.
"""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.landing.zone import LandingZone
from barhouse.sources.landed_files import dataset_files
from barhouse.sources.landing_folder import find_combined_run, read_combined_files
from barhouse.sources.records import (
    FITS,
    RECORD_FIELDS,
    RECORD_TEXT_COLUMNS,
    REJECT_COLUMNS,
    REJECTED,
    type_records,
    typed_file_records,
)
from barhouse.sources.tables import SCHEMAS, collect_run_dates, repartition_if_small
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_PRICES = TableSpec("raw_prices", SCHEMAS["raw_prices"])
LOAD_REJECTS = TableSpec("quarantine/combined_records", REJECT_COLUMNS, ("run_date",))


class RowCountMismatchError(Exception):
    """Raised when the written row counts do not match the source."""


def load_landing_folder(
    warehouse: Warehouse, landing_dir: str, run_date: date | None = None
) -> None:
    """Load a run, by default the latest, from a folder of JSON arrays written by an external system."""
    run_date = find_combined_run(warehouse.spark, landing_dir, run_date)
    _replace_raw_table(
        warehouse,
        typed_file_records(read_combined_files(warehouse.spark, landing_dir, run_date)),
        run_date,
    )


def load_landed_run(
    warehouse: Warehouse, run_date: date | None = None, allow_empty: bool = False
) -> None:
    """Load a run, by default the latest, from the JSON that `ingest` landed in this warehouse.

    With `allow_empty`, a specified run that landed no bars truncates the table instead of failing.
    """
    zone = LandingZone(warehouse)
    run_date = run_date or find_combined_run(warehouse.spark, zone.location)
    if run_date in zone.unfinished():
        raise FileNotFoundError(f"The landing of {run_date} was not finished.")
    landed = zone.records(run_date, RECORD_TEXT_COLUMNS)
    if not allow_empty and landed.isEmpty():
        raise FileNotFoundError(f"No bars were landed for {run_date}.")
    null_record_no = F.lit(None).cast("INT").alias("record_no")
    records = landed.select(
        "run_date",
        "object_key",
        null_record_no,
        F.struct(*RECORD_FIELDS).alias("record"),
    )
    typed_records = type_records(records).withColumn(
        "detail", F.when(F.expr(REJECTED), F.to_json("record"))
    )
    _replace_raw_table(warehouse, typed_records.drop("record"), run_date)


def quarantine_rejects(warehouse: Warehouse, objects: DataFrame) -> None:
    """Quarantine every combined file and record, across all runs, that a load would reject."""
    files = dataset_files(objects, "combined")
    rejects = typed_file_records(repartition_if_small(files)).filter(REJECTED)
    warehouse.table(LOAD_REJECTS).replace_partitions(rejects, collect_run_dates(files))


def verify_counts(expected: DataFrame, stored: DataFrame) -> None:
    """Raise `RowCountMismatchError` unless the total and per-symbol row counts match."""
    is_expected = F.col("due")
    combined = expected.selectExpr("symbol", "true AS due").unionByName(
        stored.selectExpr("symbol", "false AS due")
    )
    symbol_counts = combined.groupBy("symbol").agg(
        F.count_if(is_expected).alias("read"), F.count_if(~is_expected).alias("written")
    )
    num_symbols, rows_read, rows_written, num_mismatched = symbol_counts.agg(
        F.count("*"),
        F.zeroifnull(F.sum("read")),
        F.zeroifnull(F.sum("written")),
        F.count_if(F.col("read") != F.col("written")),
    ).first()
    if rows_read != rows_written or num_mismatched:
        raise RowCountMismatchError(
            f"Read {rows_read} rows and stored {rows_written}; the counts of {num_mismatched} symbols differ."
        )
    log.info("Verified %d rows of %d symbols", rows_written, num_symbols)


def _replace_raw_table(
    warehouse: Warehouse, typed_records: DataFrame, run_date: date
) -> None:
    """Quarantine rejected records, then replace the raw table with the valid rows once row counts are verified."""
    typed_records = materialise(typed_records)
    loaded_at = datetime.now(UTC).replace(tzinfo=None)
    valid_rows = typed_records.filter(FITS).withColumn(
        "loaded_at", F.lit(loaded_at.isoformat()).cast("TIMESTAMP_NTZ")
    )
    warehouse.table(LOAD_REJECTS).replace_partitions(
        typed_records.filter(REJECTED), [run_date]
    )
    warehouse.table(RAW_PRICES).replace(
        valid_rows,
        verify=lambda stored: verify_counts(valid_rows, stored),
        run_date=run_date.isoformat(),
    )
