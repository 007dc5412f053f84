"""Rebuild consolidated datasets from the small per-symbol files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.json_values import NUMERAL, strict_cast
from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    DEDUP_ORDER_COLUMNS,
    get_max_row_per_key,
    filter_non_null_keys,
)
from barhouse.sources.landed_files import dataset_files, with_records
from barhouse.sources.records import (
    FITS,
    PRICE_FIELDS,
    RECORD_TEXT_COLUMNS,
    REJECT_COLUMNS,
    REJECTED,
    typed_file_records,
)
from barhouse.sources.tables import BAR_COLUMNS, collect_run_dates, repartition_if_small
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

RECOMBINED = TableSpec(
    "raw/recombined",
    """symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE,
    fetched_at STRING, file_symbol STRING, run_date DATE""",
    ("run_date",),
    "json",
)
UNREADABLE_FILES = TableSpec(
    "reports/unreadable_files",
    "object_key STRING, body STRING, run_date DATE",
    ("run_date",),
)
LANDED_HISTORY = TableSpec(
    "landed_history", f"{BAR_COLUMNS}, run_date DATE, runs_seen INT"
)
SYMBOL_FILE_REJECTS = TableSpec(
    "quarantine/symbol_records", REJECT_COLUMNS, ("run_date",)
)


def combine_symbol_files(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Combine each run's per-symbol records into one JSON dataset and return the stored rows.

    Records are not filtered or deduplicated. Non-numeric prices and volumes become null. Unreadable
    files are reported, and only the run date partitions present in the input are overwritten.
    """
    files = dataset_files(objects, "stocks")
    run_dates = collect_run_dates(files)
    parsed = materialise(
        with_records(repartition_if_small(files), f"STRUCT<{RECORD_TEXT_COLUMNS}>")
    )
    records = (
        parsed.withColumn("file_symbol", F.split("object_key", "/")[2])
        .select("run_date", "file_symbol", F.inline("records"))
        .withColumns(
            {
                field: strict_cast(F.col(field), NUMERAL, "DOUBLE")
                for field in (*PRICE_FIELDS, "volume")
            }
        )
    )
    table = warehouse.table(RECOMBINED)
    warehouse.together(
        lambda: table.replace_partitions(records, run_dates),
        lambda: warehouse.table(UNREADABLE_FILES).replace_partitions(
            parsed.filter("records IS NULL"), run_dates
        ),
    )
    stored = table.read(run_dates).withColumnsRenamed(
        {"date": "date_text", "fetched_at": "fetched_text", **PRICE_FIELDS}
    )
    return stored.select(
        "run_date", "file_symbol", "symbol", "date_text", *BAR_VALUES, "fetched_text"
    )


def rebuild_history_from_landing(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Overwrite the typed history from all runs, keeping the latest run's bar for each symbol and date.

    Unreadable files and invalid records are quarantined. Returns the stored history.
    """
    files = dataset_files(objects, "stocks")
    typed = materialise(typed_file_records(repartition_if_small(files)))
    runs_seen = F.array_size(F.collect_set("run_date")).alias("runs_seen")
    history = get_max_row_per_key(
        filter_non_null_keys(typed.filter(FITS)),
        BAR_KEY,
        ("run_date", *DEDUP_ORDER_COLUMNS),
        runs_seen,
    )
    stored, _ = warehouse.together(
        lambda: warehouse.store(LANDED_HISTORY, history),
        lambda: warehouse.table(SYMBOL_FILE_REJECTS).replace(typed.filter(REJECTED)),
    )
    return stored
