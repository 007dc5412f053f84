"""Catalog of all warehouse tables, with helpers to list them and register them as SQL views."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barhouse.history import fetch_log, incremental, merge, versions
from barhouse.landing import audit, ingest, load, rebuild
from barhouse.models import build, performance, summary
from barhouse.plans import daily
from barhouse.quality import rows, sketches
from barhouse.sources.tables import InputTables, create_small_dataframe
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming import alerts, landing, marts

TABLES = (
    ingest.QUARANTINED_RESPONSES,
    ingest.INGEST_REPORT,
    load.RAW_PRICES,
    load.LOAD_REJECTS,
    daily.CHECK_REPORTS,
    summary.MART_SUMMARY,
    performance.MART_PERFORMANCE,
    build.MODEL_TEST_REPORT,
    daily.RUN_REPORTS,
    audit.LANDING_CATALOG,
    audit.SCHEMA_DRIFT,
    audit.ZONE_AUDIT,
    rebuild.RECOMBINED,
    rebuild.UNREADABLE_FILES,
    rebuild.LANDED_HISTORY,
    rebuild.SYMBOL_FILE_REJECTS,
    rows.CLEAN_PRICES,
    rows.QUARANTINED_PRICES,
    sketches.RUN_SKETCHES,
    fetch_log.FETCH_LOG,
    merge.PRICE_HISTORY,
    merge.QUARANTINED_FETCHES,
    incremental.LIVE_SUMMARY,
    incremental.LIVE_PERFORMANCE,
    incremental.YEARLY_AGGREGATES,
    incremental.YEARS_BY_RUN,
    versions.BAR_VERSIONS,
    landing.BAR_LOG,
    landing.RESPONSE_LEDGER,
    landing.QUARANTINED_RESPONSES,
    landing.LOADED_ROWS,
    landing.STREAMED_REJECTS,
    landing.FILE_LEDGER,
    marts.CURRENT_BARS,
    marts.QUARANTINED_BARS,
    alerts.CHECKED_RECORDS,
    alerts.HOURLY_QUALITY,
    alerts.REPORTED_CLOSES,
    alerts.CLOSE_REVISIONS,
    alerts.YEAR_RANGES,
    alerts.BREAKOUT_ALERTS,
)

_LISTING_SCHEMA = "name STRING, view STRING, location STRING, format STRING, columns STRING, unused_folders INT"


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored table with its SQL view, location, format, schema and unused folder count."""
    descriptions = [
        _describe_table(warehouse, spec) for spec in TABLES if warehouse.holds(spec)
    ]
    return create_small_dataframe(warehouse.spark, descriptions, _LISTING_SCHEMA)


def register_views(warehouse: Warehouse) -> None:
    """Register a SQL view for each stored table, plus the staging view if the raw table exists."""
    for spec in filter(warehouse.holds, TABLES):
        view = warehouse.expose(spec)
        if spec == load.RAW_PRICES:
            build.register_staging_view(warehouse, view)


def resolve_query_inputs(
    warehouse: Warehouse, data_dir: str | None = None
) -> InputTables:
    """Resolve query inputs: the raw table and fetch log from the warehouse if present, the rest from a directory."""
    stored_specs = filter(warehouse.holds, (load.RAW_PRICES, fetch_log.FETCH_LOG))
    return InputTables(
        data_dir or warehouse.root,
        {spec.name: warehouse.table(spec).read() for spec in stored_specs},
    )


def _describe_table(warehouse: Warehouse, spec: TableSpec) -> dict:
    table = warehouse.table(spec)
    schema = StructType.fromDDL(spec.columns)
    return {
        "name": spec.name,
        "view": warehouse.view_name(spec),
        "location": table.location,
        "format": spec.file_format,
        "columns": ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        ),
        "unused_folders": len(table.superseded()),
    }
