"""Run warehouse jobs. Exits with status 1 on a blocked run, a failed check or a failed model test."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barhouse.catalog import register_views, list_tables, resolve_query_inputs
from barhouse.history import fetch_log, incremental, merge
from barhouse.landing.audit import (
    SCHEMA_DRIFT,
    ZONE_AUDIT,
    audit_zone,
    schema_drift,
    update_catalog,
)
from barhouse.landing.ingest import ingest
from barhouse.landing.load import RAW_PRICES, load_landed_run, load_landing_folder
from barhouse.landing.zone import LandingZone
from barhouse.models.build import ModelTestsFailed, build_models, run_model_tests
from barhouse.models.declared import KEY_TESTS, BadDeclaration, read_declarations
from barhouse.models.publish import list_published, publish
from barhouse.plans.daily import CHECK_REPORTS, run_daily, build_run_report
from barhouse.plans.recovery import backfill
from barhouse.quality.suites import (
    QualityChecksFailed,
    enforce_checks,
    build_full_report,
    build_gate_report,
)
from barhouse.session import build_session
from barhouse.sources.landing_folder import read_landing_folder
from barhouse.sources.responses import read_response_folder
from barhouse.sources.tables import read_with_schema
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming import alerts, landing, marts
from barhouse.streaming.feed import process_available_batches, read_feed

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "landing",
    "models",
    "quality",
    "history",
    "analytics",
    "learning",
    "streaming",
)

# Maps each streaming job's name to its function and input table.
STREAMS = {
    "responses": (landing.log_responses, "api_responses"),
    "files": (landing.load_files, "landed_files"),
    "bars": (marts.upsert_bars, "fetched_bars"),
    "summary": (marts.keep_summary, "fetched_bars"),
    "performance": (marts.keep_performance, "fetched_bars"),
    "quality": (alerts.monitor_quality, "fetched_bars"),
    "revisions": (alerts.watch_revisions, "fetched_bars"),
    "breakouts": (alerts.watch_breakouts, "fetched_bars"),
}

OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--responses": {"required": True, "help": "Parquet table of API responses"},
    "--json": {
        "action": "store_true",
        "help": "the responses are a folder of RUN_DATE/SYMBOL.json files instead",
    },
    "--fetched": {"required": True, "help": "Parquet log of fetched bars"},
    "--feed": {"required": True, "help": "folder in which Parquet files arrive"},
    "--data": {"help": "folder of input tables, each as NAME.parquet"},
    "--tests": {
        "type": Path,
        "default": KEY_TESTS,
        "help": "TOML file of model tests (default: those of the keys)",
    },
    "--related": {
        "nargs": "*",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "Parquet tables that tests refer to",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "first run date that stays as it is (default: the latest)",
    },
    "--file-bytes": {
        "type": int,
        "default": fetch_log.TARGET_FILE_BYTES,
        "help": "size of a compacted file",
    },
    "--raw": {"help": "Parquet table of raw prices (default: the warehouse's own)"},
    "--watchlist": {"required": True, "help": "Parquet table of the expected symbols"},
    "--landing": {
        "help": "landing folder with JSON files under raw/ (default: what ingest landed)"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its first rows)"
    },
    "--run-date": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last date that isn't in the future (default: the last load)",
    },
    "--rerun": {"action": "store_true", "help": "also repeat the stages that are done"},
    "--retry-delay": {
        "type": float,
        "default": 300,
        "help": "seconds before a failed stage is tried again",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one batch",
    },
    "--symbol-buckets": {
        "type": int,
        "help": "buckets of a new warehouse (default: by its first symbols)",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` (default: the process arguments) and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    target = (
        Warehouse(spark, args.warehouse, symbol_buckets=args.symbol_buckets)
        if args.warehouse
        else spark
    )
    try:
        args.run(target, args)
    except (
        QualityChecksFailed,
        ModelTestsFailed,
        BadDeclaration,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"barhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run or resume the daily pipeline for one run date (default: an unfinished run, otherwise the latest)."""
    responses = _read_responses(warehouse, args)
    journal = run_daily(
        warehouse, responses, args.run_date, args.rerun, args.retry_delay
    )
    if not journal.published:
        enforce_checks(warehouse.table(CHECK_REPORTS).read([journal.run_date]))
    build_run_report(warehouse, journal).orderBy("symbol").show()


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replay the daily pipeline for every run date in order."""
    report = backfill(warehouse, _read_responses(warehouse, args))
    report.show(report.count())


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the API responses for one run date (default: all) to the landing zone as raw JSON."""
    ingest(warehouse, _read_responses(warehouse, args), args.run_date)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the raw table with the combined JSON for one run date (default: the latest)."""
    if args.landing:
        load_landing_folder(warehouse, args.landing, args.run_date)
    else:
        load_landed_run(warehouse, args.run_date)


def _audit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Record the landed files' schemas, schema drift, and mismatches between their two copies."""
    location = args.landing or LandingZone(warehouse).location
    landed_files = read_landing_folder(warehouse.spark, location)
    update_catalog(warehouse, landed_files, location).orderBy("dataset", "field").show()
    warehouse.store(SCHEMA_DRIFT, schema_drift(landed_files)).show(truncate=False)
    warehouse.store(ZONE_AUDIT, audit_zone(landed_files)).filter(
        "status <> 'equal'"
    ).show(truncate=False)


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run all 14 quality checks on the raw table."""
    raw = warehouse.spark.table(_register_raw_view(warehouse, args))
    enforce_checks(
        build_full_report(
            raw,
            read_with_schema(warehouse.spark, args.watchlist, "watchlist"),
            args.as_of,
        )
    )


def _gate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the daily pipeline's eight quality gate checks on the raw table."""
    enforce_checks(
        build_gate_report(warehouse.spark.table(_register_raw_view(warehouse, args)))
    )


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the staging view and overwrite both marts."""
    build_models(warehouse, _register_raw_view(warehouse, args))


def _test(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run declared tests on the stored models."""
    related = {
        name: warehouse.spark.read.parquet(path)
        for name, path in (item.split("=", 1) for item in args.related)
    }
    run_model_tests(
        warehouse,
        _register_raw_view(warehouse, args),
        read_declarations(args.tests),
        **related,
    ).show()


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store a raw table, build the models without the quality gate, and list the published datasets."""
    publish(warehouse, warehouse.spark.table(_register_raw_view(warehouse, args)))
    list_published(warehouse.spark, warehouse.root).show(100, truncate=False)


def _log(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append a batch of fetched bars to the fetch log."""
    fetch_log.append_to_fetch_log(
        warehouse, read_with_schema(warehouse.spark, args.fetched, "fetched_bars")
    )


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Deduplicate and compact the fetch log's run-date partitions before the cutoff."""
    fetch_log.compact(warehouse, args.cutoff, args.file_bytes).orderBy(
        "run_date", ascending=False
    ).show()


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge new runs of fetched bars into the price history, which is initialised from the raw table."""
    merge.initialise_history(
        warehouse, warehouse.spark.table(_register_raw_view(warehouse, args))
    )
    merge.merge_runs(
        warehouse, read_with_schema(warehouse.spark, args.fetched, "fetched_bars")
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge fetched bars into the price history and incrementally refresh both live marts."""
    fetched = read_with_schema(warehouse.spark, args.fetched, "fetched_bars")
    merge.initialise_history(
        warehouse, warehouse.spark.table(_register_raw_view(warehouse, args))
    )
    incremental.initialise_summary(warehouse)
    incremental.initialise_performance(warehouse)
    incremental.refresh_summary_with_new_runs(warehouse, fetched)
    incremental.refresh_performance_by_run(warehouse, fetched)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job, table = STREAMS[args.job]
    if job is alerts.watch_breakouts:
        alerts.initialise_year_ranges(
            warehouse, warehouse.spark.table(_register_raw_view(warehouse, args))
        )
    writer = job(
        warehouse, read_feed(warehouse.spark, args.feed, table, args.files_per_batch)
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        process_available_batches(writer)


def _query(source: Warehouse | SparkSession, args: argparse.Namespace) -> None:
    """Run a report or analysis over a warehouse's raw table and fetch log, a directory of input tables, or both."""
    if not (args.warehouse or args.data):
        raise FileNotFoundError("Name a --warehouse, a folder of --data, or both.")
    spark, inputs = (
        (source.spark, resolve_query_inputs(source, args.data))
        if args.warehouse
        else (source, args.data)
    )
    _write_or_show(discover_queries()[args.name](spark, inputs), args)


def _tables(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """List the stored tables with their locations and columns."""
    listing = list_tables(warehouse)
    listing.show(listing.count(), truncate=False, vertical=True)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables and the staging view."""
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_responses(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.json:
        return read_response_folder(warehouse.spark, args.responses)
    return read_with_schema(warehouse.spark, args.responses, "api_responses")


def _register_raw_view(warehouse: Warehouse, args: argparse.Namespace) -> str:
    if args.raw:
        read_with_schema(
            warehouse.spark, args.raw, "raw_prices"
        ).createOrReplaceTempView(RAW_PRICES.name)
        return RAW_PRICES.name
    if not warehouse.table(RAW_PRICES).exists():
        raise FileNotFoundError(f"No raw table has been loaded into {warehouse.root}.")
    return warehouse.expose(RAW_PRICES)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, symbol_buckets=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    add_command(
        "daily-run",
        _daily_run,
        "--warehouse",
        "--responses",
        "--json",
        "--run-date",
        "--rerun",
        "--retry-delay",
    )
    add_command("backfill", _backfill, "--warehouse", "--responses", "--json")
    add_command("ingest", _ingest, "--warehouse", "--responses", "--json", "--run-date")
    add_command("load", _load, "--warehouse", "--landing", "--run-date")
    add_command("audit", _audit, "--warehouse", "--landing")
    add_command("validate", _validate, "--warehouse", "--watchlist", "--raw", "--as-of")
    add_command("gate", _gate, "--warehouse", "--raw")
    add_command("build", _build, "--warehouse", "--raw")
    add_command("test", _test, "--warehouse", "--raw", "--tests", "--related")
    add_command("publish", _publish, "--warehouse", "--raw")
    add_command("log", _log, "--warehouse", "--fetched")
    add_command("compact", _compact, "--warehouse", "--cutoff", "--file-bytes")
    add_command(
        "merge", _merge, "--warehouse", "--fetched", "--raw", "--symbol-buckets"
    )
    add_command(
        "refresh", _refresh, "--warehouse", "--fetched", "--raw", "--symbol-buckets"
    )
    stream_parser = add_command(
        "stream",
        _stream,
        "--warehouse",
        "--feed",
        "--raw",
        "--files-per-batch",
        "--every",
        "--symbol-buckets",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    query_parser = add_command("query", _query, "--data", "--output")
    query_parser.add_argument(
        "--warehouse",
        help="folder of a warehouse whose tables take the place of those in --data",
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    add_command("tables", _tables, "--warehouse")
    add_command("sql", _sql, "--warehouse", "--output").add_argument("statement")
    return parser
