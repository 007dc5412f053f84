"""Recovery tools: backfills, per-stage run reports and restart drills."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from barhouse.landing.ingest import INGEST_REPORT
from barhouse.landing.load import RAW_PRICES
from barhouse.landing.zone import LandingZone
from barhouse.models.build import MODEL_TEST_REPORT
from barhouse.models.performance import MART_PERFORMANCE
from barhouse.models.summary import MART_SUMMARY
from barhouse.plans.daily import CHECK_REPORTS, RUN_REPORTS, RunStopped, run_daily
from barhouse.plans.journal import BLOCKED, DONE, STAGES, Journal
from barhouse.sources.tables import collect_run_dates, create_small_dataframe
from barhouse.storage.warehouse import Warehouse

_BACKFILL_COLUMNS = """run_date DATE, symbols_called BIGINT, symbols_landed BIGINT, bars_landed BIGINT,
    rows_loaded BIGINT, failed_checks STRING, published BOOLEAN,
    marts_run_date DATE, summary_rows BIGINT, performance_rows BIGINT"""
_STAGE_COLUMNS = (
    "stage_no INT, stage STRING, status STRING, last_start INT, result_count BIGINT"
)


def backfill(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Replay the daily run for every run date in order, and report the warehouse state after each.

    A blocked run leaves the last good marts in place and does not stop later runs.
    """
    reports = [
        _get_post_run_state(
            warehouse, run_daily(warehouse, responses, run_date, rerun=True)
        )
        for run_date in collect_run_dates(responses)
    ]
    return create_small_dataframe(warehouse.spark, reports, _BACKFILL_COLUMNS)


def build_stage_report(warehouse: Warehouse, journal: Journal) -> DataFrame:
    """Return one row per stage of the latest run, with its status, attempt number and output count.

    The counts are of bars landed, rows loaded, failed checks, summary rows, failed tests and symbols.
    """
    run_dates = [journal.run_date]
    stage_outputs = {
        "ingest": LandingZone(warehouse).records(*run_dates),
        "load": warehouse.table(RAW_PRICES).read(),
        "validate": warehouse.table(CHECK_REPORTS).read(run_dates).filter("NOT passed"),
        "models": warehouse.table(MART_SUMMARY).read(),
        "tests": warehouse.table(MODEL_TEST_REPORT).read().filter("NOT passed"),
        "summary": warehouse.table(RUN_REPORTS).read(run_dates),
    }
    executed = [stage for stage in STAGES if journal.status(stage) in (DONE, BLOCKED)]
    counts = dict(
        zip(
            executed,
            warehouse.together(*(stage_outputs[stage].count for stage in executed)),
            strict=True,
        )
    )
    rows = [
        {
            "stage_no": stage_no,
            "stage": stage,
            "status": journal.status(stage) or "pending",
            "last_start": journal.last_start(stage),
            "result_count": counts.get(stage),
        }
        for stage_no, stage in enumerate(STAGES, start=1)
    ]
    return create_small_dataframe(warehouse.spark, rows, _STAGE_COLUMNS)


def run_restart_drill(
    warehouse: Warehouse, responses: DataFrame, stop_before: str = RAW_PRICES.name
) -> DataFrame:
    """Verify recovery on real storage: interrupt the latest run, resume it, and return its stage report.

    The first attempt is interrupted after the table named `stop_before` is written but before it is committed.
    """

    def stop_before_commit(table_name: str) -> None:
        if table_name == stop_before:
            raise RunStopped(f"Stopped before {table_name} changed.")

    with suppress(RunStopped):
        run_daily(replace(warehouse, before_commit=stop_before_commit), responses)
    return build_stage_report(warehouse, run_daily(warehouse, responses))


def _get_post_run_state(warehouse: Warehouse, journal: Journal) -> dict:
    run_dates = [journal.run_date]
    ingest_report = warehouse.table(INGEST_REPORT).read(run_dates)
    ingest_totals, rows_loaded, failed_checks, summary_rows, performance_rows = (
        warehouse.together(
            ingest_report.selectExpr(
                "count(*) AS symbols_called",
                "count_if(NOT skipped) AS symbols_landed",
                "sum(bars_landed) AS bars_landed",
            ).first,
            warehouse.table(RAW_PRICES).read().count,
            warehouse.table(CHECK_REPORTS).read(run_dates).filter("NOT passed").collect,
            warehouse.table(MART_SUMMARY).read().count,
            warehouse.table(MART_PERFORMANCE).read().count,
        )
    )
    state = ingest_totals.asDict() | {
        "run_date": journal.run_date,
        "rows_loaded": rows_loaded,
        "failed_checks": ",".join(
            map(str, sorted(check.check_id for check in failed_checks))
        ),
        "published": journal.published,
    }
    if marts_run_date := warehouse.table(MART_SUMMARY).notes().get("run_date"):
        state |= {
            "marts_run_date": date.fromisoformat(marts_run_date),
            "summary_rows": summary_rows,
            "performance_rows": performance_rows,
        }
    return state
