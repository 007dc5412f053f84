"""The weekday job: ingest a run's responses, reload and validate the raw table, then build and test the marts.

Each stage reads the stored output of earlier stages and writes tables atomically, so any stage can
be rerun safely. The journal lets a new attempt resume where the previous one stopped.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.landing.ingest import ingest
from barhouse.landing.load import RAW_PRICES, load_landed_run
from barhouse.models.build import build_models, run_model_tests
from barhouse.models.performance import MART_PERFORMANCE
from barhouse.models.summary import MART_SUMMARY
from barhouse.operators.bars import get_max_row_per_key, normalise_symbol
from barhouse.plans.journal import DONE, Journal
from barhouse.quality.coverage import build_closing_summary
from barhouse.quality.suites import (
    QualityChecksFailed,
    enforce_checks,
    build_gate_report,
)
from barhouse.sources.tables import collect_run_dates
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_REPORTS = TableSpec(
    "reports/checks",
    "run_date DATE, check_id INT, description STRING, violations BIGINT, passed BOOLEAN, blocked BOOLEAN",
    ("run_date",),
)
RUN_REPORTS = TableSpec(
    "reports/runs",
    """run_date DATE, symbol STRING, days_loaded BIGINT, max_close DECIMAL(10,4), total_trading_days BIGINT,
    avg_close_price DECIMAL(10,4), win_rate_pct DECIMAL(5,2), last_avg_30d DECIMAL(10,4)""",
    ("run_date",),
)


class RunStopped(Exception):
    """Raised when a run is stopped deliberately. Unlike a failure, this is not retried."""


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: date | None = None,
    rerun: bool = False,
    retry_delay_seconds: float = 0,
) -> Journal:
    """Run the pending stages for `run_date`, or all stages if `rerun` is set.

    Without a date, resume an unfinished run or fall back to the latest run in `responses`.
    A failed quality check ends the run as blocked, with the marts untouched. Any other failure is
    retried once and then raised. Returns the run's journal.
    """
    journal = _resolve_journal(warehouse, responses, run_date)
    if not (rerun or journal.pending):
        return journal
    run = _DailyRun(warehouse, responses, journal.run_date)
    journal.start_at("ingest" if rerun else run.stage_to_resume(journal))
    for stage in journal.pending:
        log.info("Run %s: %s", journal.run_date, stage)
        try:
            _run_with_retry(getattr(run, stage), retry_delay_seconds)
        except QualityChecksFailed as error:
            log.warning("Run %s: %s", journal.run_date, error)
            journal.block(stage)
            break
        journal.finish(stage)
    return journal


def build_run_report(warehouse: Warehouse, journal: Journal) -> DataFrame:
    """Return the run's summary report, one row per loaded symbol. It is empty unless the run was published."""
    return warehouse.table(RUN_REPORTS).read(
        [journal.run_date] if journal.published else []
    )


@dataclass(frozen=True)
class _DailyRun:
    """The stages of a single run, each implemented by the method of the same name."""

    warehouse: Warehouse
    responses: DataFrame
    run_date: date

    def stage_to_resume(self, journal: Journal) -> str:
        """Return the first pending stage, or "load" if another run has since overwritten the raw table."""
        loaded_run_date = self.warehouse.table(RAW_PRICES).notes().get("run_date")
        raw_overwritten = (
            journal.status("load") == DONE
            and loaded_run_date != self.run_date.isoformat()
        )
        return "load" if raw_overwritten else journal.pending[0]

    def ingest(self) -> None:
        ingest(self.warehouse, self.responses, self.run_date)

    def load(self) -> None:
        load_landed_run(self.warehouse, self.run_date, allow_empty=True)

    def validate(self) -> None:
        enforce_checks(
            self._store_report(CHECK_REPORTS, build_gate_report(self._read(RAW_PRICES)))
        )

    def models(self) -> None:
        build_models(
            self.warehouse,
            self.warehouse.expose(RAW_PRICES),
            run_date=self.run_date.isoformat(),
        )

    def tests(self) -> None:
        run_model_tests(self.warehouse, self.warehouse.expose(RAW_PRICES))

    def summary(self) -> None:
        latest_summary = get_max_row_per_key(
            self._read(MART_SUMMARY), ["symbol"], ["price_date", "moving_avg_30d"]
        )
        marts = self._read(MART_PERFORMANCE).join(latest_summary, "symbol")
        marts = marts.withColumnsRenamed(
            {"symbol": "mart_symbol", "moving_avg_30d": "last_avg_30d"}
        )
        load_summary = build_closing_summary(self._read(RAW_PRICES))
        self._store_report(
            RUN_REPORTS,
            load_summary.join(
                marts, F.col("mart_symbol") == normalise_symbol(), "left"
            ),
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read()

    def _store_report(self, spec: TableSpec, report: DataFrame) -> DataFrame:
        table = self.warehouse.table(spec)
        table.replace_partitions(
            report.withColumn("run_date", F.lit(self.run_date)), [self.run_date]
        )
        return table.read([self.run_date])


def _resolve_journal(
    warehouse: Warehouse, responses: DataFrame, run_date: date | None
) -> Journal:
    if run_date is None:
        if unfinished := Journal.unfinished(warehouse):
            return unfinished
        run_date = max(collect_run_dates(responses), default=None)
    if run_date is None:
        raise ValueError("There are no responses to take a run date from.")
    return Journal(warehouse, run_date)


def _run_with_retry(stage: Callable[[], None], delay_seconds: float) -> None:
    try:
        stage()
    except (RunStopped, QualityChecksFailed):
        raise
    except Exception:
        log.exception(
            "The stage failed, and will be tried once more in %s seconds", delay_seconds
        )
        time.sleep(delay_seconds)
        stage()
