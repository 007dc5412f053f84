"""Landing jobs that run on a directory of input tables. Jobs that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.landing import ingest, load, rebuild
from barhouse.landing.zone import LandingZone
from barhouse.sources.tables import read_table, collect_run_dates, table_path
from barhouse.storage.objects import write_objects
from barhouse.storage.scratch import new_scratch_path
from barhouse.storage.warehouse import Warehouse


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bars of every run as raw JSON, and return the landed bars.

    Uses the latest valid response per run and symbol. Others are reported or quarantined without failing the job.
    """
    warehouse = Warehouse.scratch(spark)
    ingest.ingest(warehouse, read_table(spark, data_dir, "api_responses"))
    return ingest.read_landed_bars(warehouse)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of bars landed per run and symbol, or why the symbol was skipped."""
    return ingest.build_ingest_report(read_table(spark, data_dir, "api_responses"))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every API call.

    This distinguishes an exhausted API quota from a malformed response, and shows which retry a run used.
    """
    return ingest.response_outcomes(read_table(spark, data_dir, "api_responses"))


def response_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries for the latest three days of each response.

    Values are not validated or cast, so this shows exactly what the source sent.
    """
    return ingest.preview_responses(read_table(spark, data_dir, "api_responses"))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the combined files and records that cannot be loaded.

    Each reject includes its first invalid field and original content, so it can be fixed at the source.
    """
    warehouse = Warehouse.scratch(spark)
    load.quarantine_rejects(warehouse, read_table(spark, data_dir, "landed_files"))
    return warehouse.table(load.LOAD_REJECTS).read()


def combine_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's combined dataset from its per-symbol files.

    This repairs a combined file that is missing or incomplete. No record is dropped or merged.
    """
    return rebuild.combine_symbol_files(
        Warehouse.scratch(spark), read_table(spark, data_dir, "landed_files")
    )


def history_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed price history from the overlapping per-symbol files of all runs.

    The latest run takes precedence for each bar, so the warehouse can be recovered from the landing zone alone.
    """
    return rebuild.rebuild_history_from_landing(
        Warehouse.scratch(spark), read_table(spark, data_dir, "landed_files")
    )
