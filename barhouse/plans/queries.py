"""Entry points that execute the daily run on a directory of input tables, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.plans.daily import run_daily, build_run_report
from barhouse.plans.recovery import backfill, run_restart_drill
from barhouse.sources.tables import read_table
from barhouse.storage.warehouse import Warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run and return its summary report, which is empty if the quality gate blocked it.

    The run ingests the responses, reloads and validates the raw table, and builds and tests the marts.
    """
    warehouse = Warehouse.scratch(spark)
    return build_run_report(
        warehouse, run_daily(warehouse, read_table(spark, data_dir, "api_responses"))
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the latest run during its load stage, resume it, and report on each stage.

    The drill shows that completed stages are not rerun, and that no row is lost or duplicated.
    """
    return run_restart_drill(
        Warehouse.scratch(spark), read_table(spark, data_dir, "api_responses")
    )


def run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every run in order, and report which were published.

    A blocked run leaves the last good marts in place and does not stop later runs.
    """
    return backfill(
        Warehouse.scratch(spark), read_table(spark, data_dir, "api_responses")
    )
