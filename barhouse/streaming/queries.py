"""Streaming queries. Each replays an input table into a scratch warehouse and returns the resulting table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barhouse.history.incremental import LIVE_PERFORMANCE, LIVE_SUMMARY
from barhouse.models.summary import TREND_METRICS
from barhouse.operators.bars import BAR_KEY
from barhouse.sources.tables import read_table
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming import alerts, landing, marts
from barhouse.streaming.feed import process_available_batches, replay_table


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid API response once and return the bar log.

    A ledger deduplicates redelivered responses, however late they arrive. Invalid responses are stored with a reason.
    """
    warehouse = _replay(spark, data_dir, "api_responses", landing.log_responses)
    return warehouse.table(landing.BAR_LOG).read().drop("batch_id")


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-symbol files and return the ledger of load results for each file.

    Valid records are appended to a typed table as their files land; invalid records are quarantined.
    """
    warehouse = _replay(spark, data_dir, "landed_files", landing.load_files)
    return warehouse.table(landing.FILE_LEDGER).read().drop("batch_id")


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched bars, including late and duplicate deliveries, and return the current bars.

    Versions are ordered by fetch time, not arrival time, so a late row never overwrites a correction.
    """
    warehouse = _replay(spark, data_dir, "fetched_bars", marts.upsert_bars)
    return warehouse.table(marts.CURRENT_BARS).read().drop("bar_month")


def stream_mart_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance mart, updated incrementally from the stream of fetched bars.

    A refetched day is counted once, and a correction fully replaces the old bar, even in min/max aggregates.
    """
    return (
        _replay(spark, data_dir, "fetched_bars", marts.keep_performance)
        .table(LIVE_PERFORMANCE)
        .read()
    )


def stream_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages and 52-week highs and lows, updated incrementally from the stream of fetched bars.

    A late or corrected bar is applied at its own date, and subsequent days are recomputed.
    """
    warehouse = _replay(spark, data_dir, "fetched_bars", marts.keep_summary)
    return (
        warehouse.table(LIVE_SUMMARY)
        .read()
        .select(*BAR_KEY, "close_price", *TREND_METRICS)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality metrics for invalid rows and delayed deliveries.

    Each record is counted once, in the hour it was fetched, however late it arrives.
    """
    return (
        _replay(spark, data_dir, "fetched_bars", alerts.monitor_quality)
        .table(alerts.HOURLY_QUALITY)
        .read()
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bars whose close was revised by more than 0.5%.

    Consumers of the earlier close need to be notified. An alert persists even if the revision is reverted.
    """
    warehouse = _replay(spark, data_dir, "fetched_bars", alerts.watch_revisions)
    return (
        warehouse.table(alerts.CLOSE_REVISIONS)
        .read()
        .filter("alert")
        .drop("bar_month", "alert")
    )


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming closes outside the 52-week range computed from `raw_prices`.

    Alerts are deduplicated by symbol, date and side across repeated polls, keeping the earliest fetch.
    """
    warehouse = Warehouse.scratch(spark)
    alerts.initialise_year_ranges(warehouse, read_table(spark, data_dir, "raw_prices"))
    process_available_batches(
        alerts.watch_breakouts(warehouse, replay_table(spark, data_dir, "fetched_bars"))
    )
    return warehouse.table(alerts.BREAKOUT_ALERTS).read().drop("bar_month")


def _replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[Warehouse, DataFrame], DataStreamWriter],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    process_available_batches(job(warehouse, replay_table(spark, data_dir, table_name)))
    return warehouse
