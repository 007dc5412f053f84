"""History jobs that run on a directory of input tables. Jobs that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.history import fetch_log, incremental, merge, series, splits, versions
from barhouse.operators.bars import deduplicate_daily_bars
from barhouse.sources.tables import read_table, read_tables
from barhouse.storage.warehouse import Warehouse


def merge_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run into the stored history, and return it with each bar's change status.

    Unlike a daily full refresh, this retains old bars and never overwrites one with an older or invalid record.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    merge.merge_runs(warehouse, read_table(spark, data_dir, "fetched_bars"))
    return merge.get_history_with_change_status(warehouse)


def mart_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored summary with the fetched bars, and return the rows that changed.

    These include later rows whose rolling metrics are affected by a correction. The table matches a full rebuild.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    incremental.initialise_summary(warehouse)
    return incremental.refresh_summary(
        warehouse, read_table(spark, data_dir, "fetched_bars")
    )


def mart_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored performance mart one run at a time, and return it.

    Only the symbols in each run are recomputed, and superseded bars have no effect on their metrics.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    incremental.initialise_performance(warehouse)
    incremental.refresh_performance_by_run(
        warehouse, read_table(spark, data_dir, "fetched_bars")
    )
    return warehouse.table(incremental.LIVE_PERFORMANCE).read()


def compact_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fetch log as delivered, compact all run dates but the latest, and report on each.

    Hourly deliveries create many small files and duplicate rows, which slow down reads of the log.
    """
    warehouse = Warehouse.scratch(spark)
    fetch_log.append_to_fetch_log(
        warehouse, read_table(spark, data_dir, "fetched_bars")
    )
    return fetch_log.compact(warehouse)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every reported version of each bar (SCD Type 2).

    Each version has a validity interval, so provisional and restated prices can be traced.
    """
    version_history = versions.bar_versions(read_table(spark, data_dir, "fetched_bars"))
    return Warehouse.scratch(spark).store(versions.BAR_VERSIONS, version_history)


def performance_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's point-in-time metrics as of the end of every run date.

    Later arrivals and corrections are excluded, so past reports can be reproduced for audits or backtests.
    """
    return versions.performance_as_known(read_table(spark, data_dir, "fetched_bars"))


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that each run added, revised or dropped.

    Successive fetches mostly overlap, so consumers of this change feed have far less to read.
    """
    return versions.run_changes(read_table(spark, data_dir, "fetched_bars"))


def latest_100_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 100 bars, the compact extract used by the daily run."""
    return series.get_latest_bars(read_table(spark, data_dir, "raw_prices"))


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every symbol to the trading calendar, forward-filling close prices for missing sessions.

    Symbols can then be compared day by day. Filled rows record how stale their close is and have zero volume.
    """
    raw, sessions = read_tables(spark, data_dir, "raw_prices", "market_sessions")
    return series.forward_fill_series(
        deduplicate_daily_bars(raw, "close_price", "volume"), sessions
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars adjusted for subsequent share splits.

    Source prices are unadjusted, so a split would otherwise look like a price crash.
    """
    raw, announced_splits = read_tables(spark, data_dir, "raw_prices", "share_splits")
    return splits.adjust_for_splits(deduplicate_daily_bars(raw), announced_splits)


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announced splits with prices, since an incorrect or missing split distorts all earlier bars."""
    raw, announced_splits = read_tables(spark, data_dir, "raw_prices", "share_splits")
    return splits.reconcile_splits(
        deduplicate_daily_bars(raw, "close_price"), announced_splits
    )


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an event log into daily bars, using `event_type` as the symbol and `value` as the price.

    This supports sources that deliver individual trades. Each row counts as one share.
    """
    column_mapping = {
        "event_type": "symbol",
        "ts": "traded_at",
        "event_id": "trade_id",
        "value": "price",
    }
    return series.aggregate_trades_to_bars(
        read_table(spark, data_dir, "events").withColumnsRenamed(column_mapping)
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars with their returns.

    Weeks start on Monday, and incomplete periods are included.
    """
    return series.resample_bars(
        deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"))
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    merge.initialise_history(warehouse, read_table(spark, data_dir, "raw_prices"))
    return warehouse
