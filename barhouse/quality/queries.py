"""Data quality reports over a directory of input tables. Reports that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators.bars import deduplicate_daily_bars
from barhouse.quality import coverage, prices, rows, sketches, suites
from barhouse.sources.tables import get_latest_load_date, read_table, read_tables
from barhouse.storage.warehouse import Warehouse


def quality_full_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each of the 14 checks on the raw prices.

    Every check is evaluated even if others fail. The `validate` command fails based on the same report.
    """
    return suites.build_full_report(
        *read_tables(spark, data_dir, "raw_prices", "watchlist")
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 14 checks in one row: how many passed, and which failed."""
    return suites.summarise_report(quality_full_suite(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the daily run's eight checks, and whether they block the model build.

    The report is returned either way. `suites.enforce_checks` uses it to raise an error naming the failed checks.
    """
    return suites.build_gate_report(read_table(spark, data_dir, "raw_prices"))


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw prices into clean and quarantine tables, and return the quarantined rows.

    Invalid rows then do not block valid ones. Each quarantined row lists the checks it failed.
    """
    warehouse = Warehouse.scratch(spark)
    rows.quarantine_rows(
        warehouse, *read_tables(spark, data_dir, "raw_prices", "watchlist")
    )
    return warehouse.table(rows.QUARANTINED_PRICES).read()


def quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each row-level check per run.

    This shows when feed quality degraded, and whether one symbol or many were affected.
    """
    return rows.summarise_checks_by_run(read_table(spark, data_dir, "fetched_bars"))


def load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per symbol, numbered in symbol order, with table totals.

    Symbols are not normalised, so a load can be reconciled with its source before any cleaning.
    """
    return coverage.build_load_report(read_table(spark, data_dir, "raw_prices"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days loaded, highest close and latest close per symbol."""
    return coverage.build_closing_summary(read_table(spark, data_dir, "raw_prices"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (symbol, date) keys, distinguishing identical values from conflicting ones.

    This includes keys that only collide after symbol normalisation, which the quality gate cannot detect.
    """
    return coverage.find_duplicate_keys(read_table(spark, data_dir, "raw_prices"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loaded symbols with the watchlist.

    This identifies the causes of failed coverage checks: missing, unexpected, misspelt and short-history symbols.
    """
    return coverage.check_symbol_coverage(
        *read_tables(spark, data_dir, "raw_prices", "watchlist")
    )


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's lag in sessions after each run.

    The API quota often runs out before the whole watchlist is fetched, and this shows which symbols were missed.
    """
    return coverage.compute_symbol_freshness(
        *read_tables(spark, data_dir, "fetched_bars", "watchlist", "market_sessions")
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each symbol's history for refetching.

    Gaps are measured on the trading calendar, so weekends and holidays neither create nor split a gap.
    """
    return coverage.find_missing_sessions(
        *read_tables(spark, data_dir, "raw_prices", "market_sessions")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritise the next run's limited API calls, and return the response size each one needs."""
    raw, watchlist, sessions = read_tables(
        spark, data_dir, "raw_prices", "watchlist", "market_sessions"
    )
    return coverage.build_refetch_plan(
        raw, watchlist, sessions, get_latest_load_date(raw)
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive bars with the same close.

    These usually mean that the feed is stuck and repeating its last price.
    """
    return prices.frozen_price_runs(
        deduplicate_daily_bars(
            read_table(spark, data_dir, "raw_prices"), "close_price", "volume"
        )
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes that are far from the median of the surrounding bars.

    A price with a misplaced decimal point passes the fixed range check, but is far from its neighbours.
    """
    return prices.detect_price_spikes(
        deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"), "close_price")
    )


def clipped_return_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's limits for a plausible daily return.

    Outliers are removed iteratively until none remain, so they cannot widen the limits meant to detect them.
    """
    return prices.compute_clipped_return_limits(
        deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"), "close_price")
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily percent change and volume across the market.

    They are reported per year and overall, as a basis for alert thresholds.
    """
    return sketches.estimate_change_quantiles(read_table(spark, data_dir, "raw_prices"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run's columns: nulls, value range and approximate distinct count.

    This exposes an anomalous run even when no rule covers the problem yet.
    """
    return sketches.profile_feed(read_table(spark, data_dir, "fetched_bars"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for 1% or more of a run's rows.

    These are polled far more often than the rest, and use up the API quota.
    """
    return sketches.find_frequent_symbols(read_table(spark, data_dir, "fetched_bars"))


def approx_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches for each run, and use them to estimate the coverage of every range of runs.

    Distinct counts are not additive, but sketches can be merged without rescanning the log.
    """
    warehouse = Warehouse.scratch(spark)
    sketches.store_run_sketches(warehouse, read_table(spark, data_dir, "fetched_bars"))
    return sketches.estimate_run_range_coverage(
        warehouse.table(sketches.RUN_SKETCHES).read()
    )
