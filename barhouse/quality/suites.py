"""Run data quality suites on the raw prices and enforce the results.

All checks in a suite are computed in a single pass that aggregates the table to one row per symbol.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.quality.rules import (
    FULL_SUITE,
    GATE_SUITE,
    RowCheck,
    CheckSuite,
    TableCheck,
    get_row_checks,
)
from barhouse.sources.tables import get_latest_load_date

log = logging.getLogger(__name__)


class QualityChecksFailed(Exception):
    """Raised to block downstream jobs when checks fail. `failed` maps each failed check ID to its description."""

    def __init__(self, failed: dict[int, str]):
        self.failed = failed
        super().__init__(
            "Blocked by checks: "
            + "; ".join(f"{check_id} ({desc})" for check_id, desc in failed.items())
        )


def build_gate_report(raw_df: DataFrame) -> DataFrame:
    """Run the eight daily quality gate checks. The `blocked` column is true if a failure blocks the models."""
    report_df = _evaluate_suite(_profile_symbols(raw_df, GATE_SUITE), GATE_SUITE)
    return report_df.withColumn("blocked", F.col("checks_failed") > 0).drop(
        "checks_failed"
    )


def build_full_report(
    raw_df: DataFrame,
    watchlist_df: DataFrame,
    as_of: date | None = None,
    suite: CheckSuite = FULL_SUITE,
) -> DataFrame:
    """Run every check in `suite` and return the results with the number of failed checks.

    Dates after `as_of`, which defaults to the latest load date, count as future dates.
    """
    profile_df = _profile_symbols(
        raw_df,
        suite,
        untraded_rows=F.col("volume") == 0,
        future_rows=F.col("price_date") > F.lit(as_of or get_latest_load_date(raw_df)),
    )
    return _evaluate_suite(join_watchlist(profile_df, watchlist_df), suite)


def summarise_report(report_df: DataFrame) -> DataFrame:
    """Aggregate a report to one row with the total, passed and failed counts and a list of the failed checks."""
    is_failed = ~F.col("passed")
    failures = F.sort_array(
        F.collect_list(F.when(is_failed, F.struct("check_id", "description")))
    )
    return report_df.agg(
        F.count("*").alias("checks_total"),
        F.count_if("passed").alias("checks_passed"),
        F.count_if(is_failed).alias("checks_failed"),
        F.concat_ws(",", failures["check_id"].cast("ARRAY<STRING>")).alias(
            "failed_ids"
        ),
        F.concat_ws("; ", failures["description"]).alias("failed_descriptions"),
    )


def enforce_checks(report_df: DataFrame) -> None:
    """Log each check result and the totals, then raise `QualityChecksFailed` if any check failed."""
    results = sorted(report_df.collect(), key=lambda result: result.check_id)
    for result in results:
        status = "passed" if result.passed else "FAILED"
        log.info(
            "Check %d %s, %d violations: %s",
            result.check_id,
            status,
            result.violations,
            result.description,
        )
    failed = {
        result.check_id: result.description for result in results if not result.passed
    }
    log.info(
        "%d checks, %d passed, %d failed",
        len(results),
        len(results) - len(failed),
        len(failed),
    )
    if failed:
        raise QualityChecksFailed(failed)


def join_watchlist(profile_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Full outer join a per-symbol profile with the watchlist on the exact symbol.

    `expected` flags the symbols on the watchlist, and `row_count` is 0 for symbols with no data.
    """
    expected_df = watchlist_df.select(
        "symbol", "zero_volume_ok", F.lit(True).alias("expected")
    )
    return profile_df.join(expected_df, "symbol", "full").fillna(
        {"row_count": 0, "expected": False}
    )


def _profile_symbols(
    raw_df: DataFrame, suite: CheckSuite, **conditions: Column
) -> DataFrame:
    """Count rows, distinct days, condition matches and row check violations per unnormalised symbol."""
    conditions |= {"row_count": F.lit(True)} | {
        check.name: check.broken() for check in get_row_checks(suite).values()
    }
    # A day-of-month bitmap gives an exact distinct count while shuffling one row per month instead of per day.
    monthly_df = raw_df.groupBy(
        "symbol", F.trunc("price_date", "month").alias("month")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, coalesce(day(price_date), 0))")).alias("days"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return monthly_df.groupBy("symbol").agg(
        F.sum(F.bit_count("days")).alias("distinct_days"),
        (F.count("month") > 0).alias("dated"),
        *(F.sum(name).alias(name) for name in conditions),
    )


def _evaluate_suite(profile_df: DataFrame, suite: CheckSuite) -> DataFrame:
    results = F.array(
        *(_build_result_struct(check_id, check) for check_id, check in suite.items())
    )
    failed_count = F.array_size(F.filter("results", lambda result: ~result["passed"]))
    return profile_df.agg(results.alias("results")).select(
        F.inline("results"), failed_count.alias("checks_failed")
    )


def _build_result_struct(check_id: int, check: RowCheck | TableCheck) -> Column:
    if isinstance(check, RowCheck):
        check = TableCheck(check.description, violations=f"sum({check.name})")
    violations = F.zeroifnull(F.expr(check.violations)).cast("BIGINT")
    return F.struct(
        F.lit(check_id).alias("check_id"),
        F.lit(check.description).alias("description"),
        violations.alias("violations"),
        ((violations == 0) & F.expr(check.requires)).alias("passed"),
    )
