"""Load coverage reports: row counts and missing, duplicate or stale data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.windows import lag_bars, cumulative_frame
from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    filter_non_null_keys,
    normalise_symbol,
)
from barhouse.operators.joins import null_safe_join
from barhouse.operators.large_groups import with_row_numbers
from barhouse.operators.sessions import (
    number_sessions,
    join_sessions,
    with_sessions_elapsed,
)
from barhouse.quality.rules import SHORT_HISTORY_CONDITION
from barhouse.quality.suites import join_watchlist
from barhouse.sources.responses import COMPACT_BARS
from barhouse.sources.tables import run_date_array


def count_rows_per_symbol(df: DataFrame) -> DataFrame:
    """Return the `row_count` of each unnormalised symbol. Null symbols form their own group."""
    return df.groupBy("symbol").agg(F.count("*").alias("row_count"))


def build_load_report(raw: DataFrame) -> DataFrame:
    """Return row counts per symbol with table totals, numbered in symbol order with nulls last."""
    symbol_counts = with_row_numbers(
        count_rows_per_symbol(raw), [], [F.asc_nulls_last("symbol")]
    )
    return symbol_counts.select(
        "symbol",
        "position",
        "row_count",
        symbol_counts.agg(F.sum("row_count")).scalar().alias("total_rows"),
        F.col("group_rows").alias("total_symbols"),
    )


def build_closing_summary(raw: DataFrame) -> DataFrame:
    """Return the row count, highest close and latest close for each unnormalised symbol."""
    has_date_and_close = F.isnotnull("price_date") & F.isnotnull("close_price")
    latest = F.max(
        F.when(has_date_and_close, F.struct("price_date", "fetched_at", "close_price"))
    )
    return raw.groupBy("symbol").agg(
        F.count("*").alias("days_loaded"),
        F.max("close_price").alias("max_close"),
        latest["price_date"].alias("latest_date"),
        latest["close_price"].alias("latest_close"),
    )


def check_symbol_coverage(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Classify each loaded or expected symbol as present, missing or unexpected, and flag short histories.

    `meant_symbol` is the watchlist symbol that an unexpected symbol matches after normalisation.
    """
    is_expected = F.col("expected")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(is_expected, "present")
        .otherwise("unexpected")
    )
    watchlist_symbols = watchlist.select(F.col("symbol").alias("meant_symbol"))
    return (
        join_watchlist(count_rows_per_symbol(raw), watchlist)
        .join(
            watchlist_symbols,
            ~is_expected & (F.col("meant_symbol") == normalise_symbol()),
            "left",
        )
        .select(
            "symbol",
            status.alias("status"),
            "row_count",
            F.expr(SHORT_HISTORY_CONDITION).alias("too_short"),
            "meant_symbol",
        )
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return the (normalised symbol, date) keys that have multiple rows, treating nulls as equal.

    `versions` is 1 when the duplicates have identical values. A key is `hidden` if each of its rows
    spells the symbol differently, so a check on unnormalised symbols would miss it.
    """
    normalised = raw.withColumns(
        {"spelling": F.col("symbol"), "symbol": normalise_symbol()}
    )
    key_stats = normalised.groupBy(*BAR_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*BAR_VALUES)).alias("versions"),
        F.bool_or(F.equal_null("spelling", "symbol"))
        .cast("INT")
        .alias("normal_spellings"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
    )
    # A second distinct count in the same aggregation would triple the shuffle for the sake of a few rows.
    variant_counts = (
        normalised.filter("spelling <> symbol")
        .groupBy(*BAR_KEY)
        .agg(F.count_distinct("spelling").alias("others"))
    )
    spelling_count = F.col("normal_spellings") + F.zeroifnull("others")
    return null_safe_join(
        key_stats.filter("row_count > 1"), variant_counts, BAR_KEY, "left"
    ).select(
        *BAR_KEY,
        "row_count",
        spelling_count.alias("spellings"),
        "versions",
        "min_close",
        "max_close",
        (spelling_count == F.col("row_count")).alias("hidden"),
    )


def find_missing_sessions(raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the gaps within each symbol's history, as ranges of sessions without a positive close."""
    candidate_gaps = _get_covered_sessions(raw, sessions).select(
        "symbol",
        lag_bars("price_date").alias("date_before"),
        F.col("price_date").alias("date_after"),
        (lag_bars("session_no") + 1).alias("first_no"),
        (F.col("session_no") - 1).alias("last_no"),
    )
    return (
        candidate_gaps.withColumn(
            "sessions_missing",
            (F.col("last_no") - F.col("first_no") + 1).cast("BIGINT"),
        )
        .filter("sessions_missing > 0")
        .join(number_sessions(sessions, "gap_start", "first_no"), "first_no")
        .join(number_sessions(sessions, "gap_end", "last_no"), "last_no")
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            "sessions_missing",
            "date_before",
            "date_after",
        )
    )


def compute_symbol_freshness(
    fetched: DataFrame, watchlist: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each watchlist symbol's lag in sessions after each run. A symbol that was never fetched is stale."""
    valid_bars = filter_non_null_keys(fetched).filter(
        "close_price > 0 AND price_date <= run_date"
    )
    fetch_stats = valid_bars.groupBy("symbol", "run_date").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.max("price_date").alias("newest"),
    )
    symbol_runs = watchlist.select(
        "symbol", F.explode(run_date_array(fetched)).alias("run_date")
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy("run_date")
    )
    freshness = symbol_runs.join(fetch_stats, ["symbol", "run_date"], "left").select(
        "symbol",
        "run_date",
        F.zeroifnull("fetches").alias("fetches"),
        F.max(F.when(F.isnotnull("newest"), F.col("run_date")))
        .over(cumulative_window)
        .alias("last_run"),
        F.max("newest").over(cumulative_window).alias("latest_date"),
    )

    with_elapsed = with_sessions_elapsed(
        freshness, sessions, past=F.date_sub("run_date", 1), held=F.col("latest_date")
    )
    lag = F.col("past") - F.col("held")
    sessions_behind = F.when(lag < 0, 0).otherwise(lag)
    return with_elapsed.select(
        *freshness.columns,
        sessions_behind.alias("sessions_behind"),
        (~sessions_behind.eqNullSafe(0)).alias("stale"),
    )


def build_refetch_plan(
    raw: DataFrame, watchlist: DataFrame, sessions: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the API calls needed to backfill watchlist symbols to the day before `as_of`, with `priority` from 1.

    Symbols with no bars come first, then those furthest behind, then those with the most missing
    sessions within their history. `output_size` is compact if a compact response covers the lookback.
    """
    expected_sessions = sessions.filter(F.col("session_date") < F.lit(as_of))
    session_no = F.col("session_no")
    expected_next = lag_bars("session_no") + 1
    coverage = (
        _get_covered_sessions(raw, expected_sessions)
        .withColumn("gap_start", F.when(session_no > expected_next, expected_next))
        .groupBy("symbol")
        .agg(
            (F.max(session_no) + 1).alias("next_session"),
            F.min("gap_start").alias("first_gap"),
            (F.max(session_no) - F.min(session_no) + 1 - F.count("*")).alias(
                "sessions_missing"
            ),
        )
    )

    expected_count = F.lit(expected_sessions.count()).cast("BIGINT")
    required_lookback = expected_count - F.coalesce("first_gap", "next_session")
    api_calls = (
        watchlist.join(coverage, "symbol", "left")
        .filter(~required_lookback.eqNullSafe(0))
        .select(
            "symbol",
            (expected_count - F.col("next_session")).alias("sessions_behind"),
            "sessions_missing",
            F.when(required_lookback <= COMPACT_BARS, "compact")
            .otherwise("full")
            .alias("output_size"),
        )
    )
    ranked = with_row_numbers(
        api_calls,
        [],
        [F.desc_nulls_first("sessions_behind"), F.desc("sessions_missing"), "symbol"],
    )
    return ranked.select(F.col("position").alias("priority"), *api_calls.columns)


def _get_covered_sessions(raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each symbol's sessions with a positive close, regardless of volume."""
    return join_sessions(
        filter_non_null_keys(raw).filter("close_price > 0").select(*BAR_KEY).distinct(),
        sessions,
    )
