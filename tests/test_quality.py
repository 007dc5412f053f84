"""Test data quality enforcement, sigma-clipped return limits and sketch error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations_with_replacement, pairwise

import pytest

from barhouse.operators.bars import BAR_VALUES, deduplicate_daily_bars
from barhouse.quality import queries
from barhouse.quality.prices import compute_clipped_return_limits
from barhouse.quality.rows import CLEAN_PRICES, QUARANTINED_PRICES, quarantine_rows
from barhouse.quality.rules import FULL_SUITE, RowCheck
from barhouse.quality.sketches import (
    PERCENTILES,
    RUN_SKETCHES,
    find_frequent_symbols,
    estimate_run_range_coverage,
    store_run_sketches,
)
from barhouse.quality.suites import (
    QualityChecksFailed,
    enforce_checks,
    build_full_report,
    build_gate_report,
)
from barhouse.sources.tables import read_tables
from tests.support.frames import (
    BASE_DATE,
    assert_same_rows,
    bar,
    run_crosscheck_sql,
    create_table_df,
    read_bars_by_symbol,
    read_rows,
)

SYMBOLS = ("ACE", "BOLT", "CORE.QX")
VALID_BARS = [bar(symbol, day) for symbol in SYMBOLS for day in range(50)]


@pytest.fixture(scope="module")
def watchlist(spark):
    return create_table_df(
        spark,
        "watchlist",
        [{"symbol": name, "zero_volume_ok": "." in name} for name in SYMBOLS],
    )


def failed_ids(report) -> list[int]:
    try:
        enforce_checks(report)
    except QualityChecksFailed as exc:
        assert all(description in str(exc) for description in exc.failed.values())
        return list(exc.failed)
    return []


@pytest.mark.parametrize(
    ("extra", "in_full_suite", "at_gate"),
    [
        (bar("CORE.QX", 60, volume=0), [], []),
        (bar("ACE", 60, volume=0), [5], []),
        (bar("ACE", 60, volume=None), [14], []),
        (bar("ACE", 60, close_price=None), [3, 9, 10, 11], [3, 8]),
        (bar("ACE", 0), [12], [7]),
        (bar("ace", 0), [7, 13], []),
        (bar(None, None), [1, 2, 7], [1, 2]),
    ],
)
def test_invalid_row_fails_only_expected_checks(
    spark, watchlist, extra, in_full_suite, at_gate
):
    raw = create_table_df(spark, "raw_prices", [*VALID_BARS, extra])
    assert failed_ids(build_full_report(raw, watchlist)) == in_full_suite
    assert failed_ids(build_gate_report(raw)) == at_gate


def test_future_date_check_uses_as_of_date(spark, watchlist):
    assert failed_ids(
        build_full_report(
            create_table_df(spark, "raw_prices", VALID_BARS), watchlist, as_of=BASE_DATE
        )
    ) == [8]


def test_suite_accepts_custom_checks(spark, watchlist):
    custom_check = RowCheck(
        "on_weekday", "A bar's date is a weekday", "weekday(price_date) < 5"
    )
    report = build_full_report(
        create_table_df(spark, "raw_prices", VALID_BARS),
        watchlist,
        suite=FULL_SUITE | {15: custom_check},
    )
    assert report.filter("NOT passed").collect() == [
        (15, custom_check.description, 42, False, 1)
    ]


def test_union_of_clean_and_quarantined_rows_equals_raw_table(
    spark, warehouse, odd_dir
):
    raw, watchlist_df = read_tables(spark, odd_dir, "raw_prices", "watchlist")
    quarantine_rows(
        warehouse,
        create_table_df(spark, "raw_prices", [bar("OLD", 0), bar("OLD", None)]),
        watchlist_df,
    )
    quarantine_rows(warehouse, raw, watchlist_df)

    quarantined = warehouse.table(QUARANTINED_PRICES).read().drop("failed_checks")
    assert_same_rows(warehouse.table(CLEAN_PRICES).read().unionByName(quarantined), raw)


def test_return_limits_match_python_reference(spark, data_dir):
    expected = []
    for symbol, bars in read_bars_by_symbol(data_dir).items():
        returns = [
            math.log(curr["close_ticks"] / prev["close_ticks"])
            for prev, curr in pairwise(bars)
        ]
        if len(returns) < 50:
            continue
        retained, iterations = returns, 0
        while True:
            mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            {
                "symbol": symbol,
                "total_returns": len(returns),
                "kept_returns": len(retained),
                "rounds": iterations,
            }
            | {
                "deviation": stddev,
                "lower_limit": mean - 3 * stddev,
                "upper_limit": mean + 3 * stddev,
            }
        )
    assert_same_rows(queries.clipped_return_limits(spark, data_dir), expected)


def test_return_limits_are_inclusive(spark):
    doubling_every_ten_days = [bar("ACE", day, 2 ** (day // 10)) for day in range(51)]
    limits = compute_clipped_return_limits(
        deduplicate_daily_bars(
            create_table_df(spark, "raw_prices", doubling_every_ten_days)
        )
    ).first()
    assert (limits.kept_returns, limits.rounds) == (50, 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values = defaultdict(list)
    for row in run_crosscheck_sql(data_dir, "models", "stg_prices").to_pylist():
        for period in (str(row["price_year"]), "all"):
            values[period, "volume"].append(float(row["volume"]))
            if (row["open_price"] or 0) > 0:
                values[period, "pct_change"].append(float(row["pct_change"]))

    rows = sorted(queries.approx_change_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*key, percentile) for key in sorted(values) for percentile in PERCENTILES
    ]
    for row in rows:
        sorted_values = sorted(values[row.period, row.measure])
        assert row.n == len(sorted_values)
        assert (
            bisect_left(sorted_values, row.estimate)
            <= (row.percentile / 100 + 0.005) * row.n
        )
        assert (
            bisect_right(sorted_values, row.estimate)
            >= (row.percentile / 100 - 0.005) * row.n
        )
    assert all(
        low.estimate <= high.estimate
        for low, high in pairwise(rows)
        if low[:2] == high[:2]
    )


def test_feed_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    fetched = read_rows(data_dir, "fetched_bars")
    converters = {
        "symbol": len,
        "price_date": lambda day: (day - date(1970, 1, 1)).days,
    }
    rows = queries.approx_feed_profile(spark, data_dir).collect()
    keys = {
        (record["run_date"], column)
        for record in fetched
        for column in (*converters, *BAR_VALUES)
    }
    assert sorted(row[:2] for row in rows) == sorted(keys)
    for row in rows:
        column = [
            record[row.column_name]
            for record in fetched
            if record["run_date"] == row.run_date
        ]
        distinct = set(column) - {None}
        numeric_values = list(map(converters.get(row.column_name, float), distinct))
        assert row[2:6] == (
            len(column),
            column.count(None),
            min(numeric_values),
            max(numeric_values),
        )
        assert row.distinct_estimate == pytest.approx(len(distinct), rel=0.05, abs=2)


def test_estimates_coverage_for_every_run_range(spark, data_dir):
    fetched = run_crosscheck_sql(data_dir, "operators", "keyed_fetches").to_pylist()
    rows = sorted(queries.approx_run_coverage(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        combinations_with_replacement(sorted({f["run_date"] for f in fetched}), 2)
    )
    for row in rows:
        keys = [
            (f["symbol"], f["price_date"])
            for f in fetched
            if row.first_run <= f["run_date"] <= row.last_run
        ]
        assert row.row_count == len(keys)
        assert row.symbols_estimate == pytest.approx(
            len({symbol for symbol, _ in keys}), rel=0.05, abs=2
        )
        assert row.bars_estimate == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_run_sketches_are_compact_and_stored_incrementally(spark, warehouse):
    for day in (3, 4):
        run_df = spark.range(day * 100_000, day * 100_000 + 200_000)
        columns = (
            f"DATE'2025-06-0{day}' AS run_date",
            "string(id) AS symbol",
            "DATE'2025-06-02' AS price_date",
        )
        store_run_sketches(warehouse, run_df.selectExpr(*columns))

    sketches = warehouse.table(RUN_SKETCHES).read()
    assert all(len(row.bars) < 20_000 for row in sketches.collect())
    both_runs = (
        estimate_run_range_coverage(sketches).filter("first_run < last_run").first()
    )
    assert both_runs.bars_estimate == pytest.approx(300_000, rel=0.05)


def test_frequent_symbols_per_run_are_within_error_bounds(spark, data_dir):
    with_symbol = [
        record
        for record in read_rows(data_dir, "fetched_bars")
        if record["symbol"] is not None
    ]
    counts = Counter(
        (record["run_date"], record["symbol"].strip(" ").upper())
        for record in with_symbol
    )
    totals = Counter(record["run_date"] for record in with_symbol)
    reported = {
        row[:2]: row for row in queries.approx_heavy_symbols(spark, data_dir).collect()
    }

    assert reported.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for key, row in reported.items():
        assert row.run_rows == totals[row.run_date]
        assert counts[key] >= 0.008 * row.run_rows
        assert abs(row.rows_estimate - counts[key]) <= 0.002 * row.run_rows


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol = "CASE WHEN id % 1000 < 10 THEN 'heavy' WHEN id % 1000 < 17 THEN 'light' ELSE string(id) END AS symbol"
    (row,) = find_frequent_symbols(
        spark.range(500_000).selectExpr("DATE'2025-06-03' AS run_date", symbol)
    ).collect()
    assert row.symbol == "HEAVY"
    assert row.rows_estimate == pytest.approx(5000, abs=1000)
