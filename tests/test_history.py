"""Tests for merging runs into price history and keeping incremental marts consistent with a full rebuild."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from barhouse.history import incremental, merge
from barhouse.history.incremental import (
    LIVE_PERFORMANCE,
    LIVE_SUMMARY,
    YEARLY_AGGREGATES,
)
from barhouse.history.merge import PRICE_HISTORY, QUARANTINED_FETCHES
from barhouse.history.splits import reconcile_splits
from barhouse.models.summary import with_bar_trends
from barhouse.operators.bars import deduplicate_daily_bars, filter_invalid_rows
from barhouse.sources.tables import read_table
from barhouse.storage.warehouse import Warehouse
from tests.support.frames import (
    BASE_DATE,
    BASE_TIMESTAMP,
    assert_same_rows,
    bar,
    run_crosscheck_sql,
    inject_commit_failures,
    create_table_df,
    list_stored_files,
)
from tests.support.odd_market import RUN_DATES


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "raw_prices")


@pytest.fixture(scope="module")
def fetched(spark, odd_dir):
    return read_table(spark, odd_dir, "fetched_bars")


def create_correction_df(spark, day: date | int, close: float, hours_later: int):
    row = bar(
        "ACE", day, close, fetched_at=BASE_TIMESTAMP + timedelta(hours=hours_later)
    )
    return create_table_df(
        spark,
        "fetched_bars",
        [row | {"record_id": hours_later, "run_date": RUN_DATES[0]}],
    )


def test_interrupted_merge_resumes_with_pending_runs(warehouse, raw, fetched, odd_dir):
    merge.initialise_history(warehouse, raw)
    with pytest.raises(OSError, match="stopped"):
        merge.merge_runs(
            inject_commit_failures(
                warehouse, PRICE_HISTORY.name, OSError("stopped"), commits=(3,)
            ),
            fetched,
        )
    assert list(warehouse.table(PRICE_HISTORY).notes()["runs"]) == [
        str(run_date) for run_date in RUN_DATES[:2]
    ]

    merge.initialise_history(warehouse, raw)
    merge.merge_runs(
        inject_commit_failures(
            warehouse, PRICE_HISTORY.name, OSError("too many"), commits=(3,)
        ),
        fetched,
    )
    assert_same_rows(
        merge.get_history_with_change_status(warehouse),
        run_crosscheck_sql(odd_dir, "history", "merge_fetches"),
    )
    assert_same_rows(
        warehouse.table(QUARANTINED_FETCHES).read(), filter_invalid_rows(fetched)
    )

    files_before = list_stored_files(warehouse)
    merge.merge_runs(warehouse, fetched)
    assert list_stored_files(warehouse) == files_before


def test_merge_handles_out_of_order_runs_and_late_rows(
    warehouse, raw, fetched, odd_dir
):
    merge.initialise_history(warehouse, raw)
    merge.merge_runs(
        warehouse,
        fetched.filter(
            (fetched.run_date == RUN_DATES[-1]) & (fetched.symbol == "IDXALL")
        ),
    )
    merge.merge_runs(warehouse, fetched)
    assert_same_rows(
        merge.get_history_with_change_status(warehouse),
        run_crosscheck_sql(odd_dir, "history", "merge_fetches"),
    )


def test_incremental_summary_matches_full_rebuild_after_interruption(
    warehouse, raw, fetched
):
    merge.initialise_history(warehouse, raw)
    incremental.initialise_summary(warehouse)
    unaffected_year_files = (
        warehouse.table(LIVE_SUMMARY).read(range(202301, 202313)).inputFiles()
    )
    with pytest.raises(OSError, match="stopped"):
        incremental.refresh_summary(
            inject_commit_failures(warehouse, LIVE_SUMMARY.name, OSError("stopped")),
            fetched,
        )

    assert not incremental.refresh_summary(warehouse, fetched).isEmpty()
    assert incremental.refresh_summary(warehouse, fetched).isEmpty()
    stored_df = warehouse.table(LIVE_SUMMARY).read().drop("bar_month")
    rebuilt_df = with_bar_trends(
        deduplicate_daily_bars(raw.unionByName(fetched.select(*raw.columns)))
    )
    assert_same_rows(stored_df, rebuilt_df.select(*stored_df.columns))
    assert (
        warehouse.table(LIVE_SUMMARY).read(range(202301, 202313)).inputFiles()
        == unaffected_year_files
        != []
    )


def test_unchanged_refetch_updates_no_summary_rows_but_supersedes_older_correction(
    spark, warehouse
):
    merge.initialise_history(
        warehouse,
        create_table_df(spark, "raw_prices", [bar("ACE", day) for day in range(300)]),
    )
    incremental.initialise_summary(warehouse)
    assert incremental.refresh_summary(
        warehouse, create_correction_df(spark, 5, close=10, hours_later=2)
    ).isEmpty()
    assert incremental.refresh_summary(
        warehouse, create_correction_df(spark, 5, close=99, hours_later=1)
    ).isEmpty()
    assert (
        incremental.refresh_summary(
            warehouse, create_correction_df(spark, 5, close=99, hours_later=3)
        ).count()
        == 252
    )


@pytest.mark.parametrize("stopped_table", [YEARLY_AGGREGATES, LIVE_PERFORMANCE])
def test_performance_mart_excludes_superseded_bar(spark, warehouse, stopped_table):
    rows = [
        bar("ACE", date(2023, 3, 1), 10),
        bar("ACE", date(2025, 3, 3), 900),
        bar("BOLT", date(2025, 3, 3), 5),
    ]
    merge.initialise_history(warehouse, create_table_df(spark, "raw_prices", rows))
    incremental.initialise_performance(warehouse)
    correction_df = create_correction_df(
        spark, date(2025, 3, 3), close=9, hours_later=1
    )
    failing_warehouse = inject_commit_failures(
        warehouse, stopped_table.name, OSError("stopped")
    )
    with pytest.raises(OSError, match="stopped"):
        incremental.refresh_performance_by_run(failing_warehouse, correction_df)

    incremental.refresh_performance_by_run(warehouse, correction_df)
    mart_df = warehouse.table(LIVE_PERFORMANCE).read()
    mart_rows = mart_df.select(
        "symbol", "total_trading_days", "all_time_high", "avg_close_price"
    ).collect()
    assert sorted(mart_rows) == [("ACE", 2, 10, 9.5), ("BOLT", 1, 5, 5)]
    files_before = list_stored_files(warehouse)
    incremental.refresh_performance_by_run(warehouse, correction_df)
    assert list_stored_files(warehouse) == files_before


def test_single_symbol_correction_rewrites_one_bucket_per_table(spark, warehouse):
    symbols = ["ACE", *(f"S{number}" for number in range(30))]
    merge.initialise_history(
        warehouse,
        create_table_df(spark, "raw_prices", [bar(symbol, 0) for symbol in symbols]),
    )
    incremental.initialise_summary(warehouse)
    incremental.initialise_performance(warehouse)
    tables = [
        warehouse.table(spec)
        for spec in (PRICE_HISTORY, LIVE_SUMMARY, YEARLY_AGGREGATES, LIVE_PERFORMANCE)
    ]
    files_before = [set(table.read().inputFiles()) for table in tables]

    reopened_warehouse = replace(warehouse, symbol_buckets=50)
    correction_df = create_correction_df(spark, 0, close=11, hours_later=1)
    incremental.refresh_summary(reopened_warehouse, correction_df)
    incremental.refresh_performance(reopened_warehouse, correction_df)

    assert reopened_warehouse.bucket_count == 3
    for table, original_files in zip(tables, files_before, strict=True):
        assert (
            len(original_files),
            len(original_files & set(table.read().inputFiles())),
        ) == (3, 2)
        assert table.read().count() == len(symbols)
    assert [
        row.symbol for row in tables[-1].read().filter("avg_close_price = 11").collect()
    ] == ["ACE"]


def test_new_bar_rewrites_one_month_of_one_bucket_with_default_settings(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [bar("ACE", day) for day in range(70)] + [
        bar(f"S{n}", day) for n in range(3000) for day in (0, 40, 69)
    ]
    merge.initialise_history(warehouse, create_table_df(spark, "raw_prices", rows))
    incremental.initialise_summary(warehouse)
    tables = [warehouse.table(spec) for spec in (PRICE_HISTORY, LIVE_SUMMARY)]
    files_before = [set(table.read().inputFiles()) for table in tables]

    assert (
        incremental.refresh_summary(
            warehouse, create_correction_df(spark, 70, close=11, hours_later=1)
        ).count()
        == 1
    )
    assert warehouse.bucket_count == 2
    for table, original_files in zip(tables, files_before, strict=True):
        (rewritten_file,) = original_files - set(table.read().inputFiles())
        assert len(original_files) == 6 and "bar_month=202403" in rewritten_file


def test_stale_correction_writes_no_files(spark, warehouse):
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", [bar("ACE", 0)])
    )
    incremental.initialise_summary(warehouse)
    incremental.initialise_performance(warehouse)
    files_before = list_stored_files(warehouse)
    stale_df = create_correction_df(spark, 0, close=11, hours_later=-1)
    incremental.refresh_summary(warehouse, stale_df)
    incremental.refresh_performance(warehouse, stale_df)
    assert list_stored_files(warehouse) == files_before


@pytest.mark.parametrize("recent_bars", [250, 251])
def test_new_bar_lookback_spans_252_rows_across_date_gaps(
    spark, warehouse, recent_bars
):
    rows = [bar("ACE", -2000, 900), *(bar("ACE", day) for day in range(recent_bars))]
    merge.initialise_history(warehouse, create_table_df(spark, "raw_prices", rows))
    incremental.initialise_summary(warehouse)
    (new_row,) = incremental.refresh_summary(
        warehouse, create_correction_df(spark, 300, close=10, hours_later=1)
    ).collect()
    assert new_row.week_52_high == (900 if recent_bars == 250 else 10)


def test_equal_sized_batches_for_same_run_are_each_applied_exactly_once(
    spark, warehouse
):
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", [bar("ACE", 0)])
    )
    incremental.initialise_performance(warehouse)
    batches = [
        create_correction_df(spark, day, close, hours_later=day)
        for day, close in enumerate((20, 30, -1, -2), 1)
    ]

    def apply_batches() -> set:
        for batch_df in batches:
            merge.merge_runs(warehouse, batch_df)
            incremental.refresh_performance_by_run(warehouse, batch_df)
        return list_stored_files(warehouse)

    assert apply_batches() == apply_batches()
    assert warehouse.table(LIVE_PERFORMANCE).read().select(
        "total_trading_days", "avg_close_price"
    ).first() == (3, 20)
    assert warehouse.table(QUARANTINED_FETCHES).read().count() == 2


def test_reconciliation_distinguishes_splits_from_incorrect_announcements_and_price_outliers(
    spark,
):
    closes = [80, 81, 40, 41, 40, 400, 40, 41, 10, 10, 11]
    bars_df = create_table_df(
        spark,
        "raw_prices",
        [bar("ACE", day, close) for day, close in enumerate(closes)],
    )
    split = {"symbol": "ace", "new_shares": 2, "old_shares": 1}
    splits_df = create_table_df(
        spark,
        "share_splits",
        [split | {"split_date": BASE_DATE + timedelta(day)} for day in (2, 4)],
    )

    status_by_day = {
        (row.price_date - BASE_DATE).days: row.status
        for row in reconcile_splits(bars_df, splits_df).collect()
    }
    assert status_by_day == {2: "confirmed", 4: "contradicted", 8: "unannounced"}
