"""Test that a summary refresh shuffles bars by symbol only once."""

import re

from barhouse.history import incremental, merge
from barhouse.history.incremental import LIVE_SUMMARY
from barhouse.operators import tasks
from tests.support.frames import bar, create_table_df
from tests.support.stages import (
    capture_write_plans,
    capture_scan_locations,
    get_symbol_partition_counts,
)


def test_refresh_shuffles_once_for_windows_and_once_for_write(
    spark, warehouse, monkeypatch
):
    merge.initialise_history(
        warehouse,
        create_table_df(spark, "raw_prices", [bar("ACE", -900, 40), bar("ACE", 0)]),
    )
    incremental.initialise_summary(warehouse)
    fetched_df = create_table_df(spark, "raw_prices", [bar("ACE", 1)])
    (plan,) = capture_write_plans(
        monkeypatch,
        lambda: incremental.refresh_summary(warehouse, fetched_df),
        LIVE_SUMMARY.name,
    )

    assert len(re.findall(r"\bExchange\b", plan)) == 2 and "row_number" in plan
    summary_df = warehouse.table(LIVE_SUMMARY).read().orderBy("price_date")
    assert [row.moving_avg_7d for row in summary_df.collect()] == [40, 25, 20]


def test_bars_in_window_range_are_counted_once(spark, warehouse, three_runs):
    merge.initialise_history(
        warehouse,
        create_table_df(
            spark, "raw_prices", [bar("ACE", -900, 40), bar("ACE", 1), bar("ACE", 40)]
        ),
    )
    incremental.initialise_summary(warehouse)
    changes = []
    scans = capture_scan_locations(
        spark,
        lambda: changes.extend(
            incremental.refresh_summary(warehouse, three_runs).collect()
        ),
    )

    actual = sorted(
        (row.symbol, round(row.moving_avg_7d), row.action) for row in changes
    )
    assert actual == [
        ("", 30, "inserted"),
        ("ACE", 23, "updated"),
        ("ACE", 30, "updated"),
    ]
    # The merge takes three scans. Recent and distant months then each take one scan for counts and one for windows.
    assert sum("/price_history/" in scan for scan in scans) == 3 + 2 + 2


def test_window_partition_count_accounts_for_lookback_bars(
    spark, warehouse, monkeypatch
):
    num_days = tasks.get_parallelism(spark) + 1
    merge.initialise_history(
        warehouse,
        create_table_df(
            spark, "raw_prices", [bar("ACE", day) for day in range(num_days)]
        ),
    )
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    fetched_df = create_table_df(spark, "raw_prices", [bar("ACE", num_days)])
    (plan,) = capture_write_plans(
        monkeypatch,
        lambda: incremental.refresh_summary(warehouse, fetched_df),
        LIVE_SUMMARY.name,
    )

    assert get_symbol_partition_counts(plan) == [num_days + 1]
