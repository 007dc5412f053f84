"""Test that an upsert uses one shuffle, regardless of partition size or key skew."""

import re
from datetime import timedelta

from barhouse.history import merge
from barhouse.history.merge import PRICE_HISTORY
from barhouse.operators import tasks
from barhouse.operators.bars import deduplicate_daily_bars
from tests.support.frames import BASE_TIMESTAMP, assert_same_rows, bar, create_table_df
from tests.support.odd_market import RUN_DATES
from tests.support.stages import capture_write_plans


def test_merge_shuffles_bars_once(spark, warehouse, monkeypatch):
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", [bar("ACE", 0), bar("ACE", 40)])
    )
    fetched_df = create_table_df(
        spark, "raw_prices", [bar("ACE", 0, 11), bar("ACE", 40, 9)]
    )
    (plan,) = capture_write_plans(
        monkeypatch, lambda: merge.merge_rows(warehouse, fetched_df), PRICE_HISTORY.name
    )

    assert len(re.findall(r"\bExchange\b", plan)) == 1 and "LeftAnti" not in plan
    assert sorted(
        merge.get_history_with_change_status(warehouse)
        .select("close_price", "action")
        .collect()
    ) == [
        (10, "unchanged"),
        (11, "updated"),
    ]


def test_large_partitions_and_hot_keys_are_split_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    existing_rows = [bar("ACE", day) for day in range(30)]
    hot_key_rows = [
        bar("ACE", 3, 20 + n, fetched_at=BASE_TIMESTAMP + timedelta(seconds=n % 50))
        for n in range(500)
    ]
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", existing_rows)
    )
    merge.merge_rows(warehouse, create_table_df(spark, "raw_prices", hot_key_rows))

    history_df = warehouse.table(PRICE_HISTORY).read()
    expected_df = deduplicate_daily_bars(
        create_table_df(spark, "raw_prices", existing_rows + hot_key_rows)
    )
    assert_same_rows(history_df.select(*expected_df.columns), expected_df)
    assert len(history_df.inputFiles()) > 1


def test_partition_sizes_and_hot_keys_are_computed_per_run(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    hot_key_rows = [bar("ACE", 3, run_date=RUN_DATES[0])] * 11
    other_rows = [
        bar("ACE", 3, run_date=RUN_DATES[1]),
        bar("ACE", 40, run_date=RUN_DATES[1]),
        bar(None, 3, run_date=RUN_DATES[2]),
    ]
    sizes_by_run = merge.compute_sizes_by_run(
        warehouse, create_table_df(spark, "fetched_bars", hot_key_rows + other_rows)
    )

    actual = [
        (list(sizes_by_run[run_date].rows.values()), sizes_by_run[run_date].has_hot_key)
        for run_date in RUN_DATES[:3]
    ]
    assert actual == [([11], True), ([1, 1], False), ([], False)]
