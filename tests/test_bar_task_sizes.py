"""Tests that daily bar deduplication keeps partition sizes bounded on large tables, regardless of file layout."""

from datetime import timedelta

import pytest

from barhouse.analytics import queries as analytics
from barhouse.operators import bars, tasks
from barhouse.quality import queries as quality
from barhouse.sources.tables import read_table
from tests.support.frames import (
    BASE_TIMESTAMP,
    assert_same_rows,
    bar,
    run_crosscheck_sql,
    read_rows,
    write_tables,
)
from tests.support.stages import find_upstream_shuffles_or_scans, get_query_plan

SORT_BY_SYMBOL_PATTERN = r"Sort \[symbol#"


@pytest.mark.parametrize(
    ("package", "query"),
    [
        ("analytics", analytics.top_movers),
        ("analytics", analytics.week_52_breakouts),
        ("quality", quality.frozen_price_runs),
    ],
)
def test_rows_are_shuffled_into_bounded_partitions_before_sorting(
    spark, odd_dir, monkeypatch, package, query
):
    row_count = len(read_rows(odd_dir, "raw_prices"))
    monkeypatch.setattr(
        tasks, "ROWS_PER_TASK", row_count // (tasks.get_parallelism(spark) + 3)
    )
    result_df = query(spark, odd_dir)

    (upstream_shuffle,) = set(
        find_upstream_shuffles_or_scans(
            get_query_plan(result_df), SORT_BY_SYMBOL_PATTERN
        )
    )
    assert (
        f", {tasks.count_required_partitions(row_count)}), REPARTITION_BY_NUM"
        in upstream_shuffle
    )
    assert_same_rows(result_df, run_crosscheck_sql(odd_dir, package, query.__name__))


def test_skewed_symbol_is_partially_deduplicated_before_final_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    duplicates = [
        bar(
            " ace",
            n % 3,
            1 + n % 7,
            fetched_at=BASE_TIMESTAMP + timedelta(seconds=n // 9),
        )
        for n in range(2000)
    ]
    rows = (
        read_rows(odd_dir, "raw_prices")
        + duplicates
        + [bar("ACE", 200, 17, fetched_at=None)] * 1000
    )
    data_dir = write_tables(tmp_path, {"raw_prices": rows})
    monkeypatch.setattr(
        tasks, "ROWS_PER_TASK", len(duplicates) // (tasks.get_parallelism(spark) + 3)
    )
    monkeypatch.setattr(bars, "MAX_GROUP_ROWS", len(duplicates))
    result_df = bars.deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"))

    final_shuffle, _, initial_shuffle = find_upstream_shuffles_or_scans(
        get_query_plan(result_df), SORT_BY_SYMBOL_PATTERN
    )
    assert "REPARTITION_BY_NUM" in final_shuffle and "fetched_at" not in final_shuffle
    assert "REPARTITION_BY_NUM" in initial_shuffle and "fetched_at" in initial_shuffle
    assert_same_rows(
        result_df,
        run_crosscheck_sql(data_dir, "operators", "raw_bars").select(result_df.columns),
    )
