"""Test that partition count scales with row count to bound task size, without changing results."""

import pytest

from barhouse.analytics import queries as analytics
from barhouse.history import queries as history
from barhouse.operators import tasks
from barhouse.quality import queries as quality
from barhouse.sources.tables import read_table
from tests.support.frames import assert_same_rows, run_crosscheck_sql
from tests.support.stages import get_query_plan, get_symbol_partition_counts

PACKAGES = {"analytics": analytics, "history": history, "quality": quality}


@pytest.mark.parametrize(
    ("package", "name", "table"),
    [
        ("analytics", "calendar_window_summary", "raw_prices"),
        ("analytics", "top_movers", "raw_prices"),
        ("analytics", "week_52_breakouts", "raw_prices"),
        ("history", "run_changes", "fetched_bars"),
        ("quality", "frozen_price_runs", "raw_prices"),
        ("history", "performance_as_known", "fetched_bars"),
    ],
)
def test_sort_partition_count_scales_with_row_count(
    spark, odd_dir, monkeypatch, package, name, table
):
    row_count = read_table(spark, odd_dir, table).count()
    min_partitions = tasks.get_parallelism(spark) + 3
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", row_count // min_partitions)
    result_df = getattr(PACKAGES[package], name)(spark, odd_dir)

    (num_partitions,) = get_symbol_partition_counts(get_query_plan(result_df))
    assert num_partitions >= min_partitions
    assert_same_rows(result_df, run_crosscheck_sql(odd_dir, package, name))
