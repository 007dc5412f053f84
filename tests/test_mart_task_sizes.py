"""Test that every job writing a summary mart bounds the number of rows sorted per task."""

import pytest

from barhouse.models import queries
from barhouse.models.summary import MART_SUMMARY
from barhouse.operators import tasks
from tests.support.frames import bar, write_tables
from tests.support.stages import capture_write_plans, get_symbol_partition_counts


@pytest.mark.parametrize(
    "query",
    [
        queries.build_and_test_models,
        queries.declared_model_tests,
        queries.mart_summary,
        queries.publish_warehouse,
    ],
)
def test_summary_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    num_partitions = tasks.get_parallelism(spark) + 3
    rows = [bar(f"S{n}", day) for n in range(num_partitions) for day in range(2)]
    data_dir = write_tables(
        tmp_path, {"raw_prices": rows, "watchlist": [], "market_sessions": []}
    )

    (plan,) = capture_write_plans(
        monkeypatch, lambda: query(spark, data_dir), MART_SUMMARY.name
    )
    assert get_symbol_partition_counts(plan) == [num_partitions]
