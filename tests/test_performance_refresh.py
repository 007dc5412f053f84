"""Test that refreshing the performance mart for many symbols shuffles partial aggregates rather than bars."""

from barhouse.history import incremental, merge
from barhouse.models.performance import tallies
from barhouse.operators import joins
from tests.support.frames import bar, create_table_df
from tests.support.stages import get_query_plan, capture_scan_locations


def test_bars_are_not_shuffled_before_aggregation(
    spark, warehouse, monkeypatch, configure
):
    merge.initialise_history(
        warehouse,
        create_table_df(
            spark, "raw_prices", [bar("ACE", 0), bar("ACE", 1), bar("BOLT", 0)]
        ),
    )
    incremental.initialise_performance(warehouse)
    plans = []

    def capture_plan_and_aggregate(bars, *keys):
        plans.append(get_query_plan(bars))
        return tallies(bars, *keys)

    monkeypatch.setattr(incremental, "tallies", capture_plan_and_aggregate)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    incremental.refresh_performance(
        warehouse, create_table_df(spark, "raw_prices", [bar("ACE", 1, 20)])
    )

    assert ["Exchange" in plan for plan in plans] == [False]
    mart = warehouse.table(incremental.LIVE_PERFORMANCE).read()
    assert sorted(mart.select("symbol", "avg_close_price").collect()) == [
        ("ACE", 15),
        ("BOLT", 10),
    ]


def test_each_run_adds_one_scan_of_the_fetched_rows(spark, warehouse, three_runs):
    merge.initialise_history(
        warehouse,
        create_table_df(
            spark, "raw_prices", [bar("ACE", 0), bar("ACE", 1), bar("BOLT", 0)]
        ),
    )
    incremental.initialise_performance(warehouse)
    incremental.refresh_performance_by_run(warehouse, three_runs.limit(0))
    scans = capture_scan_locations(
        spark, lambda: incremental.refresh_performance_by_run(warehouse, three_runs)
    )

    mart = warehouse.table(incremental.LIVE_PERFORMANCE)
    rows = (
        mart.read().select("symbol", "total_trading_days", "avg_close_price").collect()
    )
    assert sorted(rows) == [("", 1, 30), ("ACE", 2, 15), ("BOLT", 1, 10)]
    assert len(mart.notes()["runs"]) == 3
    # Three scans shared by all runs (deliveries, sizes and years), plus one per run with bars to merge.
    assert sum("fetched_bars.parquet" in scan for scan in scans) == 3 + 2
