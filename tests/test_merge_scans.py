"""Test that merging runs avoids redundant scans of the fetched rows and the price history."""

from barhouse.history import merge
from barhouse.history.merge import PRICE_HISTORY, QUARANTINED_FETCHES
from tests.support.frames import bar, create_table_df
from tests.support.stages import capture_scan_locations


def test_each_run_adds_one_scan_of_the_fetched_rows(spark, warehouse, three_runs):
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", [bar("ACE", 1), bar("BOLT", 0)])
    )
    merge.merge_runs(warehouse, three_runs.limit(0))
    scans = capture_scan_locations(
        spark, lambda: merge.merge_runs(warehouse, three_runs)
    )

    closes = (
        warehouse.table(PRICE_HISTORY).read().select("symbol", "close_price").collect()
    )
    assert sorted(closes) == [("", 30), ("ACE", 20), ("BOLT", 10)]
    quarantined = (
        warehouse.table(QUARANTINED_FETCHES)
        .read()
        .select("record_id", "reason")
        .collect()
    )
    assert sorted(quarantined) == [
        (2, "null_symbol"),
        (2, "null_symbol"),
        (3, "null_date"),
        (5, "bad_volume"),
    ]
    # Three scans shared by all runs (deliveries, sizes and invalid rows), plus one per run with bars to merge.
    assert sum("fetched_bars.parquet" in scan for scan in scans) == 3 + 2


def test_change_detection_skips_unmodified_month_partitions(spark, warehouse):
    existing_rows = [
        bar("ACE", 0),
        bar("ACE", 40, open_price=None),
        bar("ACE", 41, open_price=None),
    ]
    merge.initialise_history(
        warehouse, create_table_df(spark, "raw_prices", existing_rows)
    )
    merge.merge_rows(
        warehouse,
        create_table_df(spark, "raw_prices", [bar("ACE", 40), bar("ACE", 70)]),
    )
    (january_dir,) = warehouse.table(PRICE_HISTORY).folders_by_partition()["202401"]
    bars = []
    scans = capture_scan_locations(
        spark,
        lambda: bars.extend(merge.get_history_with_change_status(warehouse).collect()),
    )

    assert [row.action for row in sorted(bars)] == [
        "unchanged",
        "updated",
        "unchanged",
        "inserted",
    ]
    assert [
        scan.endswith(f"{january_dir}]") for scan in scans if january_dir in scan
    ] == [True]
