"""Tests that fetch log compaction is lossless, resumable and idempotent."""

from collections import Counter

import pytest

from barhouse.cli import main
from barhouse.history.fetch_log import FETCH_LOG, compact, append_to_fetch_log
from barhouse.history.queries import compact_fetch_log
from barhouse.sources.tables import read_table, table_path
from tests.support.frames import (
    assert_same_rows,
    bar,
    inject_commit_failures,
    create_table_df,
    read_rows,
    list_stored_files,
)
from tests.support.odd_market import RUN_DATES
from tests.support.stages import capture_write_plans


def test_compaction_report_matches_source_rows(spark, odd_dir):
    rows = read_rows(odd_dir, "fetched_bars")
    expected = []
    for run_date in RUN_DATES:
        rows_before, is_closed = [
            row for row in rows if row["run_date"] == run_date
        ], run_date < RUN_DATES[-1]
        rows_after = (
            {row["record_id"]: row for row in rows_before}.values()
            if is_closed
            else rows_before
        )
        file_count = len({f"{row['loaded_at']:%F %H}" for row in rows_before})
        checksums = sum(row["close_price"] or 0 for row in rows_after), max(
            row["loaded_at"] for row in rows_after
        )
        expected.append(
            (
                run_date,
                is_closed,
                len(rows_before),
                len(rows_after),
                *checksums,
                file_count,
                1 if is_closed else file_count,
            )
        )
    assert sorted(compact_fetch_log(spark, odd_dir).collect()) == expected


def test_empty_log_produces_empty_report(spark, empty_dir):
    assert compact_fetch_log(spark, empty_dir).collect() == []


def test_compaction_resumes_with_late_rows_and_is_idempotent(spark, warehouse):
    def append_records(*record_ids: int) -> None:
        rows = [
            bar("ACE", 0)
            | {"record_id": record_id, "run_date": RUN_DATES[record_id // 10]}
            for record_id in record_ids
        ]
        append_to_fetch_log(warehouse, create_table_df(spark, "fetched_bars", rows))

    def count_by_record_id() -> Counter:
        return Counter(
            row.record_id for row in warehouse.table(FETCH_LOG).read().collect()
        )

    append_records(1, 1, 11, 11, 21, 21)
    with pytest.raises(OSError, match="stopped"):
        compact(
            inject_commit_failures(
                warehouse, FETCH_LOG.name, OSError("stopped"), commits=(2,)
            )
        )
    assert count_by_record_id() == {1: 1, 11: 2, 21: 2}

    append_records(1, 2)
    compact(warehouse)
    assert count_by_record_id() == {1: 1, 2: 1, 11: 1, 21: 2}
    files = list_stored_files(warehouse)
    assert [
        file.parent.name for file in files if file.name.startswith("delivery=2")
    ] == [f"run_date={RUN_DATES[2]}"]
    compact(warehouse)
    assert list_stored_files(warehouse) == files


def test_cli_accepts_cutoff_and_file_size(spark, warehouse, odd_dir):
    assert (
        main(
            [
                "log",
                f"--warehouse={warehouse.root}",
                f"--fetched={table_path(odd_dir, 'fetched_bars')}",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "compact",
                f"--warehouse={warehouse.root}",
                "--cutoff=2030-01-01",
                "--file-bytes=12000",
            ]
        )
        == 0
    )
    compacted_df = warehouse.table(FETCH_LOG).read()
    assert_same_rows(
        compacted_df.drop("delivery"),
        read_table(spark, odd_dir, "fetched_bars").distinct(),
    )
    assert len(compacted_df.inputFiles()) > len(RUN_DATES)


def test_compaction_deduplicates_only_after_shuffle(spark, warehouse, monkeypatch):
    rows = [
        bar("ACE", 0) | {"record_id": record_id, "run_date": RUN_DATES[0]}
        for record_id in (1, 1, 2)
    ]
    append_to_fetch_log(warehouse, create_table_df(spark, "fetched_bars", rows))
    (plan,) = capture_write_plans(
        monkeypatch, lambda: compact(warehouse, RUN_DATES[1]), FETCH_LOG.name
    )

    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    compacted_df = (
        warehouse.table(FETCH_LOG).read().select("record_id", "run_date", "delivery")
    )
    assert sorted(compacted_df.collect()) == [
        (1, RUN_DATES[0], "compacted"),
        (2, RUN_DATES[0], "compacted"),
    ]
