"""Test streaming job recovery from a mid-batch failure, with new and duplicate rows after the restart."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barhouse.history.incremental import LIVE_PERFORMANCE, LIVE_SUMMARY
from barhouse.operators.bars import filter_invalid_rows
from barhouse.sources.tables import read_table
from barhouse.streaming import alerts, feed, landing, marts
from barhouse.streaming.feed import (
    process_available_batches,
    for_each_batch,
    read_feed,
    replay_table,
)
from tests.support import plain_landing
from tests.support.frames import (
    assert_same_rows,
    run_crosscheck_sql,
    inject_commit_failures,
    read_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def run_with_a_stop(spark, warehouse, odd_dir, tmp_path):
    def run(job, table: str, failing_table) -> None:
        rows = read_rows(odd_dir, table)
        random.Random(5).shuffle(rows)
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()
        for part in range(2):
            write_rows(feed_dir / f"{part}.parquet", table, rows[part::3])
        failing_warehouse = inject_commit_failures(
            warehouse, failing_table.name, OSError("stopped"), commits=(2,)
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            process_available_batches(
                job(
                    failing_warehouse,
                    read_feed(spark, str(feed_dir), table, files_per_batch=1),
                )
            )
        assert warehouse.table(failing_table).exists()

        write_rows(feed_dir / "2.parquet", table, rows[2::3])
        process_available_batches(
            job(warehouse, read_feed(spark, str(feed_dir), table, files_per_batch=1))
        )

    return run


def assert_matches_sql(df, data_dir: str, query_name: str) -> None:
    expected = run_crosscheck_sql(data_dir, "streaming", query_name)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_responses_are_logged_exactly_once(run_with_a_stop, warehouse, odd_dir):
    run_with_a_stop(landing.log_responses, "api_responses", landing.BAR_LOG)
    assert_matches_sql(
        warehouse.table(landing.BAR_LOG).read(), odd_dir, "stream_ingest_responses"
    )

    outcomes = (
        run_crosscheck_sql(odd_dir, "landing", "response_outcomes")
        .select(["response_id", "outcome"])
        .to_pylist()
    )
    quarantined_df = (
        warehouse.table(landing.QUARANTINED_RESPONSES)
        .read()
        .select("response_id", "outcome")
    )
    assert_same_rows(
        quarantined_df, [row for row in outcomes if row["outcome"] != "ok"]
    )


def test_files_are_loaded_exactly_once(run_with_a_stop, warehouse, odd_dir):
    run_with_a_stop(landing.load_files, "landed_files", landing.FILE_LEDGER)
    objects = read_rows(odd_dir, "landed_files")
    assert_same_rows(
        warehouse.table(landing.FILE_LEDGER).read().drop("batch_id"),
        plain_landing.ledger(objects),
    )
    rejected_df = (
        warehouse.table(landing.STREAMED_REJECTS).read().drop("batch_id", "detail")
    )
    assert_same_rows(rejected_df, plain_landing.expected_rejects(objects, "stocks"))
    files = plain_landing.files(objects, "stocks")
    expected_rows = [
        row | {"object_key": file.key}
        for file in files
        for row in plain_landing.loaded_rows(file)
    ]
    assert_same_rows(
        warehouse.table(landing.LOADED_ROWS).read().drop("batch_id", "run_date"),
        expected_rows,
    )


def test_bars_are_upserted_and_invalid_rows_quarantined_exactly_once(
    spark, run_with_a_stop, warehouse, odd_dir
):
    run_with_a_stop(marts.upsert_bars, "fetched_bars", marts.CURRENT_BARS)
    assert_matches_sql(
        warehouse.table(marts.CURRENT_BARS).read(), odd_dir, "stream_upsert_bars"
    )
    quarantined_df = warehouse.table(marts.QUARANTINED_BARS).read().drop("batch_id")
    assert_same_rows(
        quarantined_df, filter_invalid_rows(read_table(spark, odd_dir, "fetched_bars"))
    )


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (marts.keep_summary, LIVE_SUMMARY, "stream_mart_summary"),
        (marts.keep_performance, LIVE_PERFORMANCE, "stream_mart_performance"),
        (alerts.monitor_quality, alerts.HOURLY_QUALITY, "stream_quality_monitor"),
    ],
)
def test_live_tables_recover_after_restart(
    run_with_a_stop, warehouse, odd_dir, job, table, name
):
    run_with_a_stop(job, "fetched_bars", table)
    assert_matches_sql(warehouse.table(table).read(), odd_dir, name)


def test_revision_alerts_recover_after_restart(run_with_a_stop, warehouse, odd_dir):
    run_with_a_stop(alerts.watch_revisions, "fetched_bars", alerts.CLOSE_REVISIONS)
    assert_matches_sql(
        warehouse.table(alerts.CLOSE_REVISIONS).read().filter("alert"),
        odd_dir,
        "stream_revision_alerts",
    )


def test_breakout_ranges_do_not_change_after_initialisation(
    spark, run_with_a_stop, warehouse, odd_dir
):
    raw_df = read_table(spark, odd_dir, "raw_prices")
    alerts.initialise_year_ranges(warehouse, raw_df)
    alerts.initialise_year_ranges(warehouse, raw_df.filter("symbol = 'ACE'"))
    run_with_a_stop(alerts.watch_breakouts, "fetched_bars", alerts.BREAKOUT_ALERTS)
    assert_matches_sql(
        warehouse.table(alerts.BREAKOUT_ALERTS).read(),
        odd_dir,
        "stream_breakout_alerts",
    )


def test_replaying_fully_committed_batch_is_idempotent(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    def process_each_batch_twice(warehouse, name, stream_df, process_batch):
        return for_each_batch(
            warehouse,
            name,
            stream_df,
            lambda batch_df, batch_id: [
                process_batch(batch_df, batch_id) for _ in range(2)
            ],
        )

    monkeypatch.setattr(alerts, "for_each_batch", process_each_batch_twice)
    feed_dir = write_tables(
        tmp_path / "feed", {"fetched_bars": read_rows(odd_dir, "fetched_bars")}
    )
    process_available_batches(
        alerts.monitor_quality(
            warehouse, read_feed(spark, feed_dir, "fetched_bars", files_per_batch=1)
        )
    )
    assert_matches_sql(
        warehouse.table(alerts.HOURLY_QUALITY).read(), odd_dir, "stream_quality_monitor"
    )


def test_replay_delivers_all_rows_in_multiple_batches(spark, warehouse, odd_dir):
    batch_sizes = []
    stream_df = replay_table(spark, odd_dir, "fetched_bars")
    process_available_batches(
        for_each_batch(
            warehouse,
            "sizes",
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert len(batch_sizes) == 3 and all(batch_sizes)
    assert sum(batch_sizes) == len(read_rows(odd_dir, "fetched_bars"))


def test_appends_limit_folders_and_versions_and_stay_idempotent_after_restart(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "MAX_FOLDERS", 3)
    monkeypatch.setattr(feed, "KEPT_VERSIONS", 2)
    rows = read_rows(odd_dir, "fetched_bars")[:60]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for part in range(20):
        write_rows(feed_dir / f"{part}.parquet", "fetched_bars", rows[part::20])

    def log_records(target_warehouse) -> None:
        def append_batch(batch_df, batch_id: int) -> None:
            feed.append_idempotently(
                target_warehouse.table(alerts.CHECKED_RECORDS), batch_df, batch_id
            )

        process_available_batches(
            for_each_batch(
                target_warehouse,
                "log",
                read_feed(spark, str(feed_dir), "fetched_bars", files_per_batch=1),
                append_batch,
            )
        )

    with pytest.raises(StreamingQueryException, match="stopped"):
        log_records(
            inject_commit_failures(
                warehouse, alerts.CHECKED_RECORDS.name, OSError("stopped"), commits=(5,)
            )
        )
    log_records(warehouse)

    log_table = warehouse.table(alerts.CHECKED_RECORDS)
    assert sorted(row.record_id for row in log_table.read().collect()) == [
        row["record_id"] for row in rows
    ]
    assert [
        len(folders) <= 3 for folders in log_table.folders_by_partition().values()
    ] == [True]
    # The failed run's last versions and writes remain until the retention job removes them.
    assert len(list(Path(log_table.location).parent.glob("contents/*/*.json"))) <= 6
    assert len(log_table.superseded()) <= 9
