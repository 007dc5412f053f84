"""Tests for the CLI commands and the exit codes that schedulers rely on."""

import os
from datetime import UTC
from importlib import import_module
from pkgutil import walk_packages

import pytest

import barhouse
from barhouse.catalog import TABLES
from barhouse.cli import main
from barhouse.history.incremental import LIVE_PERFORMANCE
from barhouse.landing.ingest import read_landed_bars
from barhouse.models.performance import MART_PERFORMANCE
from barhouse.sources.tables import read_table, table_path
from barhouse.storage.table import TableSpec
from barhouse.streaming.alerts import BREAKOUT_ALERTS
from tests.support.frames import (
    BASE_TIMESTAMP,
    assert_same_rows,
    run_crosscheck_sql,
    read_rows,
    write_tables,
)
from tests.support.odd_market import RUN_DATES, entry, make_response_body


@pytest.fixture
def run(warehouse, odd_dir):
    tables = {
        "raw": "raw_prices",
        "responses": "api_responses",
        "fetched": "fetched_bars",
        "watchlist": "watchlist",
    }

    def run_command(*args: str, inputs: tuple[str, ...] = ()) -> int:
        input_args = [
            f"--{option}={table_path(odd_dir, tables[option])}" for option in inputs
        ]
        return main([*args, f"--warehouse={warehouse.root}", *input_args])

    return run_command


def test_pipeline_steps_run_individually(run, warehouse):
    assert run("load") == 1
    assert run("build") == 1
    assert run("ingest", inputs=("responses",)) == 0
    assert [run("load", f"--run-date={RUN_DATES[0]}"), run("gate")] == [0, 1]
    assert [run("load"), run("gate"), run("test"), run("build"), run("test")] == [
        0,
        0,
        1,
        0,
        0,
    ]
    assert warehouse.table(MART_PERFORMANCE).read().count() == 6


def test_ingests_responses_from_json_files(run, warehouse, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    run_dir = tmp_path / "replies" / str(RUN_DATES[0])
    run_dir.mkdir(parents=True)
    valid_body = make_response_body({"2025-05-30": entry()})
    for name, body in {
        "ACE.QX.json": valid_body,
        "BOLT.json": "{}",
        "CORE.json.part": valid_body,
    }.items():
        (run_dir / name).write_text(body)
        os.utime(run_dir / name, (0, BASE_TIMESTAMP.replace(tzinfo=UTC).timestamp()))

    assert run("ingest", f"--responses={run_dir.parent}/", "--json") == 0
    assert read_landed_bars(warehouse).collect() == [
        (RUN_DATES[0], "ACE.QX", "2025-05-30", 10, 11, 9, 10.5, 500, BASE_TIMESTAMP)
    ]


def test_failed_checks_are_logged_and_exit_nonzero(run, caplog):
    assert run("validate", inputs=("raw", "watchlist")) == 1
    assert "14 checks, 0 passed, 14 failed" in caplog.text
    assert run("daily-run", f"--run-date={RUN_DATES[0]}", inputs=("responses",)) == 1
    assert "Blocked by checks: 3 (Closes are positive); 8" in caplog.text


def test_refresh_updates_live_marts(run, warehouse, odd_dir):
    assert run("refresh", inputs=("raw", "fetched")) == 0
    expected = run_crosscheck_sql(odd_dir, "history", "mart_performance_incremental")
    assert_same_rows(warehouse.table(LIVE_PERFORMANCE).read(), expected)


def test_stream_processes_all_available_input(run, warehouse, odd_dir, tmp_path):
    feed_dir = write_tables(
        tmp_path / "feed", {"fetched_bars": read_rows(odd_dir, "fetched_bars")}
    )
    assert run("stream", "breakouts", f"--feed={feed_dir}", inputs=("raw",)) == 0
    alerts_df = warehouse.table(BREAKOUT_ALERTS).read().drop("bar_month")
    assert_same_rows(
        alerts_df, run_crosscheck_sql(odd_dir, "streaming", "stream_breakout_alerts")
    )


def test_query_writes_full_result(spark, odd_dir, tmp_path):
    assert (
        main(["query", "max_drawdown", f"--data={odd_dir}", f"--output={tmp_path}/out"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_crosscheck_sql(odd_dir, "analytics", "max_drawdown"),
    )


def test_daily_run_tables_can_be_listed_and_queried(
    spark, run, warehouse, tmp_path, capsys
):
    assert run("daily-run", inputs=("responses",)) == 0
    assert run("tables") == 0
    listing = capsys.readouterr().out
    assert (
        warehouse.table(MART_PERFORMANCE).location in listing
        and "win_rate_pct decimal(5,2)" in listing
    )
    assert LIVE_PERFORMANCE.name not in listing

    statement = "SELECT count(*), total_trading_days FROM stg_prices JOIN mart_performance USING (symbol)"
    assert (
        run(
            "sql",
            f"{statement} WHERE symbol = 'ACE' GROUP BY ALL",
            f"--output={tmp_path}/out",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(9, 9)]

    assert run("query", "run_summary", f"--output={tmp_path}/summary") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/summary")
        .filter("symbol = 'ACE'")
        .first()
        .days_loaded
        == 5
    )


def test_catalog_registers_every_table_exactly_once():
    modules = [
        import_module(module.name)
        for module in walk_packages(barhouse.__path__, "barhouse.")
    ]
    declared_specs = {
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, TableSpec)
    }
    assert declared_specs == set(TABLES)
    assert len({spec.name for spec in TABLES}) == len(TABLES)
