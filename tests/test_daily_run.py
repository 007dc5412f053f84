"""Tests for the daily pipeline from API responses to marts, including recovery from interruptions and failures."""

import json
from datetime import date
from itertools import chain
from pathlib import Path

import pytest
from barhouse.landing.ingest import INGEST_REPORT, QUARANTINED_RESPONSES, ingest
from barhouse.landing.load import LOAD_REJECTS, RAW_PRICES, load_landed_run
from barhouse.landing.zone import LandingZone
from barhouse.models.build import MODEL_TEST_REPORT
from barhouse.models.performance import MART_PERFORMANCE
from barhouse.models.summary import MART_SUMMARY
from barhouse.plans import queries
from barhouse.plans.daily import (
    CHECK_REPORTS,
    RUN_REPORTS,
    RunStopped,
    run_daily,
    build_run_report,
)
from barhouse.plans.journal import STAGES, Journal
from barhouse.plans.recovery import backfill, run_restart_drill
from barhouse.sources.tables import read_table, collect_run_dates
from barhouse.storage.warehouse import Warehouse
from tests.support import plain_landing
from tests.support.frames import (
    BASE_TIMESTAMP,
    assert_same_rows,
    run_crosscheck_sql,
    collect_dicts,
    inject_commit_failures,
    create_table_df,
    read_rows,
    list_stored_files,
    write_tables,
)
from tests.support.odd_market import RUN_DATES, entry, response

BAD_PRICES, EARLIER, NO_BARS, LATEST = RUN_DATES
TABLES = (
    QUARANTINED_RESPONSES,
    INGEST_REPORT,
    LOAD_REJECTS,
    RAW_PRICES,
    CHECK_REPORTS,
    MART_SUMMARY,
    MART_PERFORMANCE,
    MODEL_TEST_REPORT,
    RUN_REPORTS,
)


@pytest.fixture(scope="module")
def responses(spark, odd_dir):
    return read_table(spark, odd_dir, "api_responses")


@pytest.fixture(scope="module")
def undisturbed(spark, responses, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    run_daily(warehouse, responses)
    return warehouse


def snapshot_tables(warehouse: Warehouse) -> dict:
    rows_by_table = {
        spec.name: collect_dicts(
            warehouse.table(spec).read().drop("loaded_at", "object_key")
        )
        for spec in TABLES
    }
    rows_by_table |= {
        subdir: list(chain.from_iterable(read_landed_json(warehouse, subdir).values()))
        for subdir in ("stocks", "combined")
    }
    return {name: sorted(rows, key=repr) for name, rows in rows_by_table.items()}


def read_landed_json(warehouse: Warehouse, subdir: str) -> dict[str, list[dict]]:
    landing_dir = Path(LandingZone(warehouse).location)
    return {
        str(file.relative_to(landing_dir)): json.loads(file.read_text())
        for file in landing_dir.glob(f"raw/{subdir}/**/*.json")
    }


def expected_run_output(data_dir: str, run_date: date, work_dir: Path) -> dict:
    """Compute the expected output of a run using DuckDB and plain Python."""
    bars = [
        bar
        for bar in run_crosscheck_sql(
            data_dir, "landing", "ingest_responses"
        ).to_pylist()
        if bar["run_date"] == run_date
    ]
    columns = ("symbol", "date_text", *plain_landing.COLUMNS[2:])
    records = [
        {
            field: str(bar[column])
            for field, column in zip(plain_landing.FIELDS, columns, strict=True)
        }
        for bar in bars
    ]
    raw_rows = [
        row | {"loaded_at": BASE_TIMESTAMP}
        for row in plain_landing.loaded_rows(
            plain_landing.LandedFile("", run_date, records)
        )
    ]
    raw_dir = write_tables(work_dir / str(run_date), {"raw_prices": raw_rows})
    checks = run_crosscheck_sql(raw_dir, "quality", "quality_gate").to_pylist()
    return {
        "bars": bars,
        "raw": raw_rows,
        "failed": sorted(check["check_id"] for check in checks if not check["passed"]),
        "loaded": run_crosscheck_sql(raw_dir, "quality", "run_summary").to_pylist(),
        "summary": run_crosscheck_sql(raw_dir, "models", "mart_summary").to_pylist(),
        "performance": {
            row["symbol"]: row
            for row in run_crosscheck_sql(
                raw_dir, "models", "mart_performance"
            ).to_pylist()
        },
    }


def test_run_report_matches_reference_for_latest_responses(spark, data_dir, tmp_path):
    run_date = max(row["run_date"] for row in read_rows(data_dir, "api_responses"))
    reference = expected_run_output(data_dir, run_date, tmp_path)
    sorted_summary = sorted(
        reference["summary"], key=lambda row: (row["price_date"], row["moving_avg_30d"])
    )
    latest_avg_by_symbol = {
        row["symbol"]: row["moving_avg_30d"] for row in sorted_summary
    }
    expected = []
    for load_stats in reference["loaded"]:
        symbol = load_stats["symbol"].strip(" ").upper()
        performance_row = reference["performance"].get(symbol, {})
        expected.append(
            {name: load_stats[name] for name in ("symbol", "days_loaded", "max_close")}
            | {
                name: performance_row.get(name)
                for name in ("total_trading_days", "avg_close_price", "win_rate_pct")
            }
            | {"run_date": run_date, "last_avg_30d": latest_avg_by_symbol.get(symbol)}
        )
    assert expected and not reference["failed"]
    assert_same_rows(queries.daily_run(spark, data_dir), expected)


def test_backfill_retains_last_valid_marts_when_checks_fail(
    warehouse, responses, odd_dir, tmp_path
):
    response_rows = read_rows(odd_dir, "api_responses")
    mart_stats = (None, None, None)
    expected = []
    for run_date in RUN_DATES:
        reference = expected_run_output(odd_dir, run_date, tmp_path)
        mart_stats = (
            mart_stats
            if reference["failed"]
            else (run_date, len(reference["summary"]), len(reference["performance"]))
        )
        requested_symbols = {
            row["symbol"] for row in response_rows if row["run_date"] == run_date
        }
        counts = (
            len(requested_symbols),
            len({bar["symbol"] for bar in reference["bars"]}),
            len(reference["bars"]),
            len(reference["raw"]),
        )
        expected.append(
            (
                run_date,
                *counts,
                ",".join(map(str, reference["failed"])),
                not reference["failed"],
                *mart_stats,
            )
        )

    report = backfill(warehouse, responses).collect()
    assert report == expected
    assert [(row.failed_checks, row.marts_run_date) for row in report] == [
        ("3,8", None),
        ("", EARLIER),
        ("6", EARLIER),
        ("", LATEST),
    ]
    assert warehouse.table(CHECK_REPORTS).read().count() == 8 * len(RUN_DATES)
    assert collect_run_dates(LandingZone(warehouse).records()) == [
        BAD_PRICES,
        EARLIER,
        LATEST,
    ]


def test_restart_drill_resumes_at_load_stage(spark, odd_dir, tmp_path):
    reference = expected_run_output(odd_dir, LATEST, tmp_path)
    assert queries.daily_run_restart(spark, odd_dir).collect() == [
        (1, "ingest", "done", 1, len(reference["bars"])),
        (2, "load", "done", 2, len(reference["raw"])),
        (3, "validate", "done", 2, 0),
        (4, "models", "done", 2, len(reference["summary"])),
        (5, "tests", "done", 2, 0),
        (6, "summary", "done", 2, len(reference["loaded"])),
    ]


def test_blocked_run_skips_models_and_has_empty_report(warehouse, responses):
    stages = run_restart_drill(
        warehouse, responses.filter(responses.run_date == BAD_PRICES)
    ).collect()
    assert [stage[2:] for stage in stages[2:]] == [
        ("blocked", 2, 2),
        *[("skipped", None, None)] * 3,
    ]
    assert not warehouse.table(MART_SUMMARY).exists()
    assert build_run_report(warehouse, Journal(warehouse, BAD_PRICES)).isEmpty()


def test_run_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, warehouse, responses, undisturbed
):
    newer_responses_df = create_table_df(
        spark, "api_responses", [response(9999, "ACE", "{}", date(2025, 6, 10))]
    )
    input_df = responses
    for spec in (
        INGEST_REPORT,
        RAW_PRICES,
        CHECK_REPORTS,
        MART_SUMMARY,
        MODEL_TEST_REPORT,
        RUN_REPORTS,
    ):
        with pytest.raises(RunStopped):
            run_daily(
                inject_commit_failures(warehouse, spec.name, RunStopped()), input_df
            )
        assert not warehouse.table(spec).exists()
        input_df = responses.unionByName(newer_responses_df)

    journal = run_daily(warehouse, input_df)
    assert journal.run_date == LATEST
    assert [journal.last_start(stage) for stage in STAGES] == [2, 3, 4, 5, 6, 7]
    assert snapshot_tables(warehouse) == snapshot_tables(undisturbed)


def test_restart_after_completion_is_noop_and_rerun_is_idempotent(
    undisturbed, responses
):
    files_before = list_stored_files(undisturbed)
    tables_before = snapshot_tables(undisturbed)
    assert run_daily(undisturbed, responses).published
    assert list_stored_files(undisturbed) == files_before

    assert run_daily(undisturbed, responses, rerun=True).last_start("ingest") == 2
    assert snapshot_tables(undisturbed) == tables_before


def test_failed_stage_is_retried_once(warehouse, responses):
    with pytest.raises(OSError, match="twice"):
        run_daily(
            inject_commit_failures(
                warehouse, CHECK_REPORTS.name, OSError("twice"), commits=(1, 2)
            ),
            responses,
        )
    assert Journal(warehouse, LATEST).pending[0] == "validate"
    assert run_daily(
        inject_commit_failures(warehouse, CHECK_REPORTS.name, OSError("once")),
        responses,
    ).published


def test_resumed_run_reloads_raw_table_overwritten_by_another_run(
    warehouse, responses, undisturbed
):
    with pytest.raises(RunStopped):
        run_daily(
            inject_commit_failures(warehouse, MART_SUMMARY.name, RunStopped()),
            responses,
            LATEST,
        )
    run_daily(warehouse, responses, BAD_PRICES)

    assert run_daily(warehouse, responses, LATEST).last_start("load") == 2
    assert_same_rows(
        warehouse.table(MART_SUMMARY).read(), undisturbed.table(MART_SUMMARY).read()
    )


def test_run_quarantines_invalid_responses_and_records(undisturbed):
    assert [
        row.outcome for row in undisturbed.table(QUARANTINED_RESPONSES).read().collect()
    ] == ["not_object"]
    rejects = undisturbed.table(LOAD_REJECTS).read().collect()
    assert sorted(row.bad_field for row in rejects) == ["date"] + ["symbol"] * 4
    assert {json.loads(row.detail)[row.bad_field] for row in rejects} == {
        "soon",
        "MUCH.TOO.LONG",
    }
