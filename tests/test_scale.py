"""Test that splitting skewed groups preserves results and that query plans scale to large tables."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barhouse.analytics import queries as analytics
from barhouse.functions.windows import unbounded_frame
from barhouse.history.versions import bar_versions
from barhouse.landing import queries as landing
from barhouse.landing.ingest import response_outcomes, preview_responses
from barhouse.models.performance import symbol_performance
from barhouse.models.staging import stage
from barhouse.models.summary import daily_summary
from barhouse.operators import joins
from barhouse.operators.large_groups import run_skew_aware_windows, with_row_numbers
from barhouse.quality.suites import build_gate_report
from barhouse.sources.tables import read_table
from tests.support.frames import (
    BASE_DATE,
    BASE_TIMESTAMP,
    assert_same_rows,
    bar,
    run_crosscheck_sql,
    create_table_df,
    read_rows,
    write_tables,
)
from tests.support.odd_market import RUN_DATES, entry, make_response_body, response


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def operators(plan_text: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_group_rows", [100, 400])
def test_summary_handles_skewed_symbol_with_duplicates(
    spark, odd_dir, tmp_path, max_group_rows
):
    rng = random.Random(1)
    conflicts = [
        bar("ACE", 100, rng.randrange(1, 40), low_price=rng.choice([None, 1]))
        for _ in range(700)
    ]
    rows = read_rows(odd_dir, "raw_prices") + [bar("ACE", 200, 17)] * 1500 + conflicts
    data_dir = write_tables(tmp_path, {"raw_prices": rows})

    summary = daily_summary(
        stage(read_table(spark, data_dir, "raw_prices")), max_group_rows
    )
    assert_same_rows(summary, run_crosscheck_sql(data_dir, "models", "mart_summary"))


@pytest.mark.usefixtures("many_partitions")
def test_version_history_handles_frequently_polled_bar(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    closes = [10] * 200 + random.Random(2).choices([10, 11], k=300) + [12] * 90
    polls = [
        bar(
            "IDXALL",
            0,
            close,
            fetched_at=BASE_TIMESTAMP + timedelta(seconds=n),
            record_id=-n - 1,
            run_date=RUN_DATES[0],
        )
        for n, close in enumerate(closes)
    ]
    data_dir = write_tables(
        tmp_path,
        {"fetched_bars": read_rows(odd_dir, "fetched_bars") + polls + polls[:50]},
    )

    versions = bar_versions(
        read_table(spark, data_dir, "fetched_bars"), max_group_rows=16
    )
    assert_same_rows(
        versions, run_crosscheck_sql(data_dir, "history", "bar_version_history")
    )


def test_window_partitions_are_bounded_by_block_size_plus_overlap(spark):
    def with_partition_size(df, window, _keys):
        return df.withColumn("seen", F.count("*").over(unbounded_frame(window)))

    df = spark.range(30_000).selectExpr("IF(id < 10000, 0, id) AS key", "1 AS value")
    result = run_skew_aware_windows(
        df,
        ["key"],
        lambda subset, groups: groups.window(
            subset, ["value"], with_partition_size, 20, 5
        ),
        500,
    )
    assert result.selectExpr("count(*)", "max(seen)", "max(position)").first() == (
        30_000,
        525,
        10_000,
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_group_aggregates_match_standard_window(spark):
    df = spark.range(5000).selectExpr(
        "id", "nullif(greatest(id % 9, 5), 8) AS key", "hash(id) % 7 AS value"
    )
    actual = with_row_numbers(df, ["key"], [F.desc("value"), "id"])
    actual = joins.with_group_aggregates(actual, ["key"], "id", total=(F.sum, "value"))

    window = Window.partitionBy("key").orderBy(F.desc("value"), "id")
    expected = df.select(
        "*",
        F.row_number().over(window).alias("position"),
        F.count("*").over(unbounded_frame(window)).alias("group_rows"),
        F.sum("value").over(unbounded_frame(window)).alias("total"),
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_each_mart_uses_one_scan_and_one_shuffle(spark, sample_dir, plan):
    staged = stage(read_table(spark, sample_dir, "raw_prices"))
    for build_mart in (daily_summary, symbol_performance):
        plan_text = plan(build_mart(staged))
        assert (
            operators(plan_text, "Scan parquet"),
            operators(plan_text, "Exchange"),
        ) == (1, 1)
        assert (
            "GreaterThan(close_price,0.0000)" in plan_text
            and "GreaterThan(volume,0)" in plan_text
        )


def test_quality_gate_checks_share_one_scan(spark, sample_dir, plan):
    assert (
        operators(
            plan(build_gate_report(read_table(spark, sample_dir, "raw_prices"))),
            "Scan parquet",
        )
        == 1
    )


def test_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir, plan
):
    plan_text = plan(analytics.max_drawdown(spark, sample_dir))
    assert "partial_max(struct(fetched_at" in plan_text
    assert "open_price" not in plan_text
    assert operators(plan_text, "Exchange") == 2


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 10, Partial" in plan(analytics.top_movers(spark, sample_dir))


@pytest.mark.parametrize("query", [landing.ingest_report, landing.response_preview])
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, plan, query):
    plan_text = plan(query(spark, sample_dir))
    assert plan_text.count("parseJson") == 1
    assert "EvalPython" not in plan_text


@pytest.mark.parametrize("batch_rows", [1, 37])
@pytest.mark.parametrize(
    "query",
    [analytics.exponential_indicators, analytics.value_at_risk, analytics.rolling_beta],
)
def test_results_are_independent_of_arrow_batch_size(
    spark, odd_dir, configure, query, batch_rows
):
    expected = query(spark, odd_dir).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query", [analytics.exponential_indicators, analytics.value_at_risk]
)
def test_streaming_bars_through_numpy_adds_no_shuffle(spark, sample_dir, plan, query):
    assert operators(plan(query(spark, sample_dir)), "Exchange") == 2


def test_large_response_is_parsed_without_truncation(spark):
    days = [str(BASE_DATE - timedelta(days_ago)) for days_ago in range(30_000)]
    responses = create_table_df(
        spark,
        "api_responses",
        [response(1, "OLD", make_response_body(dict.fromkeys(days, entry())))],
    )
    assert response_outcomes(responses).select("outcome", "entries").collect() == [
        ("ok", len(days))
    ]
    assert {row.date_text for row in preview_responses(responses).collect()} == set(
        days[:3]
    )
