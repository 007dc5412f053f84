"""Tests that declared model tests aggregate high-cardinality columns in tasks of bounded size."""

from barhouse.models.declared import ModelTestDeclaration, evaluate_tests
from barhouse.operators import tasks
from tests.support.stages import find_upstream_shuffles_or_scans, get_query_plan


def test_high_cardinality_columns_are_repartitioned_before_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(
        tasks, "ROWS_PER_TASK", 700 // (tasks.get_parallelism(spark) + 3)
    )
    # Values below 100 appear twice, in different partitions, and the last 100 rows are null.
    model_df = spark.range(0, 1100, 1, 4).selectExpr(
        "IF(id < 1000, id % 900, NULL) AS value", "id % 2 AS parity"
    )
    tests = [
        ModelTestDeclaration("model", "value,parity", "unique"),
        ModelTestDeclaration("model", "value", "relationships", "known.id"),
    ]
    report_df = evaluate_tests(
        tests, {"model": model_df}, {"known": spark.range(50, 1000)}
    )

    upstream_nodes = find_upstream_shuffles_or_scans(
        get_query_plan(report_df), r"HashAggregate\(keys=\[(known_)?value#"
    )
    assert upstream_nodes and all(
        "REPARTITION_BY_NUM" in node for node in upstream_nodes
    )
    results = {row.test: (row.rows_tested, row.failures) for row in report_df.collect()}
    assert results == {"unique": (1100, 100), "relationships": (1100, 100)}


def test_low_cardinality_columns_are_aggregated_without_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    model_df = spark.range(1100).selectExpr("id % 2 AS parity")
    report_df = evaluate_tests(
        [ModelTestDeclaration("model", "parity", "accepted_values", [0])],
        {"model": model_df},
        {},
    )

    assert "REPARTITION_BY_NUM" not in get_query_plan(report_df)
    assert report_df.select("rows_tested", "failures").collect() == [(1100, 1)]
