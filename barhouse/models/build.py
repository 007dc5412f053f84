"""Build the warehouse models and run data tests on the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barhouse.models.declared import (
    KEY_TESTS,
    ModelTestDeclaration,
    evaluate_tests,
    read_declarations,
)
from barhouse.models.performance import MART_PERFORMANCE, symbol_performance
from barhouse.models.staging import STAGING_MODEL, create_staging_view
from barhouse.models.summary import MART_SUMMARY, daily_summary
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

MODEL_TEST_REPORT = TableSpec(
    "reports/model_tests",
    "model STRING, column_name STRING, test STRING, rows_tested BIGINT, failures BIGINT, passed BOOLEAN",
)


class ModelTestsFailed(Exception):
    """Raised when a model fails a data test or has not been built."""


def register_staging_view(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Register the warehouse's staging view over the table or view named `raw_table`."""
    return create_staging_view(
        warehouse.spark, raw_table, warehouse.view_prefix + STAGING_MODEL
    )


def build_models(warehouse: Warehouse, raw_table: str, **notes) -> None:
    """Build the staging view and both marts, committing with `notes` as metadata only after both writes succeed."""
    staged_df = register_staging_view(warehouse, raw_table)
    pending_commits = warehouse.together(
        lambda: warehouse.table(MART_SUMMARY).prepare(
            daily_summary(staged_df), **notes
        ),
        lambda: warehouse.table(MART_PERFORMANCE).prepare(
            symbol_performance(staged_df), **notes
        ),
    )
    for commit in pending_commits:
        commit()


def report_model_tests(
    warehouse: Warehouse,
    raw_table: str,
    tests: Sequence[ModelTestDeclaration],
    **related: DataFrame,
) -> DataFrame:
    """Run `tests` on the stored models, then write and return the report. Tests may reference `related` tables."""
    models = {STAGING_MODEL: register_staging_view(warehouse, raw_table)}
    for mart in (MART_SUMMARY, MART_PERFORMANCE):
        if not warehouse.holds(mart):
            raise ModelTestsFailed(f"{mart.name} has not been built.")
        models[mart.name] = warehouse.table(mart).read()
    return warehouse.store(MODEL_TEST_REPORT, evaluate_tests(tests, models, related))


def run_model_tests(
    warehouse: Warehouse,
    raw_table: str,
    tests: Sequence[ModelTestDeclaration] | None = None,
    **related: DataFrame,
) -> DataFrame:
    """Run `tests` (the key tests by default) and return the report. Raise on failure, without rolling back."""
    tests = read_declarations(KEY_TESTS) if tests is None else tests
    report_df = report_model_tests(warehouse, raw_table, tests, **related)
    failed_tests = [
        str(ModelTestDeclaration(*row[:3]))
        for row in report_df.filter("NOT passed").collect()
    ]
    if failed_tests:
        raise ModelTestsFailed(f"Model tests failed: {', '.join(sorted(failed_tests))}")
    return report_df
