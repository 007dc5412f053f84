"""Tests that every query with a DuckDB cross-check returns the same rows as its reference SQL."""

from importlib import import_module
from importlib.resources import files

import pytest

from tests.support.frames import assert_same_rows, run_crosscheck_sql

FREE_TEXT_COLUMNS = ("description", "failed_descriptions")

QUERIES = [
    pytest.param(package, query, id=query.__name__)
    for package in ("landing", "models", "quality", "history", "analytics", "streaming")
    for name, query in vars(import_module(f"barhouse.{package}.queries")).items()
    if (files("barhouse") / package / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize(("package", "query"), QUERIES)
def test_query_matches_reference_sql(spark, data_dir, package, query):
    expected = run_crosscheck_sql(data_dir, package, query.__name__)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir).drop(*FREE_TEXT_COLUMNS), expected)


@pytest.mark.parametrize(("package", "query"), QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, package, query):
    assert_same_rows(
        query(spark, empty_dir).drop(*FREE_TEXT_COLUMNS),
        run_crosscheck_sql(empty_dir, package, query.__name__),
    )
