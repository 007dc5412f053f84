"""Test published tables and views, and user-declared model tests."""

import pytest

from barhouse.cli import main
from barhouse.landing.load import RAW_PRICES
from barhouse.models.build import MODEL_TEST_REPORT, build_models
from barhouse.models.declared import (
    BadDeclaration,
    ModelTestDeclaration,
    evaluate_tests,
    read_declarations,
)
from barhouse.models.publish import open_warehouse, publish
from barhouse.models.queries import publish_warehouse
from barhouse.sources.tables import create_small_dataframe, table_path
from tests.support.frames import (
    bar,
    run_crosscheck_sql,
    inject_commit_failures,
    create_table_df,
    read_rows,
)


def test_catalog_listing_matches_data_visible_to_new_session(spark, odd_dir):
    tables = {
        name: run_crosscheck_sql(odd_dir, "models", name).to_pylist()
        for name in ("stg_prices", "mart_summary")
    }
    tables["mart_performance"] = run_crosscheck_sql(
        odd_dir, "models", "mart_performance"
    ).to_pylist()
    tables["raw_prices"] = read_rows(odd_dir, "raw_prices")
    expected = [
        (
            name,
            column,
            "view" if name == "stg_prices" else "table",
            n,
            len(rows),
            [r[column] for r in rows].count(None),
        )
        for name, rows in tables.items()
        for n, column in enumerate(rows[0], 1)
    ]
    assert sorted(
        publish_warehouse(spark, odd_dir).drop("data_type", "location").collect()
    ) == sorted(expected)


def test_empty_tables_are_listed_with_all_their_columns(spark, empty_dir):
    listing = publish_warehouse(spark, empty_dir).collect()
    assert len(listing) == 51 and {row.row_count for row in listing} == {0}
    assert {row.data_type for row in listing if row.column_name == "close_price"} == {
        "decimal(10,4)"
    }


def test_published_tables_reflect_loads_and_builds_from_another_session(
    spark, warehouse
):
    publish(warehouse, create_table_df(spark, "raw_prices", [bar("old", 0)]))
    reader_session = spark.newSession()
    open_warehouse(reader_session, warehouse.root)

    def get_visible_symbols() -> list[str]:
        names = ("raw_prices", "stg_prices", "mart_summary", "mart_performance")
        return [
            row.symbol
            for name in names
            for row in reader_session.sql(f"SELECT symbol FROM {name}").collect()
        ]

    failing_warehouse = inject_commit_failures(
        warehouse, RAW_PRICES.name, OSError("stopped")
    )
    with pytest.raises(OSError, match="stopped"):
        publish(failing_warehouse, create_table_df(spark, "raw_prices", [bar("x", 0)]))
    warehouse.store(RAW_PRICES, create_table_df(spark, "raw_prices", [bar("new", 0)]))
    assert get_visible_symbols() == ["new", "NEW", "OLD", "OLD"]
    build_models(warehouse, RAW_PRICES.name)
    assert get_visible_symbols() == ["new", "NEW", "NEW", "NEW"]


def test_each_test_type_reports_expected_failure_count(spark):
    pairs = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("A", 7),
        ("a ", 7),
        (None, 9),
        (None, 9),
        ("b", None),
        ("b", None),
    ]
    model = create_small_dataframe(
        spark,
        [{"name": name, "day": day} for name, day in pairs],
        "name STRING, day INT",
    )
    reference = create_small_dataframe(
        spark, [{"name": name} for name in ("a", "a", None)], "name STRING"
    )
    failure_counts = {
        ("name", "not_null", None): 2,
        ("name", "unique", None): 2,
        ("name,day", "unique", None): 1,
        ("day", "accepted_values", (1, 2)): 2,
        ("name", "relationships", "known.name"): 4,
    }
    tests = [
        ModelTestDeclaration(
            "model", *key[:2], list(key[2]) if type(key[2]) is tuple else key[2]
        )
        for key in failure_counts
    ]
    results = evaluate_tests(tests, {"model": model}, {"known": reference}).collect()
    assert sorted(results) == sorted(
        ("model", *key[:2], 9, count, False) for key, count in failure_counts.items()
    )


@pytest.mark.parametrize(
    "text",
    [
        '[other]\nid = ["unique"]',
        '[model]\nother = ["unique"]',
        '[model]\nid = ["positive"]',
        '[model]\nid = ["accepted_values"]',
        '[model]\n"id,id" = ["not_null"]',
        '[model]\nid = [{ relationships = "model.other" }]',
        '[model]\nid = ["unique", "unique"]',
        "model = 3",
        "[model",
        "",
    ],
)
def test_invalid_declaration_is_rejected(spark, tmp_path, text):
    (tmp_path / "tests.toml").write_text(text)
    with pytest.raises(BadDeclaration):
        evaluate_tests(
            read_declarations(tmp_path / "tests.toml"), {"model": spark.range(1)}, {}
        )


def test_cli_runs_all_declared_tests_and_logs_failures(
    warehouse, odd_dir, tmp_path, caplog
):
    tests_path = tmp_path / "own.toml"
    tests_path.write_text(
        '[stg_prices]\nsymbol = ["unique", "not_null", { relationships = "listed.symbol" }]'
    )
    assert (
        main(
            [
                "publish",
                f"--warehouse={warehouse.root}",
                f"--raw={table_path(odd_dir, 'raw_prices')}",
            ]
        )
        == 0
    )
    related_arg = f"--related=listed={table_path(odd_dir, 'watchlist')}"
    assert (
        main(
            [
                "test",
                f"--warehouse={warehouse.root}",
                f"--tests={tests_path}",
                related_arg,
            ]
        )
        == 1
    )
    assert "relationships(stg_prices.symbol), unique(stg_prices.symbol)" in caplog.text
    assert warehouse.table(MODEL_TEST_REPORT).read().count() == 3
