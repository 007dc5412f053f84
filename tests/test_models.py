"""Test the staging view, marts and model tests against hand-calculated values."""

from decimal import Decimal

import pytest

from barhouse.landing.load import RAW_PRICES
from barhouse.models import build
from barhouse.models.build import (
    MODEL_TEST_REPORT,
    ModelTestsFailed,
    build_models,
    run_model_tests,
    register_staging_view,
)
from barhouse.models.performance import MART_PERFORMANCE, symbol_performance
from barhouse.models.queries import mart_performance
from barhouse.models.staging import stage
from barhouse.models.summary import MART_SUMMARY, daily_summary
from tests.support.frames import bar, create_table_df


def stage_raw_prices(spark, *rows):
    return stage(create_table_df(spark, "raw_prices", list(rows)))


@pytest.mark.parametrize(
    ("opening", "close", "pct_change", "direction"),
    [
        (8, 8.0004, "0.01", "UP"),
        (8, 7.9996, "-0.01", "DOWN"),
        (8, 8.0003, "0.00", "UP"),
        (0.0001, 999999.9999, "999999999800.00", "UP"),
        (-2, 1, "-150.00", "UP"),
        (0, 1, None, "UP"),
        (None, 1, None, "FLAT"),
    ],
)
def test_staging_computes_pct_change_and_direction(
    spark, opening, close, pct_change, direction
):
    row = stage_raw_prices(spark, bar("ACE", 0, close, open_price=opening)).first()
    assert (row.pct_change, row.price_direction) == (
        pct_change and Decimal(pct_change),
        direction,
    )


def test_staging_trims_only_ascii_spaces_and_maps_sunday_to_zero(spark):
    rows = stage_raw_prices(
        spark, bar(" été ", 6), bar("a\t", 5), bar("a\xa0", 0), bar("  ", 1)
    ).collect()
    assert [(row.symbol, row.day_of_week) for row in rows] == [
        ("ÉTÉ", 0),
        ("A\t", 6),
        ("A\xa0", 1),
        ("", 2),
    ]


def test_rolling_windows_are_row_based_and_allow_partial_frames(spark):
    rows = [
        bar("ACE", 3 * n, n, high_price=1000 - n, low_price=n) for n in range(1, 255)
    ]
    summary = (
        daily_summary(stage_raw_prices(spark, *rows)).orderBy("price_date").collect()
    )
    rolling_metrics = [tuple(summary[n - 1][-4:]) for n in (1, 7, 8, 31, 252, 253)]
    assert rolling_metrics == [
        (1, 1, 999, 1),
        (4, 4, 999, 1),
        (5, 4.5, 999, 1),
        (28, 16.5, 999, 1),
        (249, 237.5, 999, 1),
        (250, 238.5, 998, 2),
    ]


def test_averages_avoid_double_rounding(spark):
    just_under_half = spark.range(200_001).selectExpr(
        "'ACE' AS symbol",
        "current_date() AS price_date",
        *(
            f"CAST(IF(id < 100000, 1.0001, 1) AS DECIMAL(10,4)) AS {p}_price"
            for p in ("open", "high", "low", "close")
        ),
        "IF(id < 100000, 2L, 1L) AS volume",
    )
    row = symbol_performance(just_under_half).first()
    assert (row.avg_close_price, row.avg_daily_volume) == (Decimal("1.0000"), 1)

    row = symbol_performance(
        stage_raw_prices(
            spark, bar("ACE", 0, 1, volume=1), bar("ACE", 1, 1.0001, volume=2)
        )
    ).first()
    assert (row.avg_close_price, row.avg_daily_volume) == (Decimal("1.0001"), 2)


def test_performance_mart_is_sorted_by_avg_close_descending(spark, odd_dir):
    avg_closes = [
        row.avg_close_price for row in mart_performance(spark, odd_dir).collect()
    ]
    assert avg_closes == sorted(avg_closes, reverse=True)


def test_staging_view_reflects_raw_table_updates(spark, warehouse):
    warehouse.store(RAW_PRICES, create_table_df(spark, "raw_prices", [bar("old", 0)]))
    register_staging_view(warehouse, warehouse.expose(RAW_PRICES))
    warehouse.store(RAW_PRICES, create_table_df(spark, "raw_prices", [bar("new", 0)]))
    assert spark.sql("SELECT symbol FROM stg_prices").collect() == [("NEW",)]


def test_model_tests_validate_stored_tables(spark, warehouse):
    warehouse.store(RAW_PRICES, create_table_df(spark, "raw_prices", [bar("ACE", 0)]))
    raw_table = warehouse.expose(RAW_PRICES)
    with pytest.raises(ModelTestsFailed, match="not been built"):
        run_model_tests(warehouse, raw_table)

    build_models(warehouse, raw_table)
    mart = warehouse.table(MART_PERFORMANCE).read().drop("symbol")
    warehouse.store(
        MART_PERFORMANCE,
        mart.selectExpr("*", "explode(array('A', 'A', 'A', NULL, NULL)) AS symbol"),
    )
    with pytest.raises(
        ModelTestsFailed, match=r"not_null\(mart_performance.symbol\), unique"
    ):
        run_model_tests(warehouse, raw_table)
    failed = (
        warehouse.table(MODEL_TEST_REPORT)
        .read()
        .filter("NOT passed")
        .select("test", "rows_tested", "failures")
    )
    assert sorted(failed.collect()) == [("not_null", 5, 2), ("unique", 5, 1)]


def test_neither_mart_is_published_unless_both_were_written(
    spark, warehouse, monkeypatch
):
    warehouse.store(RAW_PRICES, create_table_df(spark, "raw_prices", [bar("ACE", 0)]))
    monkeypatch.setattr(build, "symbol_performance", lambda staged: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build_models(warehouse, warehouse.expose(RAW_PRICES))
    assert not warehouse.holds(MART_SUMMARY)
