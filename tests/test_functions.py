"""Tests for shared column functions and operators against exact arithmetic and Spark's built-in window frames."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barhouse.functions.prices import divide_and_round
from barhouse.functions.windows import bar_number, by_date, trailing_frame, trailing_sum
from barhouse.models.staging import stage
from barhouse.operators.sessions import with_sessions_elapsed
from barhouse.operators.trailing import with_rolling_extremes
from barhouse.sources.tables import create_small_dataframe
from tests.support.frames import BASE_DATE, assert_same_rows, bar, create_table_df


def round_half_away_from_zero(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.mark.parametrize("places", [0, 2, 4])
def test_quotients_round_half_away_from_zero(spark, places):
    pairs = [
        {"total": total, "count": count}
        for total in range(-40, 41)
        for count in (1, 2, 3, 8, 32, 20_000)
    ]
    quotient = divide_and_round(F.col("total"), F.col("count"), 18, places)
    for total, count, actual in (
        create_small_dataframe(spark, pairs, "total BIGINT, count BIGINT")
        .select("*", quotient)
        .collect()
    ):
        assert actual == round_half_away_from_zero(Decimal(total) / count, places)


def test_pct_change_is_exact_for_positive_and_negative_open_prices(spark):
    rng = random.Random(12)
    open_prices = [
        sign * value for sign in (1, -1) for value in (0.0003, 0.16, 2, 8, 123.4567)
    ]
    rows = [
        bar(
            "ACE",
            0,
            rng.randrange(1, 10**6) / 10**4,
            open_price=rng.choice(open_prices),
        )
        for _ in range(3000)
    ]
    for row in stage(create_table_df(spark, "raw_prices", rows)).collect():
        assert row.pct_change == round_half_away_from_zero(
            100 * (row.close_price - row.open_price) / row.open_price, 2
        )


@pytest.mark.parametrize("span", [1, 2, 7, 500])
def test_running_aggregates_match_sliding_window_frames(spark, span):
    columns = (
        "string(id % 3) AS symbol",
        "date_from_unix_date(int(id)) AS price_date",
        "hash(id) % 50 AS step",
    )
    input_df = spark.range(600).selectExpr(
        *columns, "IF(id % 100 < 40, NULL, hash(id) % 50) AS value"
    )
    sliding_window = trailing_frame(by_date(), span)
    expected_df = input_df.select(
        "*",
        F.sum("step").over(sliding_window).alias("total"),
        F.max("value").over(sliding_window).alias("top"),
        F.min("value").over(sliding_window).alias("bottom"),
    )

    summed_df = input_df.withColumns(
        {"position": bar_number(), "total": trailing_sum(F.col("step"), span)}
    )
    actual_df = with_rolling_extremes(
        summed_df,
        ["symbol"],
        span,
        greatest={"top": "value"},
        least={"bottom": "value"},
    )
    assert_same_rows(actual_df.drop("position"), expected_df)


def test_sessions_elapsed_before_within_and_after_calendar_range(spark):
    sessions_df = create_table_df(
        spark,
        "market_sessions",
        [{"session_date": BASE_DATE + timedelta(day)} for day in (0, 1, 4)],
    )
    bars_df = create_table_df(
        spark, "raw_prices", [bar("ACE", day) for day in (None, -9, 0, 1, 3, 4, 99)]
    )
    actual_df = with_sessions_elapsed(
        bars_df, sessions_df, passed=F.col("price_date")
    ).orderBy("price_date")
    assert [row.passed for row in actual_df.collect()] == [None, 0, 1, 2, 2, 3, 3]
