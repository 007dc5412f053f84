"""Test the ML models against baselines on holdout bars and on synthetic markets with injected signals."""

import math
import random
import statistics
from itertools import pairwise
from operator import ge, gt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barhouse.learning import anomalies, forecasts, queries, regimes
from barhouse.learning.queries import DEFAULT_CUTOFF
from barhouse.learning.segments import SEGMENT_MODEL, SEGMENT_FEATURES, segment_symbols
from barhouse.learning.training import score, train_and_score
from barhouse.operators.bars import deduplicate_daily_bars
from barhouse.sources.tables import read_table, read_tables
from tests.support.frames import (
    assert_same_rows,
    bar,
    read_bars_by_symbol,
    write_tables,
)
from tests.support.odd_market import LOADED_SESSIONS

DAYS = LOADED_SESSIONS[:200]
HIGH_VOLATILITY_DAYS = DAYS[120:160]


def held_out(data_dir: str, later_bars: int = 0) -> dict:
    """Map each holdout bar's (symbol, price_date) key to (preceding bars, the bar, following bars)."""
    return {
        (symbol, bars[n]["price_date"]): (bars[:n], bars[n], bars[n + 1 :])
        for symbol, bars in read_bars_by_symbol(data_dir).items()
        for n in range(30, len(bars) - later_bars)
        if bars[n]["price_date"] >= DEFAULT_CUTOFF
    }


def collect_forecasts(
    query, spark, data_dir: str, holdout: dict
) -> tuple[np.ndarray, np.ndarray]:
    rows = query(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(holdout)
    by_key = {row[:2]: row[2:] for row in rows}
    return tuple(
        np.array(column)
        for column in zip(*(by_key[key] for key in holdout), strict=True)
    )


def compute_abs_log_returns(bars: list[dict]) -> list[float]:
    return [
        abs(math.log(curr["close_ticks"] / prev["close_ticks"]))
        for prev, curr in pairwise(bars)
    ]


def direction(row: dict) -> int:
    return (
        0
        if row["open_price"] is None
        else int(np.sign(row["close_ticks"] - row["open_ticks"]))
    )


def compute_roc_auc(scores: np.ndarray, is_up: np.ndarray) -> float:
    return (pd.Series(scores).rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (
        ~is_up
    ).sum()


def write_synthetic_market(output_dir, volatility, shock=lambda symbol, day: {}) -> str:
    """Write a market of twelve peer symbols driven by a common daily return.

    `volatility` returns a day's volatility. `shock` returns a bar's column overrides and optional log-return "jump".
    """
    rng = random.Random(8)
    market_returns = {day: rng.gauss(0, volatility(day)) for day in DAYS}
    symbols, rows = [f"S{n}" for n in range(12)], []
    for symbol in symbols:
        close = 100.0
        for day in DAYS:
            open_price = close * math.exp(rng.gauss(0, 0.003))
            overrides = shock(symbol, day)
            close *= math.exp(
                market_returns[day]
                + rng.gauss(0, volatility(day) / 2)
                + overrides.pop("jump", 0)
            )
            low, high = sorted((open_price, close))
            prices = {
                "open_price": open_price,
                "high_price": high * 1.01,
                "low_price": low * 0.99,
            }
            rows.append(
                bar(
                    symbol,
                    day,
                    close,
                    **prices | {"volume": int(rng.lognormvariate(10, 0.3))} | overrides,
                )
            )
    tables = {
        "raw_prices": rows,
        "watchlist": [
            {"symbol": symbol, "zero_volume_ok": False, "industry_id": 1}
            for symbol in symbols
        ],
        "market_sessions": [{"session_date": day} for day in DAYS],
    }
    return write_tables(output_dir, tables)


def test_direction_classifier_beats_base_rate_and_is_on_par_with_naive_baseline(
    spark, sample_dir
):
    holdout = held_out(sample_dir)
    is_up, up_prob = collect_forecasts(
        queries.direction_classifier, spark, sample_dir, holdout
    )
    assert is_up.tolist() == [direction(curr) > 0 for _, curr, _ in holdout.values()]
    assert 0 < up_prob.min() and up_prob.max() < 1

    examples = [
        row for bars in read_bars_by_symbol(sample_dir).values() for row in bars[30:]
    ]
    prior = np.mean(
        [direction(row) > 0 for row in examples if row["price_date"] < DEFAULT_CUTOFF]
    )
    assert (
        -np.log(np.where(is_up, up_prob, 1 - up_prob)).mean()
        < -np.log(np.where(is_up, prior, 1 - prior)).mean()
    )
    last_direction = np.array(
        [direction(history[-1]) for history, _, _ in holdout.values()]
    )
    assert (
        compute_roc_auc(up_prob, is_up) >= compute_roc_auc(last_direction, is_up) - 0.01
    )


def test_volume_forecast_beats_both_baselines_by_five_percent(spark, sample_dir):
    holdout = held_out(sample_dir)
    volume, forecast = collect_forecasts(
        queries.volume_forecast, spark, sample_dir, holdout
    )
    assert volume.tolist() == [curr["volume"] for _, curr, _ in holdout.values()]

    def mean_abs_log_error(predicted) -> float:
        return np.abs(np.log(predicted / volume)).mean()

    for lookback in (1, 30):
        windows = [history[-lookback:] for history, _, _ in holdout.values()]
        baseline = [
            statistics.geometric_mean(row["volume"] for row in window)
            for window in windows
        ]
        assert mean_abs_log_error(forecast) <= 0.95 * mean_abs_log_error(
            np.array(baseline)
        )


def test_volatility_forecast_beats_trailing_ten_return_baseline(spark, sample_dir):
    holdout = held_out(sample_dir, later_bars=10)
    realised, forecast = collect_forecasts(
        queries.volatility_forecast, spark, sample_dir, holdout
    )
    assert realised == pytest.approx(
        [
            np.mean(compute_abs_log_returns([curr, *future[:10]]))
            for _, curr, future in holdout.values()
        ]
    )

    baseline = np.array(
        [
            np.mean(compute_abs_log_returns([*history[-10:], curr]))
            for history, curr, _ in holdout.values()
        ]
    )
    assert forecast.min() >= 0
    assert np.abs(forecast - realised).mean() < np.abs(baseline - realised).mean()


@pytest.mark.parametrize(
    ("forecast", "unknown"),
    [(forecasts.DIRECTION, ge), (forecasts.VOLUME, ge), (forecasts.VOLATILITY, gt)],
    ids=["direction", "volume", "volatility"],
)
def test_forecasts_have_no_lookahead_bias(spark, warehouse, odd_dir, forecast, unknown):
    day = min(session for session in LOADED_SESSIONS if session >= DEFAULT_CUTOFF)
    bars = deduplicate_daily_bars(read_table(spark, odd_dir, "raw_prices"))
    is_future = unknown(F.col("price_date"), day)
    overrides = {"close_price": F.day("price_date").cast("DECIMAL(10,4)"), "volume": 1}
    perturbed = bars.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )

    def forecast_first_holdout_day(df):
        scored = train_and_score(warehouse, forecast, df, DEFAULT_CUTOFF)
        return scored.where(F.col("price_date") == day).select(
            "symbol", forecast.output
        )

    original = forecast_first_holdout_day(bars)
    assert_same_rows(forecast_first_holdout_day(perturbed), original, tolerance=1e-9)
    assert original.count() > 5 and all(
        math.isfinite(row[1]) for row in original.collect()
    )
    assert warehouse.document(f"reports/{forecast.name}").load().keys() == {
        "rows",
        "model",
        *forecast.baselines,
    }


def test_scoring_uses_the_stored_model(spark, warehouse, odd_dir):
    examples = forecasts.direction_examples(
        deduplicate_daily_bars(read_table(spark, odd_dir, "raw_prices"))
    )
    with pytest.raises(FileNotFoundError):
        score(warehouse, forecasts.DIRECTION, examples)

    model = {
        "intercept": 0.0,
        "weights": {"last_direction": math.log(3)},
        "mean_label": 0.5,
    }
    warehouse.document("models/direction").save(model)
    scored = (
        score(warehouse, forecasts.DIRECTION, examples)
        .select("last_direction", "up_probability")
        .distinct()
    )
    assert dict(scored.collect()) == pytest.approx({-1: 0.25, 0: 0.5, 1: 0.75})


def test_segment_features_are_exact_and_clustering_converges(
    spark, warehouse, data_dir
):
    segmented = segment_symbols(
        warehouse, deduplicate_daily_bars(read_table(spark, data_dir, "raw_prices"))
    )
    expected = [
        {
            "symbol": symbol,
            "log_close": math.log(
                statistics.median(row["close_price"] for row in bars)
            ),
            "log_volume": math.log(statistics.median(row["volume"] for row in bars)),
            "typical_move": statistics.median(compute_abs_log_returns(bars)),
            "up_share": np.mean([direction(row) > 0 for row in bars]),
        }
        for symbol, bars in read_bars_by_symbol(data_dir).items()
        if len(bars) >= 50
    ]
    assert_same_rows(segmented.drop("segment"), expected)

    pdf = segmented.toPandas()
    scaled = (pdf[list(SEGMENT_FEATURES)] - pdf[list(SEGMENT_FEATURES)].mean()) / pdf[
        list(SEGMENT_FEATURES)
    ].std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.7 * (scaled.to_numpy() ** 2).sum()
    )
    assert np.allclose(
        warehouse.document(SEGMENT_MODEL).load()["means"], centroids, atol=0.01
    )


def test_injected_anomalies_rank_above_market_wide_move(spark, tmp_path):
    def inject_anomaly(symbol: str, day) -> dict:
        injected = {
            ("S1", DAYS[50]): {"jump": 0.09},
            ("S2", DAYS[70]): {"volume": 50_000_000},
            ("S3", DAYS[90]): {"high_price": 9000},
            ("S4", DAYS[110]): {"high_price": 1},
        }
        return {"jump": 0.09} if day == DAYS[150] else injected.get((symbol, day), {})

    ranked = sorted(
        queries.bar_anomaly_scores(
            spark, write_synthetic_market(tmp_path, lambda day: 0.01, inject_anomaly)
        ).collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert {(row.symbol, row.price_date, row.reason) for row in ranked[:3]} == {
        ("S1", DAYS[50], "own_return"),
        ("S2", DAYS[70], "volume_lift"),
        ("S3", DAYS[90], "day_range"),
    }
    assert ("S4", DAYS[110]) not in {(row.symbol, row.price_date) for row in ranked}


def test_scores_every_bar_and_detects_spike_in_short_history(spark, tmp_path):
    data_dir = write_synthetic_market(
        tmp_path,
        lambda day: 0.01,
        lambda *key: {"jump": 0.2} if key == ("S1", DAYS[12]) else {},
    )
    raw, watchlist = read_tables(spark, data_dir, "raw_prices", "watchlist")
    bars = deduplicate_daily_bars(
        raw.where((raw.symbol != "S1") | (raw.price_date < DAYS[20]))
    )
    ranked = sorted(anomalies.score_bar_anomalies(bars, watchlist).collect())
    assert len(ranked) == bars.count() and all(row.score >= 0 for row in ranked)
    assert (ranked[0].symbol, ranked[0].price_date, ranked[0].suspicious) == (
        "S1",
        DAYS[12],
        True,
    )
    assert sum(row.suspicious for row in ranked) < 5


def test_detects_regimes_in_short_history(spark, warehouse, tmp_path):
    data_dir = write_synthetic_market(
        tmp_path, lambda day: 0.04 if day in DAYS[15:25] else 0.008
    )
    raw, sessions = read_tables(spark, data_dir, "raw_prices", "market_sessions")

    def get_regime_labels(num_days: int) -> list:
        detected = regimes.detect_market_regimes(
            warehouse,
            deduplicate_daily_bars(raw.where(raw.price_date < DAYS[num_days])),
            sessions,
        )
        return [row.regime for row in detected.orderBy("session_date").collect()]

    labels = get_regime_labels(25)
    assert set(labels[:13]) == {"calm"} and set(labels[-7:]) == {"turbulent"}
    assert get_regime_labels(2) == [None]
    assert None not in get_regime_labels(3)


def test_detects_injected_high_volatility_regime(spark, tmp_path):
    data_dir = write_synthetic_market(
        tmp_path, lambda day: 0.03 if day in HIGH_VOLATILITY_DAYS else 0.008
    )
    regime_by_date = {
        row.session_date: row.regime
        for row in queries.market_regimes(spark, data_dir).collect()
    }
    assert regime_by_date.keys() == set(DAYS[1:])
    assert (
        np.mean(
            [
                (regime == "turbulent") == (day in HIGH_VOLATILITY_DAYS)
                for day, regime in regime_by_date.items()
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.direction_classifier,
        queries.volume_forecast,
        queries.volatility_forecast,
        queries.symbol_segments,
        queries.bar_anomaly_scores,
        queries.market_regimes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
