"""Test tie-breaking, null handling and boundary conditions against hand-calculated results."""

from datetime import date, datetime, time, timedelta

import pytest

from barhouse.analytics import queries as analytics
from barhouse.history import queries as history
from barhouse.quality import queries as quality
from tests.support.frames import BASE_DATE, bar, write_tables


def day(day_offset: int) -> date:
    return BASE_DATE + timedelta(day_offset)


def make_timestamp(day_offset: int, *time_parts: int) -> datetime:
    return datetime.combine(day(day_offset), time(*time_parts))


def fetched(run_day: int, symbol: str, price_day: int, close=10, **overrides) -> dict:
    timestamps = {
        "fetched_at": make_timestamp(run_day, 6),
        "loaded_at": make_timestamp(run_day, 7),
    }
    return bar(symbol, price_day, close, **timestamps | overrides) | {
        "record_id": 0,
        "run_date": day(run_day),
    }


def closes(symbol: str, *close_prices) -> list[dict]:
    return [
        bar(symbol, day_offset, close) for day_offset, close in enumerate(close_prices)
    ]


def make_calendar_rows(*day_offsets: int) -> list[dict]:
    return [{"session_date": day(day_offset)} for day_offset in day_offsets]


def make_watchlist_rows(*symbols: str) -> list[dict]:
    return [{"symbol": symbol, "zero_volume_ok": False} for symbol in symbols]


@pytest.fixture
def result(spark, tmp_path):
    def run(query, **tables) -> list[tuple]:
        rows = query(spark, write_tables(tmp_path, tables)).collect()
        return sorted(
            tuple(round(value, 9) if type(value) is float else value for value in row)
            for row in rows
        )

    return run


def test_refetch_plan_prioritises_requests_and_respects_compact_response_limit(result):
    gaps_by_symbol = {
        "DONE": (),
        "LATE": (118, 119),
        "NEAR": (20,),
        "FAR": (19,),
        "HOLES": (50, 60),
    }
    raw_rows = [
        bar(symbol, n, loaded_at=make_timestamp(120))
        for symbol, gaps in gaps_by_symbol.items()
        for n in range(120)
        if n not in gaps
    ]
    tables = {
        "watchlist": make_watchlist_rows("NEW", *gaps_by_symbol),
        "market_sessions": make_calendar_rows(*range(125)),
    }
    assert result(quality.refetch_plan, raw_prices=raw_rows, **tables) == [
        (1, "NEW", None, None, "full"),
        (2, "LATE", 2, 0, "compact"),
        (3, "HOLES", 0, 2, "compact"),
        (4, "FAR", 0, 1, "full"),
        (5, "NEAR", 0, 1, "compact"),
    ]


def test_run_changes_skip_runs_without_symbol_and_use_null_safe_equality(result):
    rows = [
        fetched(10, "A", 0),
        fetched(10, "A", 1, None),
        fetched(10, "A", 2),
        fetched(11, "B", 0),
    ]
    rows += [fetched(12, " a", 1, None), fetched(12, "A", 2, open_price=None)]
    rows += [fetched(12, "A", 3, -1), fetched(12, "A", 3, -2)]
    assert result(history.run_changes, fetched_bars=rows) == [
        ("A", day(12), day(0), day(10), "dropped", 10, None, 1000, None),
        ("A", day(12), day(2), day(10), "revised", 10, 10, 1000, 1000),
        ("A", day(12), day(3), day(10), "added", None, -1, None, 1000),
    ]


def test_point_in_time_performance_includes_rows_loaded_by_end_of_day(result):
    rows = [
        fetched(
            10,
            "A",
            0,
            10,
            open_price=9,
            loaded_at=make_timestamp(10, 23, 59, 59, 999_999),
        ),
        fetched(10, "A", 1, 20, open_price=None, loaded_at=make_timestamp(11)),
        fetched(11, "A", 0, 12, open_price=9),
        fetched(10, "A", 0, 99, loaded_at=make_timestamp(11, 20)),
        fetched(11, "B", 0, loaded_at=make_timestamp(12)),
    ]
    assert result(history.performance_as_known, fetched_bars=rows) == [
        (day(10), "A", 1, day(0), 10, 10, 100),
        (day(11), "A", 2, day(1), 20, 16, 50),
    ]


def test_max_drawdown_breaks_ties_by_latest_peak_and_earliest_trough(result):
    raw_rows = (
        closes("A", 10, 8, 10, 5, 10, 20, 10, 15)
        + closes("B", 1, 1, 2)
        + closes("C", 4, 3)
    )
    assert result(analytics.max_drawdown, raw_prices=raw_rows) == [
        ("A", 0.5, day(2), 10, day(3), 5, day(4), 0.25),
        ("B", 0, None, None, None, None, None, 0),
        ("C", 0.25, day(0), 4, day(1), 3, None, 0.25),
    ]


def test_loss_equal_to_value_at_risk_is_not_a_breach(result):
    warmup_closes = [100] * 91 + [50, 100, 60, 100, 70, 100, 90, 100, 90, 27]
    raw_rows = closes("A", *warmup_closes, 24.3, 19.44) + closes("B", *warmup_closes)
    assert result(analytics.value_at_risk, raw_prices=raw_rows) == [
        ("A", day(101), -0.1, 0.1, 0.4, False),
        ("A", day(102), -0.2, 0.1, 0.4, True),
    ]


def test_momentum_quintiles_break_ties_by_symbol_and_require_five_symbols(result):
    july_closes = {"A": 10, "B": 12, "C": 12, "D": 15, "E": 20, "F": 30}
    august_closes = {"A": 11, "B": 18, "C": 6, "F": 30}
    closes_by_month = {
        1: dict.fromkeys(july_closes, 10),
        2: august_closes,
        7: july_closes,
        8: august_closes,
    }
    raw_rows = [
        bar(symbol, date(2024, month, 20), close)
        for month, closes_by_symbol in closes_by_month.items()
        for symbol, close in closes_by_symbol.items()
    ]
    raw_rows.append(bar("A", date(2024, 7, 1), 99))
    assert [
        row[1:] for row in result(analytics.momentum_quintiles, raw_prices=raw_rows)
    ] == [
        (1, 2, 2, 0.1, 0.3),
        (2, 1, 1, 0.2, -0.5),
        (3, 1, 0, 0.5, None),
        (4, 1, 0, 1.0, None),
        (5, 1, 1, 2.0, 0.0),
    ]


def test_breakout_requires_price_strictly_outside_prior_251_bar_range(result):
    high_low_by_day = {
        0: (30, 10),
        100: (12, 9),
        150: (12, None),
        251: (20, 9),
        252: (21, 8),
        253: (None, None),
    }
    raw_rows = [
        bar(
            "A",
            n,
            **dict(
                zip(
                    ("high_price", "low_price"),
                    high_low_by_day.get(n, ()),
                    strict=False,
                )
            ),
        )
        for n in range(254)
    ]
    assert result(analytics.week_52_breakouts, raw_prices=raw_rows) == [
        ("A", day(252), "HIGH", 21, 20, day(251)),
        ("A", day(252), "LOW", 8, 9, day(251)),
    ]


def test_weekly_bars_end_on_sunday_and_use_first_non_null_open(result):
    raw_rows = [
        bar("A", 0, 10, open_price=None),
        bar("A", 6, 20),
        bar("A", 7, 30, high_price=None),
    ]
    assert [
        row[2:]
        for row in result(history.period_bars, raw_prices=raw_rows)
        if row[1] in ("month", "week")
    ] == [
        (day(0), 20, 20, 10, 30, 3000, 3, None),
        (day(0), 20, 20, 10, 20, 2000, 2, None),
        (day(7), 30, None, 30, 30, 1000, 1, 0.5),
    ]


def test_trades_with_same_timestamp_are_ordered_by_event_id(result):
    trades = [
        (2, make_timestamp(0), 5.0),
        (1, make_timestamp(0), 7.0),
        (1, make_timestamp(0), 7.0),
        (3, make_timestamp(0, 1), float("inf")),
        (4, make_timestamp(1), 9.0),
    ]
    events = [
        {"event_id": event_id, "ts": timestamp, "event_type": " a", "value": price}
        for event_id, timestamp, price in trades
    ]
    assert result(history.tick_bars, events=events) == [
        ("A", day(0), 7, 7, 5, 5, 3, "DOWN", 5),
        ("A", day(1), 9, 9, 9, 9, 1, "FLAT", 7),
    ]


def test_gaps_count_trading_sessions_and_ignore_bars_on_non_trading_days(result):
    raw_rows = [
        bar("A", 3, 10),
        bar("A", 5, 99),
        bar("A", 7, 11, volume=0),
        bar("A", 8, 12),
    ]
    tables = {
        "raw_prices": raw_rows,
        "market_sessions": make_calendar_rows(2, 3, 4, 7, 8, 9),
    }
    assert result(history.filled_daily_series, **tables) == [
        ("A", day(3), 10, 1000, day(3), 0, False),
        ("A", day(4), 10, 0, day(3), 1, True),
        ("A", day(7), 10, 0, day(3), 2, True),
        ("A", day(8), 12, 1000, day(8), 0, False),
    ]
    assert result(quality.missing_sessions, **tables) == [
        ("A", day(4), day(4), 1, day(3), day(7))
    ]


def test_split_adjusts_only_bars_before_split_date(result):
    splits = [(1, 2, 1), (1, 2, 1), (1, 1, 5), (3, 1, 4), (2, 0, 1)]
    split_rows = [
        {"symbol": "a", "split_date": day(n), "new_shares": new, "old_shares": old}
        for n, new, old in splits
    ]
    raw_rows = [bar("A", 0, open_price=None), bar("A", 1), bar("A", 4)]
    assert result(
        history.split_adjusted_bars, raw_prices=raw_rows, share_splits=split_rows
    ) == [
        ("A", day(0), 2, 0.5, None, 20, 20, 20, 500),
        ("A", day(1), 1, 0.25, 40, 40, 40, 40, 250),
        ("A", day(4), 0, 1, 10, 10, 10, 10, 1000),
    ]


def test_symbol_is_fresh_when_last_session_before_run_is_loaded(result):
    rows = [
        fetched(7, "a", 4),
        fetched(7, "A", 4),
        fetched(8, "A", 9),
        fetched(8, "B", 7, 0),
    ]
    tables = {
        "watchlist": make_watchlist_rows("A", "B"),
        "market_sessions": make_calendar_rows(4, 7, 8, 9),
    }
    assert result(quality.symbol_freshness, fetched_bars=rows, **tables) == [
        ("A", day(7), 1, day(7), day(4), 0, False),
        ("A", day(8), 0, day(7), day(4), 1, True),
        ("B", day(7), 0, None, None, None, True),
        ("B", day(8), 0, None, None, None, True),
    ]


def test_finds_duplicates_with_null_keys_and_unnormalised_symbols(result):
    raw_rows = [
        bar("A", 0),
        bar("a ", 0),
        bar("B", None, None),
        bar("B", None, None),
        bar("B", None, 5),
        bar("C", 0),
    ]
    assert result(quality.duplicate_keys, raw_prices=raw_rows) == [
        ("A", day(0), 2, 2, 1, 10, 10, True),
        ("B", None, 3, 1, 2, 5, 5, False),
    ]
