"""A small market dataset covering the edge cases that the jobs must handle.

All symbols, prices and API responses are synthetic, and the malformed payloads are intentional.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from tests.support.frames import BASE_TIMESTAMP, bar, price

HOLIDAYS = {date(2023, 12, 25), date(2024, 7, 4), date(2025, 1, 1), date(2025, 5, 26)}
SESSIONS = [
    day
    for day in (date(2023, 10, 2) + timedelta(offset) for offset in range(613))
    if day.weekday() < 5 and day not in HOLIDAYS
]
LOADED_SESSIONS = [day for day in SESSIONS if day < BASE_TIMESTAMP.date()]
RUN_DATES = [date(2025, 6, 3), date(2025, 6, 4), date(2025, 6, 6), date(2025, 6, 9)]
MAX_VOLUME = 2**63 - 1


def build_edge_case_tables() -> dict[str, list[dict]]:
    raw_prices = _build_raw_prices()
    return {
        "raw_prices": raw_prices,
        "fetched_bars": _build_fetched_bars(raw_prices),
        "api_responses": _build_api_responses(),
        "landed_files": _build_landed_files(),
        "watchlist": _build_watchlist(),
        "share_splits": _build_share_splits(),
        "market_sessions": [{"session_date": day} for day in SESSIONS],
        "events": _build_events(),
    }


def entry(close="10.5000", **changes) -> dict:
    """Build one daily entry of an API response. Set a field to `...` to omit it."""
    values = {
        "open": "10.0000",
        "high": "11.0000",
        "low": "9.0000",
        "close": close,
        "volume": "500",
    } | changes
    return {
        f"{index}. {name}": value
        for index, (name, value) in enumerate(values.items(), 1)
        if value is not ...
    }


def make_response_body(series) -> str:
    return json.dumps(
        {"Meta Data": {"1. Feed": "test"}, "Time Series (Daily)": series}, indent=1
    )


def response(
    response_id: int,
    symbol: str,
    body: str | None,
    run_date: date = RUN_DATES[0],
    minute: int = 0,
) -> dict:
    fetched_at = datetime.combine(run_date, time(6, minute, 1, 250))
    return {
        "response_id": response_id,
        "run_date": run_date,
        "symbol": symbol,
        "fetched_at": fetched_at,
        "body": body,
    }


def record(**changes) -> str:
    """Build a landed record as a JSON string. Values in `changes` are raw JSON, or `...` to omit the field."""
    json_fields = {
        "symbol": '"ACE"',
        "date": '"2025-06-02"',
        "open": "10.5",
        "high": "11",
        "low": "9.25",
        "close": "10.75",
        "volume": "500",
        "fetched_at": '"2025-06-03T06:00:01.000250"',
    } | changes
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in json_fields.items() if text is not ...
        )
        + "}"
    )


def make_landed_file(object_key: str, content: list[str] | str) -> dict:
    body = (
        content if isinstance(content, str) else "[\n  " + ",\n  ".join(content) + "\n]"
    )
    return {"object_key": object_key, "landed_at": BASE_TIMESTAMP, "body": body}


def _build_raw_prices() -> list[dict]:
    rng = random.Random(7)
    market_returns = {day: rng.gauss(0, 0.01) for day in LOADED_SESSIONS}
    session_counts = {"IDXALL": 420, "ACE": 420, "BOLT": 300, "CORE": 253, "DUNE": 252}
    session_counts |= {"ECHO.QX": 200, "ÉTÉ": 170, "SHORT": 3}
    rows = []
    for symbol, session_count in session_counts.items():
        close = rng.uniform(2, 60)
        for day in LOADED_SESSIONS[-session_count:]:
            open_price, close = round(close, 2), round(
                close * math.exp(market_returns[day] + rng.gauss(0, 0.005)), 2
            )
            price_range = {
                "high_price": max(open_price, close) + 0.01,
                "low_price": min(open_price, close) - 0.01,
            }
            volume = int(rng.lognormvariate(8, 0.8))
            if symbol not in ("BOLT", "IDXALL") or rng.random() > 0.03:
                rows.append(
                    bar(
                        symbol,
                        day,
                        close,
                        open_price=open_price,
                        volume=volume,
                        **price_range,
                    )
                )

    for index, day in enumerate(LOADED_SESSIONS[-280:]):
        rows.append(
            bar(
                "FROZEN",
                day,
                5,
                high_price=None if index < 270 else 5,
                volume=MAX_VOLUME,
            )
        )
        rows.append(bar("TWIN", day, 7, open_price=None, low_price=None))
        rows.append(
            bar(
                "SEESAW",
                day,
                (0.3, 0.1, 0.9, 0.3, 0.9, 0.3001)[index % 6],
                open_price=0.3,
            )
        )
        if index % 3:
            rows.append(
                bar("DOUBLER", day, index % 3, volume=3000 if index == 200 else 1000)
            )
    rows += [bar("BRIEF", day, close) for day, close in enumerate((10, 11, 900, 10))]
    rows += [
        bar("GAPPY", day, 3 + day.day)
        for day in LOADED_SESSIONS[:40] + LOADED_SESSIONS[-40:]
    ]

    day, week_later = LOADED_SESSIONS[-20], BASE_TIMESTAMP + timedelta(days=7)
    rows += [
        bar("ACE", LOADED_SESSIONS[-30 - n], 30, **{name: None})
        for n, name in enumerate(list(rows[0])[2:8])
    ]
    symbol_variants = (
        None,
        None,
        "",
        "  ",
        " ace",
        "ace ",
        "ACE\t",
        "ACE\xa0",
        "été",
        "😀",
        "ｚ",
    )
    rows += [bar(symbol, day) for symbol in symbol_variants]
    rows += [
        bar(None, None),
        bar(None, None),
        bar("ACE", None),
        bar("ace", None, 11),
        *rows[500:505],
    ]
    rows += [
        bar(
            "BOLT",
            LOADED_SESSIONS[-2],
            44,
            fetched_at=week_later + timedelta(days=1),
            loaded_at=week_later,
        ),
        bar("CORE", date(2025, 5, 25), 20),
        bar("CORE", date(2052, 5, 31), 20),
        bar("ECHO.QX", date(2024, 2, 1), volume=0),
        bar("echo.qx", date(2024, 2, 2), volume=0),
        bar(None, day, volume=0),
        bar("EDGE", 0, 999999.9999, open_price=0.0001, volume=MAX_VOLUME),
        bar("EDGE", 1, 0.0001, open_price=999999.9999),
        bar("EDGE", 2, 8.0004, open_price=8),
        bar("EDGE", 3, 7.9996, open_price=8),
        bar("EDGE", 4, open_price=0, high_price=-3, low_price=12),
        bar("EDGE", 5, open_price=-1, volume=10_000_000_000),
        bar("EDGE", 6, 0),
        bar("EDGE", 7, -1, volume=-1),
        bar("EDGE", 8, 10000, volume=-1),
        bar("EDGE", 9, 0.01),
    ]
    return rows


def _build_fetched_bars(raw_prices: list[dict]) -> list[dict]:
    rng = random.Random(11)
    bars_by_key = {(row["symbol"], row["price_date"]): row for row in raw_prices}
    rows = []
    for run_date in RUN_DATES:
        days = [day for day in SESSIONS if day <= run_date][-12:] + [date(2024, 12, 30)]
        for request_index, symbol in enumerate(
            ["ACE", "BOLT", "CORE", "NEW", "FROZEN"] + ["IDXALL"] * 5
        ):
            if (symbol, run_date) in (
                ("CORE", RUN_DATES[1]),
                ("BOLT", RUN_DATES[0]),
                ("ACE", RUN_DATES[-1]),
            ):
                continue
            fetched_at = datetime.combine(run_date, time(6)) + timedelta(
                minutes=20 * request_index
            )
            load_delay = rng.choice([-0.5, 60, 3600, 3600.000001, 2 * 86400, 9 * 86400])
            timestamps = {
                "fetched_at": fetched_at,
                "loaded_at": fetched_at + timedelta(seconds=load_delay),
            }
            for day in days:
                base_row = bars_by_key.get(
                    (symbol, day), bar(symbol, day, rng.choice([1, 200, 201, 201.0001]))
                )
                anomalies = [
                    {"symbol": None},
                    {"symbol": f" {symbol.lower()}"},
                    {"price_date": None},
                    {"volume": 0},
                ]
                anomalies += [
                    {"close_price": price(value)} for value in (None, 0, 12, 20000)
                ]
                anomalies += [
                    {"open_price": None},
                    {"high_price": price(999)},
                    {"low_price": price(0.5)},
                ]
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    anomaly = (
                        rng.choice(anomalies)
                        if rng.random() < 0.3 and run_date != RUN_DATES[1]
                        else {}
                    )
                    rows.append(
                        base_row
                        | timestamps
                        | anomaly
                        | {"record_id": len(rows), "run_date": run_date}
                    )
    return rows + rng.sample(rows, 60)


def _build_api_responses() -> list[dict]:
    valid_series = {
        "2025-05-29": entry(),
        "2025-06-02": entry("10.12345"),
        "2025-05-28": entry("10"),
        "2025-05-30": entry(),
    }
    valid_body = make_response_body(valid_series)
    bodies = [
        None,
        "",
        " \n\t",
        "<html>Busy</html>",
        "[]",
        f"[{valid_body}]",
        '"text"',
        "null",
        "7",
        "{}",
        valid_body[:-9],
    ]
    bodies += [
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body}, {valid_body}",
        valid_body + "]}",
        valid_body.replace('"', "'"),
        f"\n {valid_body}\n",
    ]
    bodies += [
        valid_body.replace("Time Series", "time series"),
        '{"Note": "No calls left"}',
    ]
    bodies += [
        make_response_body(series)
        for series in (
            None,
            {},
            [],
            [valid_series],
            "none",
            {"latest": entry(), "": entry("-2")},
        )
    ]
    invalid_entries = [
        None,
        "x",
        3,
        [],
        {},
        entry(...),
        entry(None),
        entry(True),
        entry(open=...),
        entry(volume=...),
    ]
    invalid_entries += map(
        entry,
        ("", "n/a", "1,204.5", "1e3", "NaN", " 1", "1\n", "+1", ".5", "5.", "1d", "٣"),
    )
    invalid_entries += [
        entry(volume=text) for text in ("77.0", str(MAX_VOLUME + 1), "7 ", None)
    ]
    edge_case_entries = [
        entry(volume=str(MAX_VOLUME)),
        entry(volume="-007"),
        entry(10.25, volume=12),
        entry("1000000"),
    ]
    # A negative close parses as a number and loads successfully, so the quality gate must block the first run.
    edge_case_entries.append(entry("-2"))
    bodies += [
        make_response_body(valid_series | {"2025-06-01": daily_entry})
        for daily_entry in invalid_entries + edge_case_entries
    ]
    rows = [response(index, f"S{index}", body) for index, body in enumerate(bodies)]

    def add_response(symbol: str, body: str, run_date: date, minute: int = 0) -> None:
        rows.append(response(len(rows), symbol, body, run_date, minute))

    for run_date in (RUN_DATES[1], RUN_DATES[3]):
        for symbol in (
            "ACE",
            "ace",
            " BOLT",
            "A/B=%20",
            "",
            "..",
            "ÉTÉ",
            "MUCH.TOO.LONG",
        ):
            add_response(symbol, valid_body, run_date)
    add_response(
        "ACE",
        make_response_body(
            valid_series | {"2025-06-03": entry("10.9"), "soon": entry()}
        ),
        RUN_DATES[3],
        minute=5,
    )
    add_response("ACE", valid_body[:200], RUN_DATES[3], minute=9)
    add_response("TIE", valid_body, RUN_DATES[3])
    add_response(
        "TIE", make_response_body({"2025-06-03": entry(volume="0")}), RUN_DATES[3]
    )
    add_response("ACE", '{"Note": "No calls left"}', RUN_DATES[2])
    return rows + rows[::7]


def _build_landed_files() -> list[dict]:
    field_variants = {
        "symbol": [
            '"ELEVEN.LONG"',
            '"TEN.LETTER"',
            '"éééééééééé"',
            '" ace "',
            '""',
            "null",
            ...,
        ],
        "date": [
            '"2025-02-30"',
            '"2025-6-2"',
            '"2025"',
            '"2025-06-02T00:00"',
            '"14.03.25"',
            '"2024-02-29"',
            "null",
        ],
        "open": [
            "true",
            '"n/a"',
            '""',
            '"12.50"',
            '"012.5"',
            "12.5",
            "1.25e1",
            "{}",
            "[1]",
            "0",
            "-1.00005",
            "null",
        ],
        "high": [
            "999999.99994",
            "999999.99995",
            "-1000000",
            "1e30",
            '"NaN"',
            '"1,5"',
            '" 1"',
        ],
        "close": ["1.00005", "1.000049999999999999999", ...],
        "volume": [
            "77.0",
            '"77.0"',
            '"77"',
            "77.5",
            "1e3",
            str(MAX_VOLUME),
            str(MAX_VOLUME + 1),
            "false",
            ...,
        ],
        "fetched_at": [
            '"2025-06-03T06:00:01"',
            '"this morning"',
            '"2025-06-03T25:00:00"',
            '"06:00"',
            "null",
        ],
        "Close": ["1"],
        "origin": ['{"feed": "spare", "hops": [1, 2]}', "[]"],
        "remark": ['"with \\"quotes\\", {braces},{ and ✓"', "7"],
        "halted": ["true", "null"],
        "unused": ["null"],
    }
    edge_case_records = [
        record(**{name: text})
        for name, variants in field_variants.items()
        for text in variants
    ]
    edge_case_records += [
        "{}",
        record(),
        record(),
        record(date='"never"', low='"none"'),
    ]
    daily_records = [
        record(date=f'"2025-05-{day:02d}"', close=f"{day}.5") for day in range(1, 6)
    ]
    reformatted_records = [
        text.replace("500", '"500.0"').replace("10.5,", "1.05e1,")
        for text in daily_records
    ]
    bolt_records = [record(symbol='"BOLT"')]
    unreadable_bodies = [
        "",
        " ",
        "{}",
        "null",
        record(),
        f"[{record()}",
        f"[{record()}] x",
    ]
    unreadable_bodies += [f"[{record()}, 1]", "[null]", "[[]]"]
    return [
        make_landed_file(
            "raw/stocks/ACE/2025-06-03.json", daily_records + [record(close="99")]
        ),
        make_landed_file("raw/stocks/BOLT/2025-06-03.json", bolt_records),
        make_landed_file(
            "raw/combined/2025-06-03_all_stocks_0.json",
            reformatted_records + [record(close="99.0"), record(symbol='"CORE"')],
        ),
        make_landed_file(
            "raw/stocks/ACE/2025-06-04.json", edge_case_records + daily_records[:2]
        ),
        make_landed_file("raw/stocks/b.x/2025-06-04.json", bolt_records + bolt_records),
        make_landed_file("raw/stocks/NONE/2025-06-05.json", "[]"),
        make_landed_file(
            "raw/combined/2025-06-04_all_stocks_000.json", edge_case_records[::-1]
        ),
        make_landed_file(
            "raw/combined/2025-06-04_all_stocks_001.json", f"[{bolt_records[0]}]"
        ),
        make_landed_file("raw/combined/2025-06-04_all_stocks_002.json", "[ ]"),
        *(
            make_landed_file(f"raw/stocks/BAD{n}/2025-06-04.json", body)
            for n, body in enumerate(unreadable_bodies)
        ),
        *(
            make_landed_file(f"raw/combined/2025-06-04_all_stocks_1{n}.json", body)
            for n, body in enumerate(unreadable_bodies)
        ),
        make_landed_file(
            "raw/combined/2025-06-09_all_stocks_1x.json", [record(volume="1.5")]
        ),
        make_landed_file("raw/combined/2025-06-09_all_stocks_1.json.tmp", bolt_records),
        make_landed_file(
            "raw/stocks/ACE/deeper/2025-06-09.json", [record(shares="5", volume=...)]
        ),
        make_landed_file("test/probe.txt", "writable"),
    ]


def _build_watchlist() -> list[dict]:
    symbols_by_industry = {
        ("Tools", 1): ["ACE", "BOLT", "ÉTÉ", "FROZEN", "TWIN", "DOUBLER", "SHORT"],
        ("Tools", 2): ["CORE", "SEESAW", "NEVER"],
        ("Unknown", 3): ["ECHO.QX"],
        (None, None): ["IDXALL", "GAPPY", "EDGE"],
    }
    return [
        {
            "symbol": symbol,
            "zero_volume_ok": symbol.endswith(".QX"),
            "sector": sector,
            "industry_id": industry_id,
        }
        for (sector, industry_id), symbols in symbols_by_industry.items()
        for symbol in symbols
    ]


def _build_share_splits() -> list[dict]:
    splits = [
        ("ACE", date(2024, 6, 2), 2, 1),
        ("ACE", date(2024, 6, 2), 2, 1),
        (" ace", date(2025, 3, 3), 3, 2),
        ("ACE", date(2025, 3, 3), 3, 1),
        ("ACE", date(2020, 1, 6), 5, 1),
        ("BOLT", date(2030, 1, 7), 1, 10),
        ("CORE", None, 2, 1),
        ("CORE", date(2025, 1, 6), 0, 1),
        ("CORE", date(2025, 1, 7), 2, None),
    ]
    return [
        dict(
            zip(
                ("symbol", "split_date", "new_shares", "old_shares"), split, strict=True
            )
        )
        for split in splits
    ]


def _build_events() -> list[dict]:
    rng = random.Random(3)
    values = [None, 0.0, -1.0, math.nan, math.inf, *(n / 7 for n in range(1, 20))]
    return [
        {
            "event_id": rng.randrange(5),
            "ts": (
                None
                if rng.random() < 0.05
                else BASE_TIMESTAMP + timedelta(hours=6 * rng.randrange(40))
            ),
            "event_type": rng.choice(["buy", " BUY ", "sell", "", None]),
            "value": rng.choice(values),
        }
        for _ in range(600)
    ]
