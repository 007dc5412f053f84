"""Pure Python, record-by-record reference implementations of the jobs that process landed files."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

PRICE_FIELDS = ("open", "high", "low", "close")
FIELDS = ("symbol", "date", *PRICE_FIELDS, "volume", "fetched_at")
COLUMNS = (
    "symbol",
    "price_date",
    *(f"{name}_price" for name in PRICE_FIELDS),
    "volume",
    "fetched_at",
)


class LandedFile(NamedTuple):
    key: str
    run_date: date
    records: list[dict] | None


def parse_records(body: str) -> list[dict] | None:
    try:
        parsed = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


def files(objects: list[dict], dataset: str) -> Iterator[LandedFile]:
    key_patterns = {
        "stocks": r"raw/stocks/[^/]+/(.{10})\.json",
        "combined": r"raw/combined/(.{10})_all_stocks_\d+\.json",
    }
    for item in objects:
        if match := re.fullmatch(key_patterns[dataset], item["object_key"]):
            yield LandedFile(
                item["object_key"],
                date.fromisoformat(match[1]),
                parse_records(item["body"]),
            )


def kind(value) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {Decimal: "double", str: "string", bool: "boolean"}.get(
        type(value), "nested"
    )


def parse_decimal(value) -> Decimal | None:
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    return (
        Decimal(value) if is_numeric_string or type(value) in (int, Decimal) else None
    )


def cast_field(field: str, value):
    """Cast `value` to its target column type, returning None if it is invalid or out of range."""
    if field == "symbol":
        return value if len(value) <= 10 else None
    if field in ("date", "fetched_at"):
        try:
            return (date if field == "date" else datetime).fromisoformat(value)
        except ValueError:
            return None
    number = parse_decimal(value)
    if number is None:
        return None
    if field == "volume":
        return (
            int(number)
            if number == int(number) and -(2**63) <= number < 2**63
            else None
        )
    return (
        number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if abs(number) < Decimal("999999.99995")
        else None
    )


def first_unfit(record: dict) -> str | None:
    return next(
        (
            f
            for f in FIELDS
            if record.get(f) is not None and cast_field(f, record[f]) is None
        ),
        None,
    )


def loaded_rows(file: LandedFile) -> list[dict]:
    return [
        {
            c: None if record.get(f) is None else cast_field(f, record[f])
            for c, f in zip(COLUMNS, FIELDS, strict=True)
        }
        for record in file.records or []
        if not first_unfit(record)
    ]


def expected_rejects(objects: list[dict], dataset: str) -> list[dict]:
    return [
        {
            "object_key": file.key,
            "record_no": position,
            "run_date": file.run_date,
            "bad_field": field,
        }
        for file in files(objects, dataset)
        for position, field in (
            [(0, "*")]
            if file.records is None
            else enumerate(map(first_unfit, file.records), 1)
        )
        if field
    ]


def ledger(objects: list[dict]) -> list[dict]:
    ledger_rows = []
    for file in files(objects, "stocks"):
        rows = loaded_rows(file)
        close_prices = [
            row["close_price"] for row in rows if row["close_price"] is not None
        ]
        ledger_rows.append(
            {
                "object_key": file.key,
                "run_date": file.run_date,
                "readable": file.records is not None,
                "rows_loaded": len(rows),
                "rows_rejected": len(file.records or []) - len(rows),
                "last_date": max(
                    filter(None, (row["price_date"] for row in rows)), default=None
                ),
                "close_sum": sum(close_prices) if close_prices else None,
            }
        )
    return ledger_rows


def combined(objects: list[dict]) -> list[dict]:
    def cast_to_double(value) -> float | None:
        return None if parse_decimal(value) is None else float(parse_decimal(value))

    return [
        {
            "run_date": file.run_date,
            "file_symbol": file.key.split("/")[2],
            "symbol": record.get("symbol"),
            "date_text": record.get("date"),
            **{
                f"{name}_price": cast_to_double(record.get(name))
                for name in PRICE_FIELDS
            },
            "volume": cast_to_double(record.get("volume")),
            "fetched_text": record.get("fetched_at"),
        }
        for file in files(objects, "stocks")
        for record in file.records or []
    ]


def history(objects: list[dict]) -> list[dict]:
    order_by = (
        "run_date",
        "fetched_at",
        "close_price",
        "volume",
        "open_price",
        "high_price",
        "low_price",
    )
    rows_by_key = defaultdict(list)
    for file in files(objects, "stocks"):
        for row in loaded_rows(file):
            if row["symbol"] is not None and row["price_date"]:
                symbol = row["symbol"].strip(" ").upper()
                rows_by_key[symbol, row["price_date"]].append(
                    row | {"symbol": symbol, "run_date": file.run_date}
                )
    return [
        max(
            rows,
            key=lambda row: [(row[name] is not None, row[name]) for name in order_by],
        )
        | {"runs_seen": len({row["run_date"] for row in rows})}
        for rows in rows_by_key.values()
    ]


def expected_catalog(objects: list[dict]) -> list[dict]:
    occurrences_by_field = defaultdict(list)
    for dataset in ("stocks", "combined"):
        for file in files(objects, dataset):
            for record in file.records or []:
                for field, value in record.items():
                    occurrences_by_field[dataset, field].append((file, value))
    catalog_rows = []
    for (dataset, field), occurrences in occurrences_by_field.items():
        type_counts = Counter(
            kind(value) for _, value in occurrences if value is not None
        ) or Counter(["unknown"])
        widened_type = (
            "double" if set(type_counts) == {"bigint", "double"} else "string"
        )
        catalog_rows.append(
            {
                "dataset": dataset,
                "field": field,
                "detected_type": (
                    next(iter(type_counts)) if len(type_counts) == 1 else widened_type
                ),
                "usual_type": max(sorted(type_counts), key=type_counts.get),
                "file_count": len({file.key for file, _ in occurrences}),
                "record_count": len(occurrences),
                "null_count": sum(value is None for _, value in occurrences),
                "first_run": min(file.run_date for file, _ in occurrences),
                "last_run": max(file.run_date for file, _ in occurrences),
            }
        )
    return catalog_rows


def expected_schema_drift(objects: list[dict]) -> list[dict]:
    schema = (
        dict.fromkeys(FIELDS, {"string"})
        | dict.fromkeys(PRICE_FIELDS, {"bigint", "double"})
        | {"volume": {"bigint"}}
    )
    counts = Counter()
    for item in objects:
        key, records = item["object_key"], parse_records(item["body"])
        if not (key.startswith("raw/") and key.endswith(".json")):
            continue
        if records is None:
            counts[key, "*", "unreadable"] = None
        for record in records or []:
            counts.update(
                (key, field, "missing") for field in schema.keys() - record.keys()
            )
            counts.update(
                (key, field, "extra") for field in record.keys() - schema.keys()
            )
            non_null_fields = [
                field for field in schema if record.get(field) is not None
            ]
            counts.update(
                (key, field, "retyped")
                for field in non_null_fields
                if kind(record[field]) not in schema[field]
            )
    return [
        {"object_key": key, "field": field, "problem": problem, "record_count": count}
        for (key, field, problem), count in counts.items()
    ]


def expected_reconciliation(objects: list[dict]) -> list[dict]:
    counts_by_key = defaultdict(lambda: {"stocks": Counter(), "combined": Counter()})
    for dataset in ("stocks", "combined"):
        for file in files(objects, dataset):
            for record in file.records or []:
                values = map(record.get, FIELDS)
                normalized = tuple(
                    (
                        repr(value)
                        if parse_decimal(value) is None
                        else parse_decimal(value)
                    )
                    for value in values
                )
                counts_by_key[file.run_date, record.get("symbol")][dataset][
                    normalized
                ] += 1
    reconciliation_rows = []
    for (run_date, symbol), dataset_counts in counts_by_key.items():
        stocks_counts = dataset_counts["stocks"]
        combined_counts = dataset_counts["combined"]
        match_status = "equal" if stocks_counts == combined_counts else "different"
        reconciliation_rows.append(
            {
                "run_date": run_date,
                "symbol": symbol,
                "stocks_records": stocks_counts.total(),
                "combined_records": combined_counts.total(),
                "only_stocks": (stocks_counts - combined_counts).total(),
                "only_combined": (combined_counts - stocks_counts).total(),
                "status": (
                    "no_combined"
                    if not combined_counts
                    else "no_stocks" if not stocks_counts else match_status
                ),
            }
        )
    return reconciliation_rows
