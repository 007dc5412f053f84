"""Helpers for building small test tables and comparing results."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barhouse.crosscheck import load_crosscheck_sql
from barhouse.sources.tables import SCHEMAS, create_small_dataframe, table_path
from barhouse.storage.warehouse import Warehouse

BASE_DATE = date(2024, 1, 1)
BASE_TIMESTAMP = datetime(2025, 6, 2, 6)


def price(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def bar(symbol: str | None, day: date | int | None, close=10, **overrides) -> dict:
    """Build a valid raw price row, then apply `overrides`. An integer `day` is an offset from `BASE_DATE`, a Monday."""
    row = {
        "symbol": symbol,
        "price_date": BASE_DATE + timedelta(day) if isinstance(day, int) else day,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), close
        ),
        "volume": 1000,
        "fetched_at": BASE_TIMESTAMP,
        "loaded_at": BASE_TIMESTAMP + timedelta(hours=2),
    } | overrides
    return {
        name: price(value) if name.endswith("_price") else value
        for name, value in row.items()
    }


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table])


def write_rows(path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_crosscheck_sql(data_dir: str, package: str, query_name: str) -> pa.Table:
    """Run a cross-check query in DuckDB against the tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
                )
        return connection.sql(load_crosscheck_sql(package, query_name)).to_arrow_table()


def read_bars_by_symbol(data_dir: str) -> dict[str, list[dict]]:
    """Return the daily bars computed by DuckDB, grouped by symbol and sorted by date."""
    bars_by_symbol = defaultdict(list)
    for row in (
        run_crosscheck_sql(data_dir, "operators", "raw_bars")
        .sort_by("price_date")
        .to_pylist()
    ):
        bars_by_symbol[row["symbol"]].append(row)
    return bars_by_symbol


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-11,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floating-point columns are compared with a relative tolerance of 1e-9 plus the absolute `tolerance`.
    """
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, list):
        assert all(row.keys() == set(schema.names) for row in expected), schema.names
        expected = pa.Table.from_pylist(expected, schema)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(schema).sort_by(
        sort_keys
    )
    for field in schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=tolerance
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        else:
            matches = (
                [True]
                if left.equals(right)
                else [a == b for a, b in zip(left, right, strict=True)]
            )
        first_mismatch = int(np.argmin(matches)) if len(matches) else 0
        assert all(matches), (
            field.name,
            actual.slice(first_mismatch, 1).to_pylist(),
            expected.slice(first_mismatch, 1).to_pylist(),
        )


def inject_commit_failures(
    warehouse: Warehouse, table: str, error: Exception, commits: tuple[int, ...] = (1,)
) -> Warehouse:
    """Return a copy of `warehouse` that raises `error` on the given commit attempts (1-based) for `table`."""
    commit_attempts = []

    def before_commit(name: str) -> None:
        commit_attempts.append(name)
        if name == table and commit_attempts.count(table) in commits:
            raise error

    return replace(warehouse, before_commit=before_commit)


def list_stored_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))
