"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.crosscheck import load_crosscheck_sql
from barhouse.sources.tables import (
    ddl_to_arrow_schema,
    create_small_dataframe,
    table_path,
)

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    block component content copies count digest fingerprint kept lane license match node position rank region row
    row_key salt score secrets size slice taken target token_ids toxic
""".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    columns = ddl_to_arrow_schema(schema).names
    df = create_small_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in columns}
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over `columns` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def words(rng: Random, count: int) -> list[str]:
    """Generate `count` random words from a synthetic vocabulary of a few thousand."""
    syllables = "ba ke li mo nu ra se ti vo wu an er in ol us".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(Random(seed), count))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for view in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{table_path(data_dir, view)}'")
        return conn.sql(load_crosscheck_sql("llm", query_name)).to_arrow_table()
