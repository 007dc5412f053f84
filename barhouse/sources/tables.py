"""Input table schemas and readers. Each table is stored as `NAME.parquet`, either a file or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PRICE_COLUMNS = "open_price DECIMAL(10,4), high_price DECIMAL(10,4), low_price DECIMAL(10,4), close_price DECIMAL(10,4)"
BAR_COLUMNS = f"symbol STRING, price_date DATE, {PRICE_COLUMNS}, volume BIGINT, fetched_at TIMESTAMP_NTZ"

SCHEMAS = {
    "api_responses": "response_id BIGINT, run_date DATE, symbol STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "landed_files": "object_key STRING, landed_at TIMESTAMP_NTZ, body STRING",
    "fetched_bars": f"record_id BIGINT, run_date DATE, {BAR_COLUMNS}, loaded_at TIMESTAMP_NTZ",
    "raw_prices": f"{BAR_COLUMNS}, loaded_at TIMESTAMP_NTZ",
    "watchlist": "symbol STRING, zero_volume_ok BOOLEAN, sector STRING, industry_id BIGINT",
    "share_splits": "symbol STRING, split_date DATE, new_shares INT, old_shares INT",
    "market_sessions": "session_date DATE",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
}


@dataclass(frozen=True)
class InputTables:
    """An input directory with DataFrame overrides in `tables`. Accepted wherever a query takes a data directory."""

    folder: str
    tables: Mapping[str, DataFrame]

    def __str__(self) -> str:
        return self.folder


def table_path(data_dir: str | InputTables, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema declared for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str | InputTables, table_name: str
) -> DataFrame:
    """Read an input table from `data_dir`, using its DataFrame override if there is one."""
    if isinstance(data_dir, InputTables) and table_name in data_dir.tables:
        return data_dir.tables[table_name].to(StructType.fromDDL(SCHEMAS[table_name]))
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few report rows. Using Arrow avoids a Spark job on Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(ddl)), StructType.fromDDL(ddl)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has too few partitions to use all cores for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order. With at most one per day, the list stays small."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def run_date_array(df: DataFrame) -> Column:
    """Return the sorted distinct run dates as an array literal."""
    return F.lit(collect_run_dates(df)).cast("ARRAY<DATE>")


def get_latest_load_date(raw_df: DataFrame) -> date | None:
    """Return the latest load date, used as "today" so that results don't depend on the system clock."""
    return raw_df.agg(F.max("loaded_at").cast("DATE")).first()[0]
