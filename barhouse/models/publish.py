"""Publish the raw table and models under stable names, so downstream jobs need only the warehouse location."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.landing.load import RAW_PRICES
from barhouse.models.build import build_models, register_staging_view
from barhouse.models.performance import MART_PERFORMANCE
from barhouse.models.staging import STAGING_MODEL
from barhouse.models.summary import MART_SUMMARY
from barhouse.storage.warehouse import Warehouse

PUBLISHED_TABLES = (RAW_PRICES, MART_SUMMARY, MART_PERFORMANCE)


def publish(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite the raw table with `raw_df` as is, and build the models without a data quality gate."""
    warehouse.table(RAW_PRICES).replace(raw_df, run_date=None)
    build_models(warehouse, warehouse.expose(RAW_PRICES))


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Register temp views for the raw table, the staging model and the marts, skipping missing tables.

    Each view resolves its table's current version at query time. It therefore reflects later loads
    and builds from any session or process, and never exposes overwritten rows or uncommitted writes.
    """
    warehouse = Warehouse(spark, location)
    for spec in filter(warehouse.holds, PUBLISHED_TABLES):
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {spec.name} AS {warehouse.table(spec).as_sql()}"
        )
        if spec == RAW_PRICES:
            register_staging_view(warehouse, spec.name)
    return warehouse


def list_published(spark: SparkSession, location: str) -> DataFrame:
    """List each published column's position, data type, row count and null count, as read from a new session."""
    session = spark.newSession()
    warehouse = open_warehouse(session, location)
    table_paths = {
        spec.name: warehouse.table(spec).location for spec in PUBLISHED_TABLES
    } | {STAGING_MODEL: None}
    column_profiles = [
        _profile_columns(session.table(name), name, path)
        for name, path in table_paths.items()
    ]
    return spark.createDataFrame(
        reduce(DataFrame.unionByName, column_profiles).toArrow()
    )


def _profile_columns(df: DataFrame, table_name: str, location: str | None) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("table" if location else "view").alias("kind"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.lit(location).cast("STRING").alias("location"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))
