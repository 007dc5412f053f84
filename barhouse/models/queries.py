"""Model queries over a directory of input tables. Queries that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.models.build import (
    build_models,
    report_model_tests,
    run_model_tests,
    register_staging_view,
)
from barhouse.models.declared import STRICT_TESTS, read_declarations
from barhouse.models.performance import MART_PERFORMANCE, symbol_performance
from barhouse.models.publish import list_published, publish
from barhouse.models.staging import stage
from barhouse.models.summary import MART_SUMMARY, daily_summary
from barhouse.operators.bars import filter_invalid_rows
from barhouse.sources.tables import read_table
from barhouse.storage.warehouse import Warehouse


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the raw prices.

    The view, shared by both marts, drops invalid rows, normalises symbols and adds the daily price change.
    """
    warehouse = Warehouse.scratch(spark)
    return register_staging_view(warehouse, _create_raw_view(warehouse, data_dir))


def stg_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows rejected by staging, each with its first rejection reason.

    Rejected and staged rows together account for the whole raw table.
    """
    return filter_invalid_rows(read_table(spark, data_dir, "raw_prices"))


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary mart and return it.

    Each staged row gets 7- and 30-row moving averages of the close, and a 252-row rolling high and low.
    """
    staged_df = stage(read_table(spark, data_dir, "raw_prices"))
    return Warehouse.scratch(spark).store(MART_SUMMARY, daily_summary(staged_df))


def mart_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the performance mart and return it sorted by average close, descending.

    Each symbol gets its trading days, price range, averages, up and down days, and win rate.
    """
    staged_df = stage(read_table(spark, data_dir, "raw_prices"))
    performance_df = Warehouse.scratch(spark).store(
        MART_PERFORMANCE, symbol_performance(staged_df)
    )
    return performance_df.orderBy(F.desc("avg_close_price"), "symbol")


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and both marts, and return the model test report.

    The tests run against the stored models and raise on a null key or duplicate symbol.
    """
    warehouse = Warehouse.scratch(spark)
    raw_table = _create_raw_view(warehouse, data_dir)
    build_models(warehouse, raw_table)
    return run_model_tests(warehouse, raw_table)


def declared_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report the result of every strict test, without raising on failures.

    In addition to the keys, the tests check for weekdays, trading sessions, watchlist symbols and one row per bar.
    """
    warehouse = Warehouse.scratch(spark)
    raw_table = _create_raw_view(warehouse, data_dir)
    build_models(warehouse, raw_table)
    reference_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("watchlist", "market_sessions")
    }
    return report_model_tests(
        warehouse, raw_table, read_declarations(STRICT_TESTS), **reference_tables
    )


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw table and the models, and list their columns from a new session.

    This shows what a downstream job sees given only the warehouse location.
    """
    warehouse = Warehouse.scratch(spark)
    publish(warehouse, read_table(spark, data_dir, "raw_prices"))
    return list_published(spark, warehouse.root)


def _create_raw_view(warehouse: Warehouse, data_dir: str) -> str:
    view_name = f"{warehouse.view_prefix}raw_prices"
    read_table(warehouse.spark, data_dir, "raw_prices").createOrReplaceTempView(
        view_name
    )
    return view_name
