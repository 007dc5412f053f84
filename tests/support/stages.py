"""Helpers for capturing and inspecting Spark physical plans."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_symbol_partition_counts(plan: str) -> list[int]:
    """Return the explicit partition count of each repartition keyed only on `symbol`."""
    return list(
        map(
            int,
            re.findall(
                r"hashpartitioning\(symbol#\d+, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        )
    )


def find_upstream_shuffles_or_scans(plan: str, operator_pattern: str) -> list[str]:
    """Return the nearest upstream shuffle or scan for each plan operator matching `operator_pattern`."""
    source_pattern = re.compile(r"\b(Exchange|FileScan|Scan|Range) .*")
    return [
        source_pattern.search(plan, match.end())[0]
        for match in re.finditer(operator_pattern, plan)
    ]


def capture_scan_locations(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run `action` and return the scanned locations, each listed once per SQL execution that reads it."""
    sc = spark.sparkContext
    job_description = uuid4().hex
    sc.setJobDescription(job_description)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        action()
    finally:
        sc.setJobDescription(None)
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
    plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]
    return [
        location
        for plan in plans
        for location in set(re.findall(r"Location: .*", plan))
    ]


def capture_write_plans(
    monkeypatch, action: Callable[[], object], table: str
) -> list[str]:
    """Run `action` and return the physical plan of each DataFrame it writes to `table`."""
    plans, original_save = [], DataFrameWriter.save

    def capture_and_save(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        if f"/{table}/data/" in path:
            plans.append(get_query_plan(writer._df))
        original_save(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", capture_and_save)
        action()
    return plans
