"""Column-level data tests for the models, declared in a TOML file such as `declarations/strict.toml`.

    not_null           one failure per row where the column is null
    unique             one failure per duplicated value; "a,b" specifies a composite key
    accepted_values    one failure per distinct value outside the allowed list
    relationships      one failure per row with no match in the referenced "table.column"

The last three ignore rows with a null in a tested column. Values are compared exactly as stored.
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.tasks import exceeds_parallelism, repartition_by_row_count

KEY_TESTS = files("barhouse.models") / "declarations" / "keys.toml"
STRICT_TESTS = files("barhouse.models") / "declarations" / "strict.toml"

# Expected argument type for each supported test.
_TEST_ARGUMENT_TYPES = {
    "not_null": type(None),
    "unique": type(None),
    "accepted_values": list,
    "relationships": str,
}


class BadDeclaration(ValueError):
    """Raised when a declaration references an unknown model, column or test, or is otherwise malformed."""


@dataclass(frozen=True)
class ModelTestDeclaration:
    """A data test declared on a model column, with its optional `argument`."""

    model: str
    column_name: str
    test: str
    argument: list | str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the columns under test."""
        return [column.strip() for column in self.column_name.split(",")]

    def __str__(self) -> str:
        return f"{self.test}({self.model}.{self.column_name})"


def read_declarations(file: Traversable) -> list[ModelTestDeclaration]:
    """Parse test declarations from a TOML file with one section per model and a list of tests per column."""
    try:
        return [
            ModelTestDeclaration(model, column, name, argument)
            for model, columns in tomllib.loads(
                file.read_text(encoding="utf-8")
            ).items()
            for column, tests in columns.items()
            for test in tests
            for name, argument in (
                {test: None} if isinstance(test, str) else test
            ).items()
        ]
    except (tomllib.TOMLDecodeError, AttributeError, TypeError) as error:
        raise BadDeclaration(
            f"{file} does not list tests by model and column: {error}"
        ) from error


def evaluate_tests(
    tests: Sequence[ModelTestDeclaration],
    models: Mapping[str, DataFrame],
    reference_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one result row per test, validating all declarations before any test runs.

    Relationship tests may reference `models` or `reference_tables`.
    """
    tables = {**reference_tables, **models}
    if not tests or len(set(map(str, tests))) < len(tests):
        raise BadDeclaration("Declare at least one test, and none twice.")
    for test in tests:
        _validate_declaration(test, models, tables)

    results = [
        _evaluate_distinct_values(test, tables)
        for test in tests
        if test.test != "not_null"
    ]
    for model, df in models.items():
        # Evaluate all of a model's not_null tests in a single scan.
        not_null_tests = [
            test for test in tests if (test.model, test.test) == (model, "not_null")
        ]
        structs = [
            _build_result_struct(
                test, F.count("*"), F.count_if(F.isnull(*test.columns))
            )
            for test in not_null_tests
        ]
        results += (
            [df.agg(F.array(*structs).alias("results")).select(F.inline("results"))]
            if not_null_tests
            else []
        )
    return reduce(DataFrame.unionByName, results)


def _validate_declaration(
    test: ModelTestDeclaration,
    models: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
) -> None:
    if test.model not in models or not set(test.columns) <= set(
        models[test.model].columns
    ):
        raise BadDeclaration(f"{test}: there is no such model or column.")
    too_many_columns = len(test.columns) > 1 and test.test != "unique"
    if too_many_columns or not isinstance(
        test.argument, _TEST_ARGUMENT_TYPES.get(test.test, ())
    ):
        raise BadDeclaration(
            f"{test}: there is no such test, or it takes other arguments."
        )
    if test.test == "relationships":
        table, _, column = test.argument.partition(".")
        if table not in tables or column not in tables[table].columns:
            raise BadDeclaration(f"{test}: there is no column {test.argument}.")


def _evaluate_distinct_values(
    test: ModelTestDeclaration, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate the test once per distinct value, so frequent values do not become hot keys."""
    value_counts_df = _count_occurrences(tables[test.model], test.columns)
    value = F.col(test.columns[0])
    occurrences = F.col("occurrences")
    if test.test == "unique":
        failures = (occurrences > 1).cast("BIGINT")
    elif test.test == "accepted_values":
        failures = (~value.isin(test.argument)).cast("BIGINT")
    else:
        table, _, column = test.argument.partition(".")
        reference_df = tables[table].select(F.col(column).alias("known_value"))
        reference_keys_df = _count_occurrences(reference_df, reference_df.columns).drop(
            "occurrences"
        )
        value_counts_df = value_counts_df.join(
            reference_keys_df, value == F.col("known_value"), "left"
        )
        failures = F.when(F.isnull("known_value"), occurrences)
    all_non_null = reduce(
        lambda acc, column: acc & F.isnotnull(column), test.columns, F.lit(True)
    )
    result = _build_result_struct(
        test,
        F.zeroifnull(F.sum(occurrences)),
        F.zeroifnull(F.sum(F.when(all_non_null, failures))),
    )
    return value_counts_df.agg(result.alias("result")).select("result.*")


def _count_occurrences(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each distinct value of `columns` with its row count as `occurrences`.

    A task holds aggregation state for every value it counts, so high-cardinality input is aggregated in
    bounded partitions, in two stages: per input partition to keep hot keys distributed, then globally.
    """
    count_expr = F.count("*").alias("occurrences")
    row_count, distinct_count = df.agg(
        count_expr, F.approx_count_distinct(F.xxhash64(*columns))
    ).first()
    if not exceeds_parallelism(df.sparkSession, distinct_count):
        return df.groupBy(*columns).agg(count_expr)
    salted_df = df.select(*columns, F.spark_partition_id().alias("reading_task"))
    partials_df = (
        repartition_by_row_count(salted_df, row_count, *salted_df.columns)
        .groupBy(*salted_df.columns)
        .agg(count_expr)
    )
    return (
        repartition_by_row_count(partials_df, row_count, *columns)
        .groupBy(*columns)
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def _build_result_struct(
    test: ModelTestDeclaration, rows_tested: Column, failures: Column
) -> Column:
    return F.struct(
        F.lit(test.model).alias("model"),
        F.lit(test.column_name).alias("column_name"),
        F.lit(test.test).alias("test"),
        rows_tested.alias("rows_tested"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )
