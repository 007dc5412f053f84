"""Test atomic table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from barhouse.storage.scratch import new_scratch_path, get_checkpoint_dir
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse
from tests.support.frames import inject_commit_failures, list_stored_files

SCORES_SPEC = TableSpec("scores", "name STRING, score INT, year INT", ("year",))


@pytest.fixture
def scores(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCORES_SPEC.columns)


@pytest.fixture
def table(warehouse, scores):
    scores_table = warehouse.table(SCORES_SPEC)
    scores_table.replace(
        scores(("a", 1, 2023), ("b", 2, 2024), ("c", 3, 2024)), source="first"
    )
    return scores_table


def names(df) -> str:
    return " ".join(sorted(f"{row.name}{row.score}" for row in df.collect()))


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    table = warehouse.table(SCORES_SPEC)
    assert not table.exists()
    assert table.read().dtypes == [
        ("name", "string"),
        ("score", "int"),
        ("year", "int"),
    ]
    assert table.read().isEmpty()


def test_replace_keeps_previous_versions_readable_and_deletes_no_files(
    warehouse, table, scores
):
    snapshot = table.read()
    original_files = list_stored_files(warehouse)
    table.replace(scores(("d", 4, 2025)))

    assert names(table.read()) == "d4"
    assert names(snapshot) == names(table.read(version=1)) == "a1 b2 c3"
    assert original_files < list_stored_files(warehouse)
    assert [
        Path(folder).name in snapshot.inputFiles()[0] for folder in table.superseded()
    ] == [True]


def test_upsert_rewrites_only_affected_partitions(table, scores):
    original_files = table.read([2023]).inputFiles()
    table.upsert(scores(("b", 9, 2024), ("d", 4, 2025)), ["name"], step=2)

    assert names(table.read()) == "a1 b9 c3 d4"
    assert table.read([2023]).inputFiles() == original_files
    assert table.partitions() == ["2023", "2024", "2025"]
    assert table.notes() == {"source": "first", "step": 2}


def test_replace_partitions_with_empty_input_clears_partition(table, scores):
    table.replace_partitions(scores(), [2024])
    assert names(table.read()) == "a1"


def test_failed_writes_leave_data_and_metadata_unchanged(warehouse, table, scores):
    new_df = scores(("d", 4, 2025))

    def fail_verification(_written):
        raise ValueError("refused")

    with pytest.raises(PySparkException, match="task died"):
        table.replace(
            new_df.selectExpr("name", "int(raise_error('task died')) AS score", "year"),
            source="second",
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(new_df, verify=fail_verification, source="second")
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(new_df, [2024], source="second")
    with pytest.raises(OSError, match="stopped"):
        inject_commit_failures(warehouse, SCORES_SPEC.name, OSError("stopped")).table(
            SCORES_SPEC
        ).replace(new_df, source="second")

    assert names(table.read()) == "a1 b2 c3"
    assert table.notes() == {"source": "first"}


def test_stale_writer_fails_without_overwriting_concurrent_commit(
    warehouse, table, scores
):
    def commit_concurrent_write(_written):
        warehouse.table(SCORES_SPEC).replace(scores(("fast", 1, 2025)))

    with pytest.raises(FileExistsError):
        table.replace(scores(("slow", 1, 2025)), verify=commit_concurrent_write)
    assert names(table.read()) == "fast1"


def test_concurrent_actions_finish_even_if_one_fails(warehouse):
    results = []
    with pytest.raises(ZeroDivisionError):
        warehouse.together(
            lambda: 1 / 0, lambda: results.append(warehouse.spark.range(3).count())
        )
    assert results == [3]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark)
    second = new_scratch_path(spark)
    assert first != second
    assert second.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_append_preserves_existing_files(table, scores):
    original_files = set(table.read().inputFiles())
    table.append(scores(("b", 9, 2024)), step=2)

    assert names(table.read([2024])) == "b2 b9 c3"
    assert original_files < set(table.read().inputFiles())
    assert table.partitions() == ["2023", "2024"]


def test_write_with_missing_column_is_rejected(table, scores):
    with pytest.raises(PySparkException, match="score"):
        table.replace(scores(("d", 4, 2025)).drop("score"))


def test_upsert_returns_changes_and_skips_unchanged_partitions(table, scores):
    original_files = table.read([2023]).inputFiles()
    changes = table.upsert(
        scores(("a", 1, 2023), ("b", None, 2024), ("d", 4, 2024)), ["name"]
    )
    assert sorted(changes.select("name", "is_new").collect()) == [
        ("b", False),
        ("d", True),
    ]
    assert table.read([2023]).inputFiles() == original_files


def test_free_space_deletes_only_files_written_by_current_run(
    spark, warehouse, table, scores
):
    previous_run_files = list_stored_files(warehouse)
    reopened = Warehouse(spark, warehouse.root).table(SCORES_SPEC)
    for score in range(3):
        reopened.replace(scores(("d", score, 2025)))
    reopened.free_space(keep_versions=2)

    assert [names(table.read(version=version)) for version in (1, 3, 4)] == [
        "a1 b2 c3",
        "d1",
        "d2",
    ]
    assert (
        previous_run_files < list_stored_files(warehouse)
        and len(table.superseded()) == 2
    )


def test_finds_latest_version_across_thousand_version_boundary(warehouse):
    folder = Path(warehouse.root, "record", "0000000")
    folder.mkdir(parents=True)
    (folder / "0000000999.json").write_text("{}")
    document = warehouse.document("record")
    document.save({"step": 1}, after=999)
    assert (list(document.versions()), document.load()) == ([1000, 999], {"step": 1})
