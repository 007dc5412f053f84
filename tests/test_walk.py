"""Test that many small files are listed and read in few tasks, with results matching Spark's built-in reader."""

from pathlib import Path

from barhouse.landing.zone import LandingZone
from barhouse.operators.tasks import get_parallelism
from barhouse.sources.landing_folder import read_landing_folder
from barhouse.storage import objects
from tests.support.frames import assert_same_rows


def write_landing_files(zone: LandingZone, files: dict[str, str]) -> None:
    for key, text in files.items():
        path = Path(zone.location, "raw", key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_matches_spark_reader_for_empty_oversized_hidden_and_special_character_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(objects, "MAX_BODY_BYTES", 20)
    zone = LandingZone(warehouse)
    assert zone.objects().isEmpty()

    write_landing_files(
        zone,
        {
            "top": "é",
            "a/%5EB/1.json": "[]",
            "a/b +c/d/empty": "",
            "a/big": "x" * 21,
            "_a/b": "-",
            "a/.b": "-",
        },
    )
    assert_same_rows(zone.objects(), read_landing_folder(spark, zone.location))


def test_many_small_files_are_read_into_few_partitions(spark, warehouse):
    zone = LandingZone(warehouse)
    num_files = 400 * get_parallelism(spark)
    write_landing_files(
        zone, {f"stocks/S{i % 20}/{i}.json": "[]" for i in range(num_files)}
    )
    objects_df = zone.objects()
    assert objects_df.filter("body = '[]'").count() == num_files
    assert objects_df.rdd.getNumPartitions() <= 2 * get_parallelism(spark) + 2
