"""Tests for loading and auditing landed JSON files."""

from datetime import date, datetime

import pytest

from barhouse.landing import load, queries, rebuild
from barhouse.sources.landing_folder import read_landing_folder
from barhouse.sources.tables import read_table
from barhouse.storage.objects import write_objects
from barhouse.streaming.queries import stream_load_files
from tests.support import plain_landing
from tests.support.frames import (
    assert_same_rows,
    bar,
    collect_dicts,
    inject_commit_failures,
    create_table_df,
    read_rows,
)
from tests.support.odd_market import make_landed_file, record

FIRST_RUN = date(2025, 6, 3)
SECOND_RUN = date(2025, 6, 4)


@pytest.fixture
def landing_dir(tmp_path):
    (tmp_path / "landing/raw/combined").mkdir(parents=True)
    return tmp_path / "landing"


def write_landing_file(landing_dir, filename: str, *records: str) -> None:
    (landing_dir / "raw/combined" / filename).write_text(f"[{','.join(records)}]")


def read_symbols(warehouse, spec) -> list[str]:
    return sorted(row.symbol for row in warehouse.table(spec).read().collect())


@pytest.mark.parametrize(
    ("query", "plain_version"),
    [
        (queries.combine_symbol_files, plain_landing.combined),
        (queries.history_from_landing, plain_landing.history),
        (stream_load_files, plain_landing.ledger),
    ],
)
def test_query_matches_plain_python(spark, data_dir, query, plain_version):
    assert_same_rows(
        query(spark, data_dir), plain_version(read_rows(data_dir, "landed_files"))
    )


def test_rejects_report_first_invalid_field_and_preserve_content(spark, data_dir):
    objects = read_rows(data_dir, "landed_files")
    rejects_df = queries.load_rejects(spark, data_dir)
    assert_same_rows(
        rejects_df.drop("detail"), plain_landing.expected_rejects(objects, "combined")
    )

    bodies_by_key = {item["object_key"]: item["body"] for item in objects}
    for reject in rejects_df.collect():
        body = bodies_by_key[reject.object_key]
        if reject.record_no == 0:
            assert reject.detail == body
        else:
            assert plain_landing.parse_records(f"[{reject.detail}]") == [
                plain_landing.parse_records(body)[reject.record_no - 1]
            ]


def test_load_overwrites_raw_prices_and_retains_earlier_rejects(warehouse, landing_dir):
    write_landing_file(
        landing_dir,
        "2025-06-03_all_stocks_0.json",
        record(symbol='"OLD"'),
        record(volume="1.5"),
    )
    write_landing_file(
        landing_dir,
        "2025-06-04_all_stocks_0.json",
        record(symbol='"NEW"'),
        record(open="true"),
    )

    load.load_landing_folder(warehouse, str(landing_dir), FIRST_RUN)
    assert read_symbols(warehouse, load.RAW_PRICES) == ["OLD"]
    load.load_landing_folder(warehouse, str(landing_dir))
    assert read_symbols(warehouse, load.RAW_PRICES) == ["NEW"]

    quarantined_rows = (
        warehouse.table(load.LOAD_REJECTS)
        .read()
        .select("run_date", "bad_field")
        .collect()
    )
    assert sorted(quarantined_rows) == [(FIRST_RUN, "volume"), (SECOND_RUN, "open")]


def test_failed_load_preserves_existing_rows(warehouse, landing_dir):
    write_landing_file(
        landing_dir, "2025-06-03_all_stocks_0.json", record(symbol='"OLD"')
    )
    load.load_landing_folder(warehouse, str(landing_dir))

    with pytest.raises(FileNotFoundError, match="2025-06-04"):
        load.load_landing_folder(warehouse, str(landing_dir), SECOND_RUN)
    write_landing_file(
        landing_dir, "2025-06-04_all_stocks_0.json", record(symbol='"NEW"')
    )
    with pytest.raises(OSError, match="storage lost"):
        load.load_landing_folder(
            inject_commit_failures(warehouse, "raw_prices", OSError("storage lost")),
            str(landing_dir),
        )

    assert read_symbols(warehouse, load.RAW_PRICES) == ["OLD"]


def test_timestamps_with_timezone_load_as_utc(warehouse, landing_dir):
    timestamps = [
        '"2025-06-03T06:00:00Z"',
        '"2025-06-03T08:00:00+02:00"',
        '"2025-06-03 06:00"',
    ]
    write_landing_file(
        landing_dir,
        "2025-06-03_all_stocks_0.json",
        *(record(fetched_at=timestamp) for timestamp in timestamps),
    )
    load.load_landing_folder(warehouse, str(landing_dir))
    loaded_rows = collect_dicts(warehouse.table(load.RAW_PRICES).read())
    assert [row["fetched_at"] for row in loaded_rows] == [datetime(2025, 6, 3, 6)] * 3


def test_row_counts_are_verified_per_symbol(spark):
    source_df = create_table_df(
        spark, "raw_prices", [bar("ACE", 0), bar(None, 0), bar(None, 1)]
    )
    load.verify_counts(source_df, source_df)
    with pytest.raises(load.RowCountMismatchError, match="2 symbols"):
        load.verify_counts(
            source_df,
            create_table_df(
                spark, "raw_prices", [bar("ACE", 0), bar("ACE", 1), bar(None, 1)]
            ),
        )


def test_recombining_overwrites_only_input_run_dates(spark, warehouse):
    def combine_files(*objects):
        rebuild.combine_symbol_files(
            warehouse, create_table_df(spark, "landed_files", list(objects))
        )

    combine_files(
        make_landed_file("raw/stocks/ACE/2025-06-03.json", [record()]),
        make_landed_file("raw/stocks/BOLT/2025-06-04.json", [record(symbol='"BOLT"')]),
    )
    combine_files(make_landed_file("raw/stocks/BOLT/2025-06-04.json", "[{"))

    assert read_symbols(warehouse, rebuild.RECOMBINED) == ["ACE"]
    unreadable_files = warehouse.table(rebuild.UNREADABLE_FILES).read().collect()
    assert [row.object_key for row in unreadable_files] == [
        "raw/stocks/BOLT/2025-06-04.json"
    ]


def test_history_rebuild_quarantines_rejected_records(spark, warehouse, odd_dir):
    rebuild.rebuild_history_from_landing(
        warehouse, read_table(spark, odd_dir, "landed_files")
    )
    quarantined_df = warehouse.table(rebuild.SYMBOL_FILE_REJECTS).read().drop("detail")
    assert_same_rows(
        quarantined_df,
        plain_landing.expected_rejects(read_rows(odd_dir, "landed_files"), "stocks"),
    )


def test_loads_combined_file_without_chunk_number_and_ignores_unmatched_filenames(
    warehouse, landing_dir
):
    write_landing_file(
        landing_dir, "2025-06-03_all_stocks.json", record(symbol='"WHOLE"')
    )
    for unmatched_filename in (
        "2025-06-03_all_stocks_old.json",
        "2025-06-04_all_stocks_1x.json",
        "2025-06-05_all_stocks.json.tmp",
    ):
        write_landing_file(landing_dir, unmatched_filename, record(symbol='"STRAY"'))
    load.load_landing_folder(warehouse, str(landing_dir))
    assert read_symbols(warehouse, load.RAW_PRICES) == ["WHOLE"]


def test_object_round_trip_preserves_keys_and_bodies(spark, odd_dir, tmp_path):
    objects = [
        *read_rows(odd_dir, "landed_files"),
        make_landed_file("raw/stocks/A+B %20/2025-06-03.json", "[]"),
    ]
    folder = str(tmp_path / "raw" / "zone (1)+")
    write_objects(create_table_df(spark, "landed_files", objects), folder)

    expected = {
        item["object_key"]: item["body"]
        for item in objects
        if item["object_key"].startswith("raw/")
    }
    assert (
        dict(read_landing_folder(spark, folder).select("object_key", "body").collect())
        == expected
    )


def test_write_objects_rejects_path_traversal_and_non_empty_folder(spark, tmp_path):
    objects_df = create_table_df(
        spark, "landed_files", [make_landed_file("../outside.json", "[]")]
    )
    with pytest.raises(Exception, match="leads out of its folder"):
        write_objects(objects_df, str(tmp_path / "restored"))
    assert not (tmp_path / "outside.json").exists()

    (tmp_path / "in_use.json").touch()
    with pytest.raises(FileExistsError):
        write_objects(objects_df, str(tmp_path))
