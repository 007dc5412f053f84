"""Tests that landed JSON is stored under deterministic object keys and is directly readable by other jobs."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PythonException

from barhouse.landing import load, queries, zone
from barhouse.landing.ingest import ingest
from barhouse.landing.zone import LandingZone, encode_symbol_folder
from barhouse.sources.responses import parse_responses
from tests.support.frames import create_table_df
from tests.support.odd_market import RUN_DATES, entry, make_response_body, response


def create_api_responses_df(spark, *symbols: str):
    body = make_response_body({"2025-06-02": entry()})
    return create_table_df(
        spark,
        "api_responses",
        [response(n, symbol, body, RUN_DATES[0]) for n, symbol in enumerate(symbols)],
    )


def test_symbol_folder_encoding_round_trips():
    folders_by_symbol = {
        "BRK-b.QX": "BRK-b.QX",
        "^IDX": "%5EIDX",
        "NSE:A/B": "NSE%3AA%2FB",
        "..": "%2E.",
        "_É%": "%5F%C3%89%25",
    }
    assert {
        symbol: encode_symbol_folder(symbol) for symbol in folders_by_symbol
    } == folders_by_symbol
    assert (
        list(map(unquote, folders_by_symbol.values())) == list(folders_by_symbol)
        and encode_symbol_folder("") == "%"
    )


def test_smaller_rerun_leaves_no_stale_records_for_either_loader(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(zone, "CHUNK_CHARACTERS", 1)
    location = LandingZone(warehouse).location
    ingest(warehouse, create_api_responses_df(spark, "A", "B", "^IDX"))
    assert (
        len([file for file in Path(location, "raw").rglob("*") if file.is_file()]) == 6
    )

    ingest(warehouse, create_api_responses_df(spark, "^IDX"))
    for loader in (
        load.load_landed_run,
        lambda target: load.load_landing_folder(target, location),
    ):
        loader(warehouse)
        assert warehouse.table(load.RAW_PRICES).read().select("symbol").collect() == [
            ("^IDX",)
        ]
        assert warehouse.table(load.LOAD_REJECTS).read().isEmpty()


def test_invalid_object_key_error_names_symbol_and_blocks_load(spark, warehouse):
    with pytest.raises(PythonException, match="symbol 'LLLL"):
        ingest(warehouse, create_api_responses_df(spark, "ACE", "L" * 300))
    with pytest.raises(FileNotFoundError, match="not finished"):
        load.load_landed_run(warehouse, RUN_DATES[0], allow_empty=True)


def test_run_in_single_log_partition_is_parsed_across_all_cores(
    spark, warehouse, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_ids = []

    def capture_partitions_and_parse(responses_df):
        partition_ids.extend(
            responses_df.selectExpr("spark_partition_id()").distinct().collect()
        )
        return parse_responses(responses_df)

    monkeypatch.setattr(
        "barhouse.landing.ingest.parse_responses", capture_partitions_and_parse
    )
    target_run_df = create_api_responses_df(
        spark, *(f"S{number}" for number in range(2 * num_cores))
    )
    later_run_df = create_table_df(
        spark,
        "api_responses",
        [response(-n, "ACE", "{}", RUN_DATES[1]) for n in range(1, 4 * num_cores)],
    )
    target_run_df.coalesce(1).write.parquet(f"{warehouse.root}/log")
    later_run_df.repartition(2 * num_cores - 1).write.parquet(
        f"{warehouse.root}/log", "append"
    )

    ingest(warehouse, spark.read.parquet(f"{warehouse.root}/log"), RUN_DATES[0])
    assert len(partition_ids) == num_cores
    assert LandingZone(warehouse).records().count() == 2 * num_cores
