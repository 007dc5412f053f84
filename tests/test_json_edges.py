"""Tests for JSON edge cases: oversized, empty and malformed input. The malformed payloads are synthetic."""

import json

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from barhouse.functions import json_values
from barhouse.landing import load
from barhouse.landing.ingest import response_outcomes, preview_responses
from barhouse.storage import objects
from tests.support.frames import create_table_df
from tests.support.odd_market import entry, record, make_response_body, response

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('"\\]},é😀'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab"), children, max_size=3),
)


@pytest.fixture
def combined(tmp_path):
    (tmp_path / "zone/raw/combined").mkdir(parents=True)
    return tmp_path / "zone/raw/combined"


def test_empty_file_is_quarantined_and_filename_with_invalid_date_is_ignored(
    warehouse, combined
):
    (combined / "2025-06-03_all_stocks_0.json").touch()
    (combined / "2025-13-45_all_stocks_0.json").write_text(f"[{record()}]")
    load.load_landing_folder(warehouse, str(combined.parents[1]))
    rejects = warehouse.table(load.LOAD_REJECTS).read().drop("run_date").collect()
    assert rejects == [("raw/combined/2025-06-03_all_stocks_0.json", 0, "*", "")]


def test_rejected_record_preserves_raw_json(warehouse, combined):
    raw_json = '{"volume": 77.50,\n  "close":1e999, "symbol" : "ACE"}'
    (combined / "2025-06-03_all_stocks_0.json").write_text(f"[ {raw_json} ]")
    load.load_landing_folder(warehouse, str(combined.parents[1]))
    assert warehouse.table(load.LOAD_REJECTS).read().first().detail == raw_json


def test_response_with_trailing_content_is_rejected(spark):
    valid_body = make_response_body({"2025-05-30": entry()})
    suffixes = ["", '],"closed":true} junk', '],"x":[1', ',"x"] junk', ',"x":1', "]"]
    responses_df = create_table_df(
        spark,
        "api_responses",
        [response(n, "ACE", valid_body + suffix) for n, suffix in enumerate(suffixes)],
    )
    outcomes = [
        row.outcome
        for row in response_outcomes(responses_df).orderBy("response_id").collect()
    ]
    assert outcomes == ["ok"] + ["not_object"] * 5


def test_unquoted_numbers_are_previewed_and_validated_verbatim(spark):
    cases = [
        ("12.3400", "500", "ok"),
        ("1e3", "500", "bad_entry"),
        ("12", "77.0", "bad_entry"),
    ]
    template = make_response_body({"2025-05-30": entry("CLOSE", volume="VOLUME")})
    bodies = [
        template.replace('"CLOSE"', close).replace('"VOLUME"', volume)
        for close, volume, _ in cases
    ]
    responses_df = create_table_df(
        spark,
        "api_responses",
        [response(n, "ACE", body) for n, body in enumerate(bodies)],
    )
    actual_df = (
        preview_responses(responses_df)
        .join(response_outcomes(responses_df), "response_id")
        .orderBy("response_id")
    )
    assert actual_df.select("close_text", "volume_text", "outcome").collect() == cases


def test_unparseable_response_over_size_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(json_values, "MAX_JSON_BYTES", 10)
    with pytest.raises(PySparkException, match="more than 10 bytes"):
        response_outcomes(
            create_table_df(
                spark, "api_responses", [response(1, "ACE", '{"cut off": "')]
            )
        )
