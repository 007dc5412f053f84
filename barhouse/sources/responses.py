"""Read and parse market data API responses. Each call returns one JSON body with a daily time series."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.json_values import (
    INTEGER,
    ISO_DAY,
    PLAIN_DECIMAL,
    parse_json_strict,
    strict_cast,
    with_column_evaluated_once,
)
from barhouse.operators.bars import BAR_VALUES
from barhouse.storage.objects import read_objects

# JSON keys for the daily time series and the fields of each entry.
SERIES_KEY = "Time Series (Daily)"
PRICE_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_KEY = "5. volume"

# A compact response contains a symbol's latest 100 bars; a full response contains its entire history.
COMPACT_BARS = 100

_ENTRY_FIELDS = [f"`{key}`: STRING" for key in (*PRICE_KEYS.values(), VOLUME_KEY)]
BODY_SCHEMA = f"STRUCT<`{SERIES_KEY}`: MAP<STRING, STRUCT<{', '.join(_ENTRY_FIELDS)}>>>"

# Matches an entry field whose value is an unquoted JSON number.
_UNQUOTED_FIELD_PATTERN = (
    r'("\d\. [a-z]++"\s*+:\s*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)

_RESPONSE_KEY_PATTERN = rf"\A({ISO_DAY})/([^/]+)\.json\z"


def read_response_folder(spark: SparkSession, response_dir: str) -> DataFrame:
    """Read responses saved as RUN_DATE/SYMBOL.json as `api_responses` rows, ignoring other files.

    `fetched_at` is the file's modification time, or midnight on the run date if the file is empty.
    """
    run_date = F.regexp_extract("object_key", _RESPONSE_KEY_PATTERN, 1).try_cast("DATE")
    responses_df = read_objects(spark, response_dir, stream_large=False).select(
        F.xxhash64("object_key", "landed_at").alias("response_id"),
        run_date.alias("run_date"),
        F.regexp_extract("object_key", _RESPONSE_KEY_PATTERN, 2).alias("symbol"),
        F.coalesce("landed_at", run_date.cast("TIMESTAMP_NTZ")).alias("fetched_at"),
        "body",
    )
    return responses_df.filter("run_date IS NOT NULL")


def parse_series(transform: Callable[[Column], Column]) -> Column:
    """Parse the response body and apply `transform` to its time series, a map from date to entry.

    Returns null unless the body is a single JSON object. `transform` receives null if the series is missing.
    """
    # Quote numbers to preserve their original text. Otherwise parsing turns 77.0 into 77 and 1e3 into 1000.
    quoted_body = F.regexp_replace("body", _UNQUOTED_FIELD_PATTERN, '$1"$2"')
    return parse_json_strict(
        quoted_body,
        BODY_SCHEMA,
        lambda body: F.when(body.isNotNull(), transform(body[SERIES_KEY])),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response, adding `outcome`, the `entries` count and `bars` (null unless the outcome is ok).

    The other outcomes are no_body, not_object, no_series (such as a rate limit message) and bad_entry.
    A single invalid entry rejects the whole response. Malformed bodies never fail the job.
    """
    bars = parse_series(
        lambda series: F.coalesce(
            F.transform(F.map_entries(series), _parse_bar), F.array()
        )
    )
    entry_count = F.zeroifnull(F.array_size("bars")).cast("BIGINT")
    outcome = (
        F.when(F.isnull("body") | ~F.col("body").rlike(r"\S"), "no_body")
        .when(F.isnull("bars"), "not_object")
        .when(entry_count == 0, "no_series")
        .when(F.exists("bars", _has_null_value), "bad_entry")
        .otherwise("ok")
    )
    return (
        with_column_evaluated_once(responses_df, "bars", bars)
        .withColumns({"entries": entry_count, "outcome": outcome})
        .withColumn("bars", F.when(F.col("outcome") == "ok", F.col("bars")))
    )


def _parse_bar(entry: Column) -> Column:
    """Convert a time series map entry to a bar struct. Invalid numeric fields become null."""
    fields = entry["value"]
    prices = [
        strict_cast(fields[key], PLAIN_DECIMAL, "DOUBLE").alias(f"{name}_price")
        for name, key in PRICE_KEYS.items()
    ]
    volume = strict_cast(fields[VOLUME_KEY], INTEGER, "BIGINT")
    return F.struct(entry["key"].alias("date_text"), *prices, volume.alias("volume"))


def _has_null_value(bar: Column) -> Column:
    return reduce(or_, (bar[field].isNull() for field in BAR_VALUES))
