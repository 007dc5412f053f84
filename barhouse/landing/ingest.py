"""Land API responses as raw JSON, and report the outcome of every call."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.landing.zone import LandingZone
from barhouse.operators.bars import BAR_VALUES, get_max_row_per_key
from barhouse.operators.joins import with_group_aggregates
from barhouse.operators.tasks import get_parallelism
from barhouse.sources.records import PRICE_FIELDS
from barhouse.sources.responses import (
    PRICE_KEYS,
    VOLUME_KEY,
    parse_responses,
    parse_series,
)
from barhouse.sources.tables import SCHEMAS, collect_run_dates, repartition_if_small
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

QUARANTINED_RESPONSES = TableSpec(
    "quarantine/responses", f"{SCHEMAS['api_responses']}, outcome STRING", ("run_date",)
)
INGEST_REPORT = TableSpec(
    "reports/ingest",
    "run_date DATE, symbol STRING, response_id BIGINT, outcome STRING, bars_landed BIGINT, skipped BOOLEAN",
    ("run_date",),
)

# A response without a series means the API declined the request. Other failures need manual review.
MALFORMED = "outcome NOT IN ('ok', 'no_series')"

RESPONSES_PER_TASK = 2000

_API_CALL_KEYS = ["run_date", "symbol"]


def ingest(
    warehouse: Warehouse, responses: DataFrame, run_date: date | None = None
) -> None:
    """Land the bars of one run, or of every run in `responses`, as per-symbol and combined files.

    The latest valid response is used for each symbol. Malformed responses are quarantined, and
    the report records which symbols were skipped. Only the run dates being ingested are overwritten.
    """
    run_dates = [run_date] if run_date else collect_run_dates(responses)
    responses = (
        _filter_and_repartition_run(responses, run_date)
        if run_date
        else repartition_if_small(responses)
    )
    # Keep only the output JSON for valid responses and the original body for malformed ones.
    is_ok = F.col("outcome") == "ok"
    body = F.when(is_ok, F.to_json(F.transform("bars", _to_landing_record))).when(
        F.expr(MALFORMED), F.col("body")
    )
    with_iso_time = responses.withColumn(
        "iso_time", F.translate(F.col("fetched_at").cast("STRING"), " ", "T")
    )
    parsed = materialise(
        parse_responses(with_iso_time).withColumn("body", body).drop("bars", "iso_time")
    )
    symbol_files = get_max_row_per_key(
        parsed.filter(is_ok), _API_CALL_KEYS, ["fetched_at", "response_id", "body"]
    )
    malformed = parsed.filter(MALFORMED).dropDuplicates(["response_id"])
    warehouse.together(
        lambda: LandingZone(warehouse).replace(symbol_files, run_dates),
        lambda: warehouse.table(QUARANTINED_RESPONSES).replace_partitions(
            malformed, run_dates
        ),
        lambda: warehouse.table(INGEST_REPORT).replace_partitions(
            _to_report(parsed), run_dates
        ),
    )


def read_landed_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars of all landed runs from the combined JSON."""
    records = (
        LandingZone(warehouse)
        .records()
        .withColumnsRenamed({"date": "date_text", **PRICE_FIELDS})
    )
    return records.select(
        *_API_CALL_KEYS,
        "date_text",
        *BAR_VALUES,
        F.col("fetched_at").cast("TIMESTAMP_NTZ"),
    )


def build_ingest_report(responses: DataFrame) -> DataFrame:
    """Report the response used and its bar count per run and symbol, or the latest response if it was skipped."""
    return _to_report(parse_responses(repartition_if_small(responses)))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each call's outcome, whether its run `used` it, and whether its symbol was skipped in that run."""
    parsed = parse_responses(repartition_if_small(responses))
    calls = materialise(
        parsed.select(
            "response_id", *_API_CALL_KEYS, "fetched_at", "outcome", "entries"
        ).distinct()
    )
    sort_key = F.struct("fetched_at", "response_id")
    with_latest_ok = with_group_aggregates(
        calls,
        _API_CALL_KEYS,
        "response_id",
        best=(F.max, F.when(F.col("outcome") == "ok", sort_key)),
    )
    return with_latest_ok.select(
        "response_id",
        *_API_CALL_KEYS,
        "outcome",
        "entries",
        F.equal_null("best", sort_key).alias("used"),
        F.isnull("best").alias("symbol_skipped"),
    )


def preview_responses(responses: DataFrame, days: int = 3) -> DataFrame:
    """Return each response's top `days` entries by descending date key, with raw, unvalidated values."""
    fields = PRICE_KEYS | {"volume": VOLUME_KEY}

    def to_preview_row(entry: Column, date_key: Column, index: Column) -> Column:
        text_columns = [
            entry[key].alias(f"{name}_text") for name, key in fields.items()
        ]
        return F.struct(
            (index + 1).alias("position"),
            "symbol",
            date_key.alias("date_text"),
            *text_columns,
        )

    def get_latest_rows(series: Column) -> Column:
        latest_keys = F.slice(F.sort_array(F.map_keys(series), asc=False), 1, days)
        return F.transform(
            latest_keys,
            lambda date_key, index: to_preview_row(series[date_key], date_key, index),
        )

    return (
        repartition_if_small(responses)
        .select("response_id", F.inline(parse_series(get_latest_rows)))
        .distinct()
    )


def _filter_and_repartition_run(responses: DataFrame, run_date: date) -> DataFrame:
    """Select one run's responses and repartition evenly, since their clustering in the log limits parsing parallelism."""
    run_responses = responses.filter(F.col("run_date") == run_date)
    parallelism = get_parallelism(run_responses.sparkSession)
    task_waves = max(
        ceil(run_responses.count() / (parallelism * RESPONSES_PER_TASK)), 1
    )
    return run_responses.repartition(task_waves * parallelism)


def _to_report(parsed: DataFrame) -> DataFrame:
    """Report the latest valid response per run and symbol, falling back to the latest of any outcome."""
    flagged = parsed.withColumn("usable", F.col("outcome") == "ok")
    selected = get_max_row_per_key(
        flagged,
        _API_CALL_KEYS,
        ["usable", "fetched_at", "response_id", "outcome", "entries"],
    )
    report_exprs = ("IF(usable, entries, 0) AS bars_landed", "NOT usable AS skipped")
    return selected.selectExpr(*_API_CALL_KEYS, "response_id", "outcome", *report_exprs)


def _to_landing_record(bar: Column) -> Column:
    """Map a parsed bar to the landing JSON schema."""
    return F.struct(
        "symbol",
        bar["date_text"].alias("date"),
        *(bar[column].alias(field) for field, column in PRICE_FIELDS.items()),
        bar["volume"].alias("volume"),
        F.col("iso_time").alias("fetched_at"),
    )
