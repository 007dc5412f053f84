"""Streaming ingestion: flatten API responses and load files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barhouse.sources.landed_files import dataset_files
from barhouse.sources.records import (
    FITS,
    REJECT_COLUMNS,
    REJECTED,
    WHOLE_FILE,
    typed_file_records,
)
from barhouse.sources.responses import parse_responses
from barhouse.sources.tables import BAR_COLUMNS, SCHEMAS, repartition_if_small
from barhouse.storage.scratch import materialise
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming.feed import (
    append_idempotently,
    deduplicate_batch,
    for_each_batch,
    log_spec,
)

BAR_LOG = log_spec(
    "bar_log",
    """response_id BIGINT, date_text STRING, run_date DATE, symbol STRING, open_price DOUBLE, high_price DOUBLE,
    low_price DOUBLE, close_price DOUBLE, volume BIGINT, fetched_at TIMESTAMP_NTZ""",
)
RESPONSE_LEDGER = log_spec(
    "ledgers/responses", "response_id BIGINT, run_date DATE, outcome STRING"
)
QUARANTINED_RESPONSES = log_spec(
    "quarantine/streamed_responses", f"{SCHEMAS['api_responses']}, outcome STRING"
)

LOADED_ROWS = log_spec(
    "loaded_rows", f"object_key STRING, run_date DATE, {BAR_COLUMNS}"
)
STREAMED_REJECTS = log_spec("quarantine/streamed_records", REJECT_COLUMNS)
FILE_LEDGER = log_spec(
    "ledgers/files",
    """object_key STRING, run_date DATE, readable BOOLEAN, rows_loaded BIGINT, rows_rejected BIGINT,
    last_date DATE, close_sum DECIMAL(20,4)""",
)


def log_responses(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Append bars exactly once per valid response, including retries. Quarantine the rest with their outcome."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = warehouse.table(RESPONSE_LEDGER)
        body_if_invalid = F.when(F.col("outcome") != "ok", F.col("body"))
        parsed_df = materialise(
            parse_responses(repartition_if_small(batch_df)).withColumn(
                "body", body_if_invalid
            )
        )
        deduplicated_df = deduplicate_batch(ledger, parsed_df, batch_id, "response_id")
        warehouse.together(
            lambda: append_idempotently(
                warehouse.table(BAR_LOG),
                deduplicated_df.select("*", F.inline("bars")),
                batch_id,
            ),
            lambda: append_idempotently(
                warehouse.table(QUARANTINED_RESPONSES),
                deduplicated_df.filter("outcome <> 'ok'"),
                batch_id,
            ),
            lambda: append_idempotently(ledger, deduplicated_df, batch_id),
        )

    return for_each_batch(warehouse, "log_responses", responses, process_batch)


def load_files(warehouse: Warehouse, objects: DataFrame) -> DataStreamWriter:
    """Append valid records from per-symbol files, quarantine the rest, and record load statistics for each file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = materialise(typed_file_records(repartition_if_small(batch_df)))
        is_valid = F.expr(FITS)
        file_stats_df = typed_df.groupBy("object_key", "run_date").agg(
            F.every(~F.col("bad_field").eqNullSafe(WHOLE_FILE)).alias("readable"),
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(F.col("is_record") & ~is_valid).alias("rows_rejected"),
            F.max(F.when(is_valid, F.col("price_date"))).alias("last_date"),
            F.sum(F.when(is_valid, F.col("close_price"))).alias("close_sum"),
        )
        warehouse.together(
            lambda: append_idempotently(
                warehouse.table(LOADED_ROWS), typed_df.filter(FITS), batch_id
            ),
            lambda: append_idempotently(
                warehouse.table(STREAMED_REJECTS), typed_df.filter(REJECTED), batch_id
            ),
            lambda: append_idempotently(
                warehouse.table(FILE_LEDGER), file_stats_df, batch_id
            ),
        )

    return for_each_batch(
        warehouse, "load_files", dataset_files(objects, "stocks"), process_batch
    )
