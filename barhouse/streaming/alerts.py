"""Monitor the fetch feed for data quality violations, close price revisions and price breakouts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barhouse.functions.windows import by_date_desc
from barhouse.history.merge import with_month
from barhouse.models.summary import TRADING_DAYS_PER_YEAR
from barhouse.operators.bars import BAR_KEY, deduplicate_daily_bars, filter_valid_rows
from barhouse.quality.rules import (
    CLOSE_IN_RANGE,
    HAS_DATE,
    HAS_SYMBOL,
    HIGH_GE_LOW,
    OPEN_POSITIVE,
)
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse
from barhouse.streaming.feed import (
    append_idempotently,
    deduplicate_batch,
    for_each_batch,
    log_spec,
    merge_idempotently,
)

LATE_AFTER_SECONDS = 3600
REVISION_RATIO = Decimal("1.005")

CHECKED_RECORDS = log_spec("ledgers/checked_records", "record_id BIGINT, run_date DATE")
HOURLY_QUALITY = TableSpec(
    "reports/hourly_quality",
    """hour_start TIMESTAMP_NTZ, records BIGINT, null_keys BIGINT, bad_prices BIGINT, bad_ranges BIGINT,
    failing BIGINT, alert BOOLEAN, late BIGINT, max_delay_seconds BIGINT""",
)

REPORTED_CLOSES = log_spec("ledgers/reported_closes", "record_id BIGINT, run_date DATE")
# Alerts are rare and form a partition of the per-key state table: one commit updates both, and readers prune the rest.
CLOSE_REVISIONS = TableSpec(
    "close_revisions",
    """symbol STRING, price_date DATE, reports BIGINT, min_close DECIMAL(10,4), max_close DECIMAL(10,4),
    first_close DECIMAL(10,4), first_fetched_at TIMESTAMP_NTZ, latest_close DECIMAL(10,4),
    latest_fetched_at TIMESTAMP_NTZ, reverted BOOLEAN, bar_month INT, alert BOOLEAN""",
    ("bar_month", "alert"),
    bucketed=True,
)

YEAR_RANGES = TableSpec(
    "year_ranges",
    "symbol STRING, range_end DATE, range_low DECIMAL(10,4), range_high DECIMAL(10,4)",
)
BREAKOUT_ALERTS = TableSpec(
    "breakout_alerts",
    """symbol STRING, price_date DATE, kind STRING, close_price DECIMAL(10,4), bound DECIMAL(10,4),
    fetched_at TIMESTAMP_NTZ, bar_month INT""",
    ("bar_month",),
    bucketed=True,
)

# Maps each hourly metric to the SQL predicate for the records it counts.
_HOURLY_COUNTS = {
    "records": "true",
    "null_keys": "null_key",
    "bad_prices": "bad_price",
    "bad_ranges": "bad_range",
    "failing": "null_key OR bad_price OR bad_range",
    "late": f"delay_seconds > {LATE_AFTER_SECONDS}",
}


def monitor_quality(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Count invalid and late-arriving records per fetch hour, deduplicated by record ID."""
    ledger = warehouse.table(CHECKED_RECORDS)
    report_table = warehouse.table(HOURLY_QUALITY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_batch(ledger, batch_df, batch_id, "record_id")
        hourly_df = deduplicated_df.groupBy("hour_start").agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in _HOURLY_COUNTS.items()
            ),
            F.floor(F.max("delay_seconds")).cast("BIGINT").alias("max_delay_seconds"),
        )
        warehouse.together(
            lambda: append_idempotently(ledger, deduplicated_df, batch_id),
            lambda: merge_idempotently(
                report_table,
                hourly_df,
                batch_id,
                ["hour_start"],
                _aggregate_hourly_quality,
            ),
        )

    checks_df = fetched.select(
        "record_id",
        "run_date",
        F.window("fetched_at", "1 hour")["start"].alias("hour_start"),
        (HAS_SYMBOL.broken() | HAS_DATE.broken()).alias("null_key"),
        (OPEN_POSITIVE.broken() | CLOSE_IN_RANGE.broken()).alias("bad_price"),
        HIGH_GE_LOW.broken().alias("bad_range"),
        (F.col("loaded_at") - F.col("fetched_at"))
        .cast("DECIMAL(18,6)")
        .alias("delay_seconds"),
    )
    return for_each_batch(warehouse, "monitor_quality", checks_df, process_batch)


def watch_revisions(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Track the close prices reported for each bar, and flag bars where they differ by more than 0.5%."""
    ledger = warehouse.table(REPORTED_CLOSES)
    revisions_table = warehouse.table(CLOSE_REVISIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_batch(ledger, batch_df, batch_id, "record_id")
        reports_df = deduplicated_df.select(
            *BAR_KEY,
            F.lit(1).alias("reports"),
            *(
                F.col("close_price").alias(name)
                for name in ("min_close", "max_close", "first_close", "latest_close")
            ),
            *(
                F.col("fetched_at").alias(name)
                for name in ("first_fetched_at", "latest_fetched_at")
            ),
        )
        warehouse.together(
            lambda: append_idempotently(ledger, deduplicated_df, batch_id),
            lambda: merge_idempotently(
                revisions_table,
                with_month(reports_df),
                batch_id,
                BAR_KEY,
                _aggregate_close_reports,
            ),
        )

    closes_df = filter_valid_rows(fetched).select(
        "record_id", "run_date", *BAR_KEY, "close_price", "fetched_at"
    )
    return for_each_batch(warehouse, "watch_revisions", closes_df, process_batch)


def initialise_year_ranges(warehouse: Warehouse, raw: DataFrame) -> None:
    """Store each symbol's price range over its latest 252 bars. Ranges are never recomputed, even after a restart."""
    ranges_table = warehouse.table(YEAR_RANGES)
    if not ranges_table.exists():
        ranges_table.replace(
            deduplicate_daily_bars(raw)
            .withColumn("recency", F.row_number().over(by_date_desc()))
            .filter(F.col("recency") <= TRADING_DAYS_PER_YEAR)
            .groupBy("symbol")
            .agg(
                F.max("price_date").alias("range_end"),
                F.min("low_price").alias("range_low"),
                F.max("high_price").alias("range_high"),
            )
        )


def watch_breakouts(warehouse: Warehouse, fetched: DataFrame) -> DataStreamWriter:
    """Alert on later closes outside the fixed 52-week range, keeping the earliest per symbol, date and direction."""
    ranges_table = warehouse.table(YEAR_RANGES)
    if not ranges_table.exists():
        raise FileNotFoundError("Fix the 52-week ranges before watching for breakouts.")
    close = F.col("close_price")
    high = F.col("range_high")
    low = F.col("range_low")
    breached_bounds = F.create_map(
        F.lit("HIGH"),
        F.when(close > high, high),
        F.lit("LOW"),
        F.when(close < low, low),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Deduplicate closes before the join, since a symbol may be polled all day.
        closes_df = batch_df.groupBy(*BAR_KEY, "close_price").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        breakouts_df = (
            closes_df.join(ranges_table.read(), "symbol")
            .filter("price_date > range_end")
            .select(
                *closes_df.columns, F.explode(breached_bounds).alias("kind", "bound")
            )
            .filter("bound IS NOT NULL")
        )
        warehouse.table(BREAKOUT_ALERTS).upsert(
            with_month(breakouts_df), [*BAR_KEY, "kind"], _get_earliest_breakouts
        )

    valid_df = filter_valid_rows(fetched).select(*BAR_KEY, "close_price", "fetched_at")
    return for_each_batch(warehouse, "watch_breakouts", valid_df, process_batch)


def _aggregate_hourly_quality(
    hours: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _HOURLY_COUNTS]
    return (
        hours.groupBy(*keys)
        .agg(
            *totals, F.max("max_delay_seconds").alias("max_delay_seconds"), *aggregates
        )
        .withColumn("alert", F.col("failing") > 0)
    )


def _aggregate_close_reports(
    reports: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    aggregated_df = (
        reports.groupBy(*keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.min("min_close").alias("min_close"),
            F.max("max_close").alias("max_close"),
            F.min(F.struct("first_fetched_at", "first_close")).alias("first"),
            F.max(F.struct("latest_fetched_at", "latest_close")).alias("latest"),
            *aggregates,
        )
        .select("*", "first.*", "latest.*")
        .drop("first", "latest")
    )
    flags = {
        "reverted": F.col("first_close") == F.col("latest_close"),
        "alert": F.col("max_close") > F.col("min_close") * REVISION_RATIO,
    }
    return aggregated_df.withColumns(flags)


def _get_earliest_breakouts(
    breakouts: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    earliest = F.min(F.struct("fetched_at", "close_price", "bound")).alias("earliest")
    return (
        breakouts.groupBy(*keys)
        .agg(earliest, *aggregates)
        .select("*", "earliest.*")
        .drop("earliest")
    )
