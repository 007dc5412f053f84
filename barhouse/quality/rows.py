"""Row-level checks, used to quarantine invalid rows and to track feed quality across runs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.bars import is_not_true
from barhouse.quality.rules import (
    NO_FUTURE_DATES,
    FULL_SUITE,
    NO_UNEXPECTED_ZERO_VOLUME,
    get_row_checks,
)
from barhouse.sources.tables import SCHEMAS, get_latest_load_date
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

CLEAN_PRICES = TableSpec("clean_prices", SCHEMAS["raw_prices"])
QUARANTINED_PRICES = TableSpec(
    "quarantine/prices", f"{SCHEMAS['raw_prices']}, failed_checks STRING"
)


def with_failed_checks(
    raw: DataFrame, watchlist: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add `failed_checks`: the ids of the checks that a row fails, such as "3,9", or "" for none."""
    # Only zero-volume rows need the watchlist join, so the rest of the table is never shuffled.
    exempt_symbols = watchlist.filter("zero_volume_ok").select(
        "symbol", "zero_volume_ok"
    )
    zero_volume_rows = raw.filter("volume = 0").join(exempt_symbols, "symbol", "left")
    all_rows = raw.filter("volume <> 0 OR volume IS NULL").unionByName(
        zero_volume_rows, allowMissingColumns=True
    )

    violations = {
        check: check.broken() for check in get_row_checks(FULL_SUITE).values()
    }
    violations[NO_UNEXPECTED_ZERO_VOLUME] = (F.col("volume") == 0) & is_not_true(
        "zero_volume_ok"
    )
    violations[NO_FUTURE_DATES] = F.col("price_date") > F.lit(
        as_of or get_latest_load_date(raw)
    )
    failed_ids = [
        F.when(violations[check], str(check_id))
        for check_id, check in FULL_SUITE.items()
        if check in violations
    ]
    return all_rows.select(
        *raw.columns, F.concat_ws(",", *failed_ids).alias("failed_checks")
    )


def quarantine_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    watchlist: DataFrame,
    as_of: date | None = None,
) -> None:
    """Overwrite the clean and quarantine tables, writing each raw row to exactly one of them."""
    checked_rows = materialise(with_failed_checks(raw, watchlist, as_of))
    warehouse.together(
        lambda: warehouse.table(CLEAN_PRICES).replace(
            checked_rows.filter("failed_checks = ''")
        ),
        lambda: warehouse.table(QUARANTINED_PRICES).replace(
            checked_rows.filter("failed_checks <> ''")
        ),
    )


def summarise_checks_by_run(fetched: DataFrame) -> DataFrame:
    """Return the violation count and rate per run and row-level check, and flag newly failing checks.

    A record that was delivered several times is counted once.
    """
    checks = get_row_checks(FULL_SUITE)
    # Reduce each record to an id and a bitmask of failed checks before the deduplication shuffle.
    violation_mask = sum(
        check.broken().cast("INT") * (1 << check_id)
        for check_id, check in checks.items()
    )
    counts_by_mask = (
        fetched.withColumn("broken", violation_mask)
        .select(
            "record_id",
            "run_date",
            "broken",
            F.when(F.col("broken") > 0, F.col("symbol")).alias("symbol"),
        )
        .distinct()
        .groupBy("run_date", "broken", "symbol")
        .count()
    )

    is_violation = F.getbit("broken", "check_id") == 1
    counts_by_check = (
        counts_by_mask.withColumn("check_id", F.explode(F.lit(list(checks))))
        .groupBy("run_date", "check_id")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(is_violation, F.col("count")).otherwise(0)).alias(
                "violations"
            ),
            F.count_distinct(F.when(is_violation, F.col("symbol"))).alias(
                "symbols_affected"
            ),
        )
    )
    return (
        counts_by_check.withColumn(
            "violation_rate", F.col("violations") / F.col("records")
        )
        .withColumn(
            "previous_rate",
            F.lag("violation_rate").over(
                Window.partitionBy("check_id").orderBy("run_date")
            ),
        )
        .withColumn(
            "newly_failing",
            (F.col("violations") > 0) & F.col("previous_rate").eqNullSafe(0),
        )
    )
