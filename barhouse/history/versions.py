"""Derive bar version history, a change feed and point-in-time metrics from the fetch log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.prices import mean_price, percentage, to_ticks
from barhouse.functions.windows import cumulative_frame
from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    DEDUP_ORDER_COLUMNS,
    get_max_row_per_key,
    filter_non_null_keys,
    filter_valid_rows,
)
from barhouse.operators.large_groups import (
    MAX_GROUP_ROWS,
    WindowRunner,
    run_skew_aware_windows,
)
from barhouse.operators.tasks import repartition_by_row_count
from barhouse.sources.tables import PRICE_COLUMNS, run_date_array
from barhouse.storage.table import TableSpec

BAR_VERSIONS = TableSpec(
    "bar_versions",
    f"""symbol STRING, price_date DATE, version INT, {PRICE_COLUMNS}, volume BIGINT,
    valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN, observations BIGINT""",
)


def bar_versions(fetched: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return every reported version of each bar with its validity interval (SCD Type 2).

    A version spans consecutive fetches with identical values, so reverting to earlier values starts
    a new one. A symbol polled all day has an unbounded number of fetches, so skewed keys with more
    than `max_group_rows` rows are processed in blocks.
    """

    def build_versions(df: DataFrame, runner: WindowRunner) -> DataFrame:
        observations = get_max_row_per_key(
            df, [*BAR_KEY, "fetched_at"], DEDUP_ORDER_COLUMNS[1:]
        )
        starts = runner.window(
            observations, ["fetched_at"], _mark_changes, before=1
        ).filter("changed")
        starts = starts.withColumnsRenamed(
            {"position": "first_seen", "group_rows": "all_seen"}
        )
        return runner.window(starts, ["fetched_at"], _close_versions, after=1)

    return run_skew_aware_windows(
        filter_non_null_keys(fetched), BAR_KEY, build_versions, max_group_rows
    ).select(
        *BAR_KEY,
        F.col("position").cast("INT").alias("version"),
        *BAR_VALUES,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "observations",
    )


def run_changes(fetched: DataFrame) -> DataFrame:
    """Return the bars that each run added, revised or dropped relative to the symbol's previous snapshot.

    Repeated polls are deduplicated first, so the windows process at most one row per symbol, date and run.
    """
    snapshots = get_max_row_per_key(
        filter_non_null_keys(fetched), [*BAR_KEY, "run_date"], DEDUP_ORDER_COLUMNS
    )
    old, new = F.col("old"), F.col("new")
    return (
        _compare_snapshots(
            repartition_by_row_count(snapshots, fetched.count(), "symbol")
        )
        .filter(F.isnotnull("previous_run") & ~old.eqNullSafe(new))
        .select(
            "symbol",
            "run_date",
            "price_date",
            "previous_run",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .otherwise("revised")
            .alias("change"),
            old["close_price"].alias("old_close"),
            new["close_price"].alias("new_close"),
            old["volume"].alias("old_volume"),
            new["volume"].alias("new_volume"),
        )
    )


def performance_as_known(fetched: DataFrame) -> DataFrame:
    """Return each symbol's metrics as of the end of every run date, using only the rows loaded by then.

    To avoid replicating the log for each date, every new or corrected bar contributes a delta to
    the totals, and running sums of those deltas give each date's metrics.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("known_on")
    running_totals = _compute_daily_deltas(fetched).select(
        "symbol",
        "known_on",
        F.lead("known_on").over(symbol_window).alias("next_change"),
        F.max("last_bar").over(cumulative_frame(symbol_window)).alias("last_bar"),
        *(
            F.sum(metric).over(cumulative_frame(symbol_window)).alias(metric)
            for metric in ("days", "close_ticks", "wins")
        ),
    )
    valid_from = F.col("known_on")
    valid_to = F.col("next_change")
    days = F.col("days")
    as_of_dates = F.filter(
        run_date_array(fetched),
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    return running_totals.select(
        F.explode(as_of_dates).alias("as_of"),
        "symbol",
        days.alias("total_trading_days"),
        F.col("last_bar.price_date").alias("last_date"),
        F.col("last_bar.close_price").alias("last_close"),
        mean_price(F.col("close_ticks"), days).alias("avg_close_price"),
        percentage(F.col("wins"), days).alias("win_rate_pct"),
    )


def _mark_changes(
    observations: DataFrame, window: WindowSpec, _keys: Sequence[str]
) -> DataFrame:
    values = F.struct(*BAR_VALUES)
    return observations.withColumn(
        "changed", ~values.eqNullSafe(F.lag(values).over(window))
    )


def _close_versions(
    starts: DataFrame, window: WindowSpec, _keys: Sequence[str]
) -> DataFrame:
    next_start = F.coalesce(F.lead("first_seen").over(window), F.col("all_seen") + 1)
    end_columns = {
        "valid_to": F.lead("fetched_at").over(window),
        "observations": next_start - F.col("first_seen"),
    }
    return starts.withColumns(end_columns)


def _compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Pair each date's `old` and `new` values across a symbol's consecutive runs, with null for a missing bar."""
    preceding_window = Window.partitionBy("symbol").rangeBetween(
        Window.unboundedPreceding, -1
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("run_date")
    bar = F.col("bar")
    with_adjacent_runs = snapshots.withColumns(
        {"bar": F.struct(*BAR_VALUES), "run_day": F.unix_date("run_date")}
    ).select(
        *BAR_KEY,
        "run_date",
        bar,
        F.max("run_date").over(preceding_window.orderBy("run_day")).alias("run_before"),
        F.min("run_date")
        .over(preceding_window.orderBy(F.desc("run_day")))
        .alias("run_after"),
        F.lag("run_date").over(bar_window).alias("reported_before"),
        F.lead("run_date").over(bar_window).alias("reported_after"),
        F.lag(bar).over(bar_window).alias("bar_before"),
    )
    # Each row yields a comparison for its own run, plus a deletion if the symbol's next run lacks the date.
    current_run_diff = F.struct(
        F.col("run_date"),
        F.col("run_before").alias("previous_run"),
        F.when(
            F.col("reported_before") == F.col("run_before"), F.col("bar_before")
        ).alias("old"),
        bar.alias("new"),
    )
    next_run_diff = F.struct(
        F.col("run_after").alias("run_date"),
        F.col("run_date").alias("previous_run"),
        F.when(~F.equal_null("reported_after", "run_after"), bar).alias("old"),
        F.lit(None).alias("new"),
    )
    return with_adjacent_runs.select(
        *BAR_KEY, F.inline(F.array(current_run_diff, next_run_diff))
    )


def _compute_daily_deltas(fetched: DataFrame) -> DataFrame:
    """Compute the `days`, `close_ticks` and `wins` deltas and the latest affected bar per symbol and load date."""
    order_columns = DEDUP_ORDER_COLUMNS[: DEDUP_ORDER_COLUMNS.index("open_price") + 1]
    valid_rows = filter_valid_rows(fetched).withColumn(
        "known_on", F.col("loaded_at").cast("DATE")
    )
    deduplicated = get_max_row_per_key(
        valid_rows, [*BAR_KEY, "known_on"], order_columns
    )

    bar_window = Window.partitionBy(*BAR_KEY).orderBy("known_on")
    metrics = {
        "days": F.lit(1),
        "close_ticks": to_ticks("bar.close_price"),
        "wins": F.when(F.col("bar.close_price") > F.col("bar.open_price"), 1).otherwise(
            0
        ),
    }
    return (
        repartition_by_row_count(
            deduplicated.repartition("symbol"), fetched.count(), "symbol"
        )
        .withColumn(
            "bar",
            F.max(F.struct("price_date", *order_columns)).over(
                cumulative_frame(bar_window)
            ),
        )
        .withColumns(
            {
                name: metric - F.lag(metric, 1, 0).over(bar_window)
                for name, metric in metrics.items()
            }
        )
        .groupBy("symbol", "known_on")
        .agg(
            F.max("bar").alias("last_bar"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
