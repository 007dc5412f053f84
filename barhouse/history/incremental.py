"""Incrementally updated marts over the price history.

Each refresh recomputes the rows for the affected symbols from the stored history rather than adding
to previous results. Refreshes are therefore idempotent and safe to retry after a failure at any
point, and superseded bars have no effect on the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.history.merge import (
    PRICE_HISTORY,
    merge_rows,
    find_pending_runs,
    filter_to_runs,
    compute_sizes_by_run,
    with_month,
)
from barhouse.models.performance import (
    MART_PERFORMANCE,
    PARTIAL_AGGREGATE_COLUMNS,
    build_performance_from_partials,
    tallies,
)
from barhouse.models.summary import (
    TREND_COLUMNS,
    TRADING_DAYS_PER_YEAR,
    with_bar_trends,
)
from barhouse.operators.bars import BAR_KEY, filter_valid_rows
from barhouse.operators.joins import broadcast_if_small
from barhouse.operators.tasks import repartition_by_row_count
from barhouse.sources.tables import PRICE_COLUMNS
from barhouse.storage.scratch import materialise
from barhouse.storage.table import TableSpec
from barhouse.storage.upserts import PartitionSizes
from barhouse.storage.warehouse import Warehouse

LIVE_SUMMARY = TableSpec(
    "live_summary",
    f"symbol STRING, price_date DATE, {PRICE_COLUMNS}, volume BIGINT, {TREND_COLUMNS}, bar_month INT",
    ("bar_month",),
    bucketed=True,
)
LIVE_PERFORMANCE = TableSpec(
    "live_performance", MART_PERFORMANCE.columns, bucketed=True
)
YEARLY_AGGREGATES = TableSpec(
    "yearly_tallies",
    f"{PARTIAL_AGGREGATE_COLUMNS}, price_year INT",
    ("price_year",),
    bucketed=True,
)
YEARS_BY_RUN = TableSpec(
    "years_by_run", "symbol STRING, price_year INT, run_date DATE", ("run_date",)
)

# Enough months to cover a trading year of bars for a symbol that trades on most days.
LOOKBACK_MONTHS = 13


def initialise_summary(warehouse: Warehouse) -> None:
    """Build the summary table from the stored history if it does not exist."""
    summary = warehouse.table(LIVE_SUMMARY)
    if not summary.exists():
        bars = warehouse.table(PRICE_HISTORY).read()
        summary.replace(_with_trends(bars, bars.count()))


def refresh_summary(warehouse: Warehouse, fetched: DataFrame, **notes) -> DataFrame:
    """Merge fetched rows into the history, and upsert new or changed summary rows.

    A correction also affects the rolling averages, highs and lows of up to 251 later bars. Returns
    the upserted rows with their `action`: inserted or updated.
    """
    merge_rows(warehouse, fetched)
    affected_symbols = broadcast_if_small(
        filter_valid_rows(fetched)
        .groupBy("symbol")
        .agg(F.min("price_date").alias("since"))
    )
    bars, counts = _read_bars_with_lookback(warehouse, affected_symbols)
    # Each bar to refresh produces one summary row, so the bar counts size both the window stage and the upsert.
    summary = warehouse.table(LIVE_SUMMARY)
    needs_refresh = F.isnotnull("bar_month")
    sizes = summary.part_sizes(counts, needs_refresh, weight=F.col("count"))
    recomputed = _with_trends(
        bars, sum(size.rows.total() for size in sizes.values())
    ).filter("price_date >= since")
    changes = summary.upsert(recomputed, BAR_KEY, sizes=sizes[True], **notes)
    action = F.when(F.col("is_new"), "inserted").otherwise("updated")
    return changes.withColumn("action", action).drop("bar_month", "is_new")


def refresh_summary_with_new_runs(warehouse: Warehouse, fetched: DataFrame) -> None:
    """Apply all pending runs to the summary in a single batch."""
    if runs := find_pending_runs(warehouse.table(LIVE_SUMMARY), fetched):
        refresh_summary(warehouse, filter_to_runs(runs, fetched), **runs[-1].notes)


def initialise_performance(warehouse: Warehouse) -> None:
    """Build the performance mart from the stored history if it does not exist."""
    mart = warehouse.table(LIVE_PERFORMANCE)
    if not mart.exists():
        bars = (
            warehouse.table(PRICE_HISTORY)
            .read()
            .withColumn("price_year", F.year("price_date"))
        )
        yearly_aggregates = tallies(bars, "symbol", "price_year")
        mart.replace(
            build_performance_from_partials(
                warehouse.store(YEARLY_AGGREGATES, yearly_aggregates)
            )
        )


def refresh_performance(
    warehouse: Warehouse,
    fetched: DataFrame,
    sizes: PartitionSizes | None = None,
    affected_years: DataFrame | None = None,
    **notes,
) -> None:
    """Merge fetched rows into the history, and upsert the performance rows of the affected symbols.

    Partial aggregates are stored per symbol and year, and only the affected ones are recomputed.
    If `sizes` and `affected_years` (symbol-year pairs) are provided, only the merge reads `fetched`.
    """
    merge_rows(warehouse, fetched, sizes)
    year = F.year("price_date").alias("price_year")
    affected = broadcast_if_small(
        _get_affected_years(fetched) if affected_years is None else affected_years
    )
    years = affected.agg(F.collect_set("price_year")).first()[0]
    buckets = warehouse.buckets_of(affected)
    history = warehouse.table(PRICE_HISTORY)
    yearly_aggregates = warehouse.table(YEARLY_AGGREGATES)
    bars = history.read(
        [month for month in history.partitions() if int(month) // 100 in years], buckets
    )
    # Aggregate before the join to avoid shuffling the bars when there are too many affected symbols to broadcast.
    recomputed = tallies(bars.select("*", year), *affected.columns).join(
        affected, affected.columns, "left_semi"
    )
    yearly_aggregates.upsert(materialise(recomputed), affected.columns)
    performance = build_performance_from_partials(
        yearly_aggregates.read(buckets=buckets).join(affected, "symbol", "left_semi")
    )
    warehouse.table(LIVE_PERFORMANCE).upsert(
        materialise(performance), ["symbol"], **notes
    )


def refresh_performance_by_run(warehouse: Warehouse, fetched: DataFrame) -> None:
    """Apply pending runs to the performance mart one at a time.

    Reading a single run may require a full scan, so the affected symbols and years are precomputed for all runs.
    """
    runs = find_pending_runs(warehouse.table(LIVE_PERFORMANCE), fetched)
    if not runs:
        return
    pending = filter_to_runs(runs, fetched)
    years_by_run = Warehouse.scratch(warehouse.spark).table(YEARS_BY_RUN)
    sizes = compute_sizes_by_run(warehouse, pending)
    years_by_run.replace(
        _get_affected_years(pending, "run_date").hint("rebalance", F.col("run_date"))
    )
    for run in runs:
        affected_years = years_by_run.read([run.run_date]).drop("run_date")
        refresh_performance(
            warehouse, run.rows, sizes[run.run_date], affected_years, **run.notes
        )


def _get_affected_years(fetched: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_valid_rows(fetched)
        .select(*keys, "symbol", F.year("price_date").alias("price_year"))
        .distinct()
    )


def _with_trends(bars: DataFrame, count: int) -> DataFrame:
    return with_bar_trends(repartition_by_row_count(bars, count, "symbol"))


def _read_bars_with_lookback(
    warehouse: Warehouse, affected_symbols: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read each affected symbol's bars from `since` onwards, plus at least the 251 prior bars its windows need.

    Older partitions are scanned only for symbols with too few bars in the lookback period.
    Returns the bars and their counts from `_count_bars_by_month`.
    """
    history = warehouse.table(PRICE_HISTORY)
    lookback_start = with_month(
        affected_symbols.agg(
            F.add_months(F.min("since"), -LOOKBACK_MONTHS).alias("price_date")
        )
    )
    first_month = lookback_start.first().bar_month
    months = history.partitions()
    older_months = [
        month for month in months if first_month is None or int(month) < first_month
    ]
    bars = history.read(
        {*months} - {*older_months}, warehouse.buckets_of(affected_symbols)
    ).join(affected_symbols, "symbol")
    counts = _count_bars_by_month(bars)
    if older_months:
        counts = materialise(counts)
        complete_symbols = counts.filter(
            F.isnull("bar_month") & (F.col("count") >= TRADING_DAYS_PER_YEAR - 1)
        )
        incomplete_symbols = broadcast_if_small(
            affected_symbols.join(complete_symbols, "symbol", "left_anti")
        )
        if not incomplete_symbols.isEmpty():
            older_bars = history.read(
                older_months, warehouse.buckets_of(incomplete_symbols)
            ).join(incomplete_symbols, "symbol")
            return bars.unionByName(older_bars), counts.unionByName(
                _count_bars_by_month(older_bars)
            )
    return bars, counts


def _count_bars_by_month(bars: DataFrame) -> DataFrame:
    """Count bars per symbol and `bar_month`, grouping all bars before `since` under a null month."""
    month = F.when(F.col("price_date") >= F.col("since"), F.col("bar_month"))
    return bars.groupBy("symbol", month.alias("bar_month")).count()
