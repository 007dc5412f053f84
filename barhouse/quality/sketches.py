"""Approximate data profiling that uses bounded-size sketches to minimise shuffling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.windows import cumulative_frame
from barhouse.models.staging import safe_pct_change
from barhouse.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    filter_non_null_keys,
    normalise_symbol,
    filter_valid_rows,
)
from barhouse.sources.tables import run_date_array, collect_run_dates
from barhouse.storage.table import TableSpec
from barhouse.storage.warehouse import Warehouse

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14

RUN_SKETCHES = TableSpec(
    "run_sketches",
    "run_date DATE, row_count BIGINT, symbols BINARY, bars BINARY",
    ("run_date",),
)


def estimate_change_quantiles(raw_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate volume and percent change percentiles, per year and overall, with rank error up to 1/`accuracy`."""
    measures = {"volume": F.col("volume"), "pct_change": safe_pct_change()}
    measures_df = filter_valid_rows(raw_df).select(
        F.year("price_date").alias("year"),
        *(value.cast("DOUBLE").alias(name) for name, value in measures.items())
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    estimates_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        measures_df.rollup("year")
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            F.coalesce(F.col("year").cast("STRING"), F.lit("all")).alias("period"),
            F.inline("summaries"),
        )
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("period", "measure", "percentile", "n", "estimate")
    )


def profile_feed(fetched_df: DataFrame) -> DataFrame:
    """Compute the null count, min, max and approximate distinct count for each run and data column.

    Min and max use string length for symbols and days since the Unix epoch for dates.
    """
    numeric_exprs = {
        "symbol": F.length("symbol"),
        "price_date": F.unix_date("price_date"),
    }
    numeric_exprs |= {column: F.col(column) for column in BAR_VALUES}
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.min(numeric_expr).cast("DOUBLE").alias("min_value"),
            F.max(numeric_expr).cast("DOUBLE").alias("max_value"),
            F.hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_estimate"),
        )
        for column, numeric_expr in numeric_exprs.items()
    ]
    run_profiles_df = fetched_df.groupBy("run_date").agg(
        F.array(*profiles).alias("profiles")
    )
    return run_profiles_df.select("run_date", F.inline("profiles"))


def find_frequent_symbols(fetched_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols with at least `min_share` of a run's rows. Symbols just below that share may be included.

    The frequent-items sketch has an error below 4% of `min_share`, so a threshold at 90% of
    `min_share` gives no false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(2 / threshold)
    max_items_tracked = int(100 / min_share)
    top_symbols = F.call_function(
        "approx_top_k", normalise_symbol(), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        fetched_df.filter("symbol IS NOT NULL")
        .groupBy("run_date")
        .agg(F.count("*").alias("run_rows"), top_symbols.alias("frequent"))
        .select(
            "run_date",
            F.inline("frequent").alias("symbol", "rows_estimate"),
            "run_rows",
        )
        .filter(F.col("rows_estimate") >= threshold * F.col("run_rows"))
    )


def store_run_sketches(warehouse: Warehouse, fetched_df: DataFrame) -> None:
    """Write one row of sketches (a few kilobytes) per run in `fetched_df`, leaving other runs unchanged."""
    sketches_df = (
        filter_non_null_keys(fetched_df)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            _distinct_sketch("symbol").alias("symbols"),
            _distinct_sketch(F.struct(*BAR_KEY)).alias("bars"),
        )
    )
    warehouse.table(RUN_SKETCHES).replace_partitions(
        sketches_df, collect_run_dates(fetched_df)
    )


def estimate_run_range_coverage(sketches_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars for every range of runs, using only the run sketches."""
    ranges_df = sketches_df.withColumn(
        "first_run", F.explode(run_date_array(sketches_df))
    ).filter("first_run <= run_date")
    window = cumulative_frame(Window.partitionBy("first_run").orderBy("run_date"))
    return ranges_df.select(
        "first_run",
        F.col("run_date").alias("last_run"),
        F.sum("row_count").over(window).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols").over(window)).alias(
            "symbols_estimate"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("bars").over(window)).alias(
            "bars_estimate"
        ),
    )


def _distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first to support all data types and to count empty strings, which the sketch would ignore.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), HLL_BITS)
