"""Adjust prices for share splits, and reconcile announced splits with observed prices."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import price_ratio
from barhouse.functions.windows import lead_bars, lag_bars
from barhouse.operators.bars import BAR_KEY, get_max_row_per_key, normalise_symbol
from barhouse.sources.records import PRICE_FIELDS


def clean_splits(splits: DataFrame) -> DataFrame:
    """Return splits that have a date and positive share counts, deduplicated by normalised symbol and date."""
    valid_splits = splits.filter(
        "split_date IS NOT NULL AND new_shares > 0 AND old_shares > 0"
    )
    normalised = valid_splits.withColumn("symbol", normalise_symbol())
    return get_max_row_per_key(
        normalised, ["symbol", "split_date"], ["new_shares", "old_shares"]
    )


def with_split_factors(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each bar's count of `later_splits` and their cumulative share adjustment `factor`.

    Splits are unioned with the bars and sorted newest first, so a running product gives each factor.
    This avoids a join, which would compare every bar with every split of its symbol.
    """
    ratios = clean_splits(splits).select(
        "symbol",
        F.col("split_date").alias("price_date"),
        (F.col("new_shares") / F.col("old_shares")).alias("ratio"),
    )
    # A bar on the split date already reflects the split, so it sorts before the split row.
    window = Window.partitionBy("symbol").orderBy(
        F.desc("price_date"), F.asc_nulls_first("ratio")
    )
    factors = {
        "later_splits": F.count("ratio").over(window).cast("INT"),
        "factor": F.coalesce(F.product("ratio").over(window), F.lit(1.0)),
    }
    return (
        bars.unionByName(ratios, allowMissingColumns=True)
        .withColumns(factors)
        .filter("ratio IS NULL")
        .drop("ratio")
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Adjust prices and volumes to the current share basis, so they are comparable across splits."""
    factor = F.col("factor")
    return with_split_factors(bars, splits).select(
        *BAR_KEY,
        "later_splits",
        factor,
        *(
            (F.col(column) / factor).alias(f"adj_{field}")
            for field, column in PRICE_FIELDS.items()
        ),
        (F.col("volume") * factor).alias("adj_volume"),
    )


def reconcile_splits(
    bars: DataFrame, splits: DataFrame, tolerance: float = 1.2, min_jump: float = 1.4
) -> DataFrame:
    """Return the first bar after each announced split, and each sustained price jump with no matching split.

    `observed_ratio` is the previous close divided by the current close. A split is confirmed if this
    is within a factor of `tolerance` of `announced_ratio`, and contradicted otherwise. A jump is
    unannounced if the two previous closes differ from the current and next closes by a factor of at
    least `min_jump`, so a single outlier cannot trigger it.
    """
    before = (lag_bars("close_price", 2), lag_bars("close_price"))
    after = ("close_price", lead_bars("close_price"))
    drop_ratio = price_ratio(F.least(*before), F.greatest(*after))
    rise_ratio = price_ratio(F.least(*after), F.greatest(*before))
    has_split = lag_bars("later_splits") > F.col("later_splits")
    price_changes = with_split_factors(bars, splits).select(
        *BAR_KEY,
        lag_bars("price_date").alias("previous_date"),
        F.when(has_split, lag_bars("factor") / F.col("factor")).alias(
            "announced_ratio"
        ),
        price_ratio(lag_bars("close_price"), "close_price").alias("observed_ratio"),
        (
            before[0].isNotNull()
            & after[1].isNotNull()
            & (F.greatest(drop_ratio, rise_ratio) >= min_jump)
        ).alias("jumped"),
    )
    log_deviation = F.abs(F.ln(F.col("observed_ratio") / F.col("announced_ratio")))
    status = (
        F.when(log_deviation <= math.log(tolerance), "confirmed")
        .when(log_deviation.isNotNull(), "contradicted")
        .when(F.col("jumped"), "unannounced")
    )
    return (
        price_changes.withColumn("status", status)
        .filter("status IS NOT NULL")
        .drop("jumped")
    )
