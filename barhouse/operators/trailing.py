"""Moving averages and rolling minima and maxima in constant time per row.

Spark recomputes a sliding window frame for every row, so a 252-row maximum reads each row 252
times. These operators use running aggregates instead. Input DataFrames need a `position` column
holding the 1-based row number within each series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.prices import mean_price, to_ticks, integer_divide
from barhouse.functions.windows import cumulative_frame, trailing_sum


def with_moving_averages(
    bars: DataFrame, window: WindowSpec, **window_sizes: int
) -> DataFrame:
    """Add an exactly rounded moving average of the close for each `column_name=window_size` keyword.

    Partial windows are used at the start of a series.
    """
    rolling_sums = {
        name: trailing_sum(F.col("close_ticks"), size, window)
        for name, size in window_sizes.items()
    }
    means = {
        name: mean_price(F.col(name), F.least("position", F.lit(size)))
        for name, size in window_sizes.items()
    }
    with_sums = bars.withColumn("close_ticks", to_ticks("close_price")).withColumns(
        rolling_sums
    )
    return with_sums.withColumns(means).drop("close_ticks")


def with_rolling_extremes(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int,
    greatest: Mapping[str, Column | str],
    least: Mapping[str, Column | str],
) -> DataFrame:
    """Add rolling maxima (`greatest`) and minima (`least`) over the last `window_size` rows per key, ignoring nulls.

    With the series split into segments of `window_size` rows, any window is a suffix of one segment plus
    a prefix of the next, and both are running aggregates (van Herk 1992; Gil and Werman 1993). This
    takes two sorts within partitions and no additional shuffle.
    """
    aggregates = {name: (F.max(value), F.greatest) for name, value in greatest.items()}
    aggregates |= {name: (F.min(value), F.least) for name, value in least.items()}
    segment_window = Window.partitionBy(*keys, "segment")
    suffix_window = cumulative_frame(segment_window.orderBy(F.desc("position")))
    prefix_window = cumulative_frame(segment_window.orderBy("position"))
    series_window = Window.partitionBy(*keys).orderBy("segment", "position")

    suffix_extremes = {
        name: agg_expr.over(suffix_window) for name, (agg_expr, _) in aggregates.items()
    }
    rolling_extremes = {
        name: combine(
            F.lag(name, window_size - 1).over(series_window),
            agg_expr.over(prefix_window),
        )
        for name, (agg_expr, combine) in aggregates.items()
    }
    segmented = df.withColumn("segment", integer_divide(F.col("position"), window_size))
    return (
        segmented.withColumns(suffix_extremes)
        .withColumns(rolling_extremes)
        .drop("segment")
    )
