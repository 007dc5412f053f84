"""Window specs, frames and functions over each symbol's bars.

`by_date` and `by_date_desc` assume one row per symbol and date. Partition size is then bounded by
the number of dates, regardless of table size or how often a symbol was reported. Use
`operators.large_groups` for rows that may have duplicate dates.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_date() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date ascending."""
    return Window.partitionBy("symbol").orderBy("price_date")


def by_date_desc() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date descending."""
    return Window.partitionBy("symbol").orderBy(F.desc("price_date"))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition. Keeping the ordering lets Spark share one sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of `num_rows` rows ending at the current row. Spark rescans the frame for each row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def bar_number() -> Column:
    """Return a bar's 1-based row number in its symbol's history."""
    return F.row_number().over(by_date())


def lag_bars(value: Column | str, offset: int = 1) -> Column:
    """Return the value `offset` bars earlier in the symbol's history."""
    return F.lag(value, offset).over(by_date())


def lead_bars(value: Column | str, offset: int = 1) -> Column:
    """Return the value `offset` bars later in the symbol's history."""
    return F.lead(value, offset).over(by_date())


def unchanged_since(column: str) -> Column:
    """Return the start date of the current run of consecutive bars with the same `column` value."""
    changed = ~F.col(column).eqNullSafe(lag_bars(column))
    return F.max(F.when(changed, F.col("price_date"))).over(cumulative_frame(by_date()))


def trailing_sum(
    value: Column, num_rows: int, window: WindowSpec | None = None
) -> Column:
    """Return the rolling sum of a non-null `value` over the last `num_rows` rows of `window` (default: `by_date`).

    Computed as a cumulative sum of each value minus its lag, so the cost is independent of `num_rows`.
    """
    window = window or by_date()
    return F.sum(value - F.lag(value, num_rows, 0).over(window)).over(
        cumulative_frame(window)
    )


def trailing_mean(value: Column, num_bars: int) -> Column:
    """Return the rolling mean of a non-null `value` over the symbol's last `num_bars` bars (fewer at the start)."""
    return trailing_sum(value, num_bars) / F.least(bar_number(), F.lit(num_bars))
