"""NumPy computations over each symbol's bars in date order, for metrics that running aggregates cannot express.

Spark partitions and sorts the bars, and each task streams them in Arrow batches that cover many
symbols. Only a few rows are carried over between batches, so there is no need to hold a full
history in memory or to make a Python call per symbol.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

Batches = Iterator[pa.RecordBatch]


def map_in_date_order(
    bars: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to the bars, partitioned by symbol and sorted by symbol and ascending date."""
    return (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "price_date")
        .mapInArrow(map_fn, schema)
    )


def with_rolling_metrics(
    bars: DataFrame,
    window_size: int,
    input_cols: Sequence[str],
    metric_fn: Callable[..., Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add rolling metrics per symbol, keeping only bars that end a full window of `window_size` bars.

    `metric_fn` receives a matrix with one window per row for each of `input_cols`, which must be
    non-null. It returns an array of doubles for each of `output_cols`.
    """

    def compute_metrics(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            window_ends = rows.slice(min(window_size - 1, rows.num_rows))
            carryover = [rows.slice(window_ends.num_rows)]
            if not window_ends.num_rows:
                continue
            is_full = pc.equal(
                rows["symbol"].slice(0, window_ends.num_rows), window_ends["symbol"]
            ).to_numpy(zero_copy_only=False)
            results = metric_fn(
                *(
                    sliding_window_view(rows[name].to_numpy(), window_size)[is_full]
                    for name in input_cols
                )
            )
            yield pa.record_batch(
                [*window_ends.filter(is_full).columns, *results],
                names=[*rows.column_names, *output_cols],
            )

    schema = StructType(
        [*bars.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    return map_in_date_order(bars, compute_metrics, schema.toNullable())
