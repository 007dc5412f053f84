"""Fixed-point price arithmetic.

A price has four decimal places, so it is an integer number of 0.0001 ticks. Rounded results are
computed from integers or exact decimals and rounded once, half away from zero. Doubles would
misround the many exact ties, and Spark's decimal `avg` would round twice.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "DECIMAL(10,4)"
TICKS_PER_UNIT = 10_000


def is_up_bar() -> Column:
    """Return whether a bar closed above its open, or null if either price is null."""
    return F.expr("close_price > open_price")


def is_down_bar() -> Column:
    """Return whether a bar closed below its open, or null if either price is null."""
    return F.expr("close_price < open_price")


def widen_volume() -> Column:
    """Cast the volume to a wide decimal to avoid BIGINT overflow in sums."""
    return F.col("volume").cast("DECIMAL(28,0)")


def traded_value() -> Column:
    """Return close price times volume as an exact decimal."""
    return F.col("close_price") * F.col("volume").cast("DECIMAL(19,0)")


def to_ticks(price: Column | str) -> Column:
    """Convert a price to an integer number of ticks."""
    price = F.col(price) if isinstance(price, str) else price
    return (price * TICKS_PER_UNIT).cast("BIGINT")


def price_ratio(price: Column | str, base: Column | str) -> Column:
    """Return `price / base` as a double. Equal fractions give the same double, which preserves ties."""
    return to_ticks(price) / to_ticks(base)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. The `/` operator would convert integers to doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_and_round(
    total: Column, count: Column, precision: int, scale: int
) -> Column:
    """Divide an exact `total` by a positive `count`, returning a decimal rounded half away from zero."""
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return _unscaled_to_decimal(
        integer_divide(total * (2 * 10**scale) + rounding_offset, count * 2),
        precision,
        scale,
    )


def mean_price(total_ticks: Column, count: Column) -> Column:
    """Compute the mean of `count` positive prices from their sum in ticks, rounded half up."""
    return _unscaled_to_decimal(
        integer_divide(total_ticks * 2 + count, count * 2), 10, 4
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of a positive `total`, rounded to two decimal places."""
    return divide_and_round(part * 100, total, 5, 2)


def clip(value: Column, limit: float) -> Column:
    """Clamp `value` to the range [-limit, limit], preserving nulls."""
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)


def _unscaled_to_decimal(unscaled: Column, precision: int, scale: int) -> Column:
    """Convert an unscaled integer to the decimal `unscaled * 10**-scale`."""
    return (unscaled.cast(f"DECIMAL({precision},0)") * Decimal(1).scaleb(-scale)).cast(
        f"DECIMAL({precision},{scale})"
    )
