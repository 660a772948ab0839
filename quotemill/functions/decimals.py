"""Exact arithmetic on scale-4 decimals. All decimal casts here round half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,4)"
MEASURE_TYPE = "decimal(18,4)"
WIDE_INTEGER_TYPE = "decimal(38,0)"

TICKS_PER_UNIT = 10_000


def percent_change(
    start_price: Column, end_price: Column, base: Column | None = None
) -> Column:
    """Return the price change as a percentage of `base`, which defaults to `start_price`.

    The result has scale 4 and is null if the base is 0. This runs for every bar, so it uses 64-bit
    integers, which can hold the quotient of any two prices and divide much faster than decimals.
    """
    start_ticks = _price_to_ticks(start_price)
    divisor = F.nullif(start_ticks if base is None else _price_to_ticks(base), F.lit(0))
    half_ticks = _integer_divide(
        (_price_to_ticks(end_price) - start_ticks) * (200 * TICKS_PER_UNIT), divisor
    )
    return from_ticks(half_ticks - _integer_divide(half_ticks, F.lit(2)))


def to_ticks(value: Column) -> Column:
    """Convert a scale-4 decimal to integer ticks (units of 0.0001)."""
    return (value * TICKS_PER_UNIT).cast("decimal(18,0)")


def to_double_ticks(value: Column) -> Column:
    """Convert a scale-4 decimal to ticks stored as a double.

    Cheaper than `to_ticks`, and exact for all prices and for returns below 10^11.
    """
    return F.rint(value.cast("double") * TICKS_PER_UNIT)


def from_ticks(ticks: Column) -> Column:
    """Round to the nearest tick and convert to a scale-4 decimal."""
    return (ticks.cast("decimal(20,0)") * F.lit(Decimal(1) / TICKS_PER_UNIT)).try_cast(
        MEASURE_TYPE
    )


def rounded_mean(
    total: Column, count: Column, result_type: str = MEASURE_TYPE
) -> Column:
    """Return `total / count` rounded to `result_type`, or null if there are no values.

    Spark's `avg` rounds to eight places first, so double rounding can push a mean just below a
    midpoint in the wrong direction.
    """
    return F.try_divide(total.cast("decimal(28,4)"), count).cast(result_type)


def overflow_safe_sum(column: str) -> Column:
    """Sum a 64-bit integer column as a wide decimal to avoid overflow."""
    return F.sum(F.col(column).cast(WIDE_INTEGER_TYPE))


def _price_to_ticks(price: Column) -> Column:
    return to_double_ticks(price).cast("long")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)
