"""Date expressions and per-fund window specs, all independent of the session time zone.

A fund has at most one bar per day, so the size of each window partition is bounded by the date
range, regardless of the number of funds.
"""

from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_microseconds(timestamp: Column) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", timestamp_literal(datetime(1970, 1, 1)), timestamp
    )


def hour_start(timestamp: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def fund_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by price date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def lookback_window(days: int, until: int = 0) -> WindowSpec:
    """Return a per-fund window from `days` to `until` calendar days before each bar, inclusive."""
    return _day_number_window().rangeBetween(-days, -until)


def trailing_sum(value: Column, days: int) -> Column:
    """Sum an integer or decimal column over `lookback_window(days)`.

    Subtracts two running sums because Spark would re-aggregate a long sliding frame for each row.
    """
    running_sum, expired_sum = (
        F.try_sum(value).over(
            _day_number_window().rangeBetween(Window.unboundedPreceding, -offset)
        )
        for offset in (0, days + 1)
    )
    return running_sum - F.coalesce(expired_sum, F.lit(0))


def _day_number_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(F.unix_date("price_date"))
