"""The calendar dimension. Bars outside its date range are excluded from the marts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import date_key

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Month and day names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9


def in_calendar(date_col: Column) -> Column:
    return date_col.between(CALENDAR_START, CALENDAR_END)


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension with one row per day from `start` to `end`, inclusive.

    `week` is the ISO week and `day_of_week` starts with Sunday as 0. There is no holiday data, so
    `is_trading_day` is always true.
    """
    date_col = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range((end - start).days + 1, numPartitions=1).select(
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        F.rpad(F.date_format(date_col, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        F.weekofyear(date_col).alias("week"),
        F.dayofmonth(date_col).alias("day_of_month"),
        (F.dayofweek(date_col) - 1).alias("day_of_week"),
        F.rpad(F.date_format(date_col, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        (F.weekday(date_col) >= 5).alias("is_weekend"),
        F.lit(True).alias("is_trading_day"),
    )


def calendar_coverage(calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the calendar with `bar_count`, the number of bars on each day."""
    daily_counts = prices.groupBy(F.col("price_date").alias("full_date")).count()
    return calendar.join(daily_counts, "full_date", "left").select(
        *calendar.columns, F.coalesce("count", F.lit(0)).alias("bar_count")
    )
