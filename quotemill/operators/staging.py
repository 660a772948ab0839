"""Per-bar measures. A return is always the change from open to close on the same day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import MEASURE_TYPE, percent_change
from quotemill.sources.tables import BAR_KEY, BAR_VALUES

RETURN_COLUMN = "daily_change_pct"


def daily_return() -> Column:
    """Return the open-to-close percent change to four decimal places, or null if open is 0."""
    return percent_change(F.col("open"), F.col("close")).alias(RETURN_COLUMN)


def stage_prices(prices_df: DataFrame) -> DataFrame:
    """Add the absolute and percent change and spread to every bar, without cleaning the data."""
    low, high = F.col("low"), F.col("high")
    return prices_df.select(
        *BAR_KEY,
        *BAR_VALUES,
        (F.col("close") - F.col("open")).cast(MEASURE_TYPE).alias("daily_change"),
        daily_return(),
        (high - low).cast(MEASURE_TYPE).alias("daily_spread"),
        percent_change(low, high, base=F.col("close")).alias("daily_spread_pct"),
        "fetched_at",
    )


def compute_daily_returns(prices_df: DataFrame) -> DataFrame:
    """Compute the return for each symbol and date, skipping bars with a zero or null open."""
    return prices_df.filter(F.col("open") != 0).select(*BAR_KEY, daily_return())


def filter_recent_bars(bars_df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return the bars from `days` calendar days before `as_of` through `as_of`, inclusive."""
    return bars_df.filter(F.col("price_date").between(as_of - timedelta(days), as_of))
