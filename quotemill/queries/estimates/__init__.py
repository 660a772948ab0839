"""Low-cost, single-pass approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import sketches
from quotemill.queries.context import read, read_star
from quotemill.sources.tables import PRICE_FEED


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per category and year."""
    return sketches.estimate_return_quantiles(read_star(spark, folder))


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the feed's daily distinct symbol and bar counts, and its cumulative bar count."""
    return sketches.estimate_feed_coverage(*read(spark, folder, PRICE_FEED))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbols that account for at least 1% of the feed's rows."""
    return sketches.find_frequent_symbols(*read(spark, folder, PRICE_FEED))
