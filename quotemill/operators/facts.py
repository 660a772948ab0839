"""The fact table: staged bars with foreign keys to the calendar, fund and market dimensions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_literal
from quotemill.operators.skew import Salting
from quotemill.sources.tables import FACT

MARKET_PATTERN = "%nyse%"


def build_fact(
    staged_bars: DataFrame,
    calendar: DataFrame,
    dimension: DataFrame,
    markets: DataFrame,
    loaded_at: datetime,
    point_in_time: bool = False,
    market_pattern: str = MARKET_PATTERN,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Build the fact table with one row per bar and fund version.

    With `point_in_time`, each bar joins only to the version effective on its date. Bars outside
    the calendar or without a version are dropped. All rows get the lowest market key whose code
    matches `market_pattern` case-insensitively; if none matches, the result is empty.
    Set `broadcast_keys` to avoid shuffling the bars when the dimension is known to be small.
    """
    date_keys = calendar.select("date_key", F.col("full_date").alias("price_date"))
    dated_bars = staged_bars.join(F.broadcast(date_keys), "price_date")
    versions = dimension.select("symbol", "etf_key")
    if point_in_time:
        intervals = build_version_intervals(dimension)
        intervals = F.broadcast(intervals) if broadcast_keys else intervals
        keyed_bars = dated_bars.join(intervals, "symbol").filter(
            is_within_version_interval()
        )
    elif broadcast_keys:
        keyed_bars = dated_bars.join(F.broadcast(versions), "symbol")
    else:
        keyed_bars = Salting.measure(versions, ["symbol"], ["etf_key"]).join(
            versions, dated_bars
        )

    market_key = markets.filter(F.col("market_code").ilike(market_pattern)).agg(
        F.min("market_key")
    )
    fact = keyed_bars.withColumns(
        {"market_key": market_key.scalar(), "loaded_at": timestamp_literal(loaded_at)}
    )
    return FACT.conform(fact.filter(F.col("market_key").isNotNull()))


def is_within_version_interval() -> Column:
    """Check whether a bar's date falls in the joined interval from `build_version_intervals`."""
    return F.expr("price_date >= starts AND (ends IS NULL OR price_date < ends)")


def build_version_intervals(dimension: DataFrame) -> DataFrame:
    """Split each fund's history into [`starts`, `ends`) intervals with their effective version.

    Where versions overlap, the latest start takes precedence, then the highest key. A fund's first
    version also covers all earlier dates, since a new fund arrives with historical prices. Overlaps
    are resolved here, per distinct date, so a bar matches at most one interval regardless of the
    number of versions.
    """
    version = F.struct("valid_from", "etf_key", "valid_to", "category")
    nonempty_versions = (
        dimension.filter("valid_to IS NULL OR valid_from < valid_to")
        .groupBy(
            "symbol",
            F.col("valid_from").alias("since"),
            F.col("valid_to").alias("until"),
        )
        .agg(F.max(version).alias("version"))
    )
    first_versions = (
        dimension.groupBy("symbol")
        .agg(F.min(version).alias("version"))
        .withColumns(
            {
                "since": F.lit(date.min.isoformat()).cast("date"),
                "until": F.col("version.valid_to"),
            }
        )
    )
    candidates = nonempty_versions.unionByName(first_versions)

    boundaries = candidates.select(
        "symbol", F.explode(F.array("since", "until")).alias("starts")
    )
    intervals = boundaries.dropna().distinct()
    intervals = intervals.withColumn(
        "ends", F.lead("starts").over(Window.partitionBy("symbol").orderBy("starts"))
    )
    return (
        intervals.join(candidates, "symbol")
        .filter("since <= starts AND (until IS NULL OR starts < until)")
        .groupBy("symbol", "starts", "ends")
        .agg(F.max("version").alias("version"))
        .select("symbol", "starts", "ends", "version.etf_key", "version.category")
    )
