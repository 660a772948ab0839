"""Peer comparisons of recent fund returns, by tracked index and by category.

Both results are exact, so the cost can be quadratic in the size of the largest index or category.
The work is spread evenly over the cluster, but `nearest_peers` is cheaper for very large universes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.funds import get_current_versions
from quotemill.operators.series import (
    BLOCK_SIZE,
    compare_within_groups,
    find_connected_components,
    pack_series,
)
from quotemill.operators.skew import Salting
from quotemill.operators.staging import compute_daily_returns, filter_recent_bars
from quotemill.sources.scratch import materialize


def index_peer_correlation(
    prices: DataFrame,
    dimension: DataFrame,
    as_of: date,
    days: int = 90,
    min_days: int = 30,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute correlation and tracking error for each pair of funds that track the same index."""
    series = _pack_series_by_attribute(
        "index_tracked", filter_recent_bars(prices, as_of, days), dimension, min_days
    )
    return compare_within_groups(series, min_days, block_size).select(
        "symbol_a",
        "symbol_b",
        F.col("group").alias("index_tracked"),
        "shared_days",
        "correlation",
        "tracking_error",
    )


def correlation_groups(
    prices: DataFrame,
    dimension: DataFrame,
    as_of: date,
    days: int = 90,
    min_days: int = 30,
    threshold: float = 0.9,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-interchangeable funds: each category's connected components of high correlation.

    A group is identified by its lowest symbol. A fund with no edges forms a singleton group.
    """
    series = _pack_series_by_attribute(
        "category", filter_recent_bars(prices, as_of, days), dimension, min_days
    )
    edges = find_connected_components(series, min_days, threshold, block_size)
    child_counts = edges.groupBy("parent").count()
    children = Salting.measure(edges, ["parent"], ["node"]).join(edges, child_counts)
    members = children.unionByName(child_counts.withColumn("node", F.col("parent")))
    return series.join(
        members.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).select(
        "symbol",
        F.col("group").alias("category"),
        F.coalesce("parent", "symbol").alias("group_symbol"),
        (F.zeroifnull("count") + 1).alias("group_size"),
    )


def _pack_series_by_attribute(
    attribute: str, prices: DataFrame, dimension: DataFrame, min_days: int
) -> DataFrame:
    """Pack series with at least `min_days` returns, adding the current `attribute` as `group`."""
    groups = (
        get_current_versions(dimension)
        .select("symbol", F.col(attribute).alias("group"))
        .dropna()
    )
    series = pack_series(compute_daily_returns(prices)).filter(
        F.size("days") >= min_days
    )
    return materialize(series.join(groups, "symbol"))
