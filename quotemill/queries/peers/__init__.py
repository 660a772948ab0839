"""Peer comparisons between funds over the last 90 days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import peers
from quotemill.operators.nearest_peers import nearest_peers
from quotemill.queries.context import STORED_ON, read
from quotemill.sources.tables import DIM_ETF, ETF_PRICES


def index_peer_correlation(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Compute correlation and tracking error between funds that track the same index."""
    return peers.index_peer_correlation(
        *read(spark, folder, ETF_PRICES, DIM_ETF), as_of
    )


def correlation_groups(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Group highly correlated funds within each category."""
    return peers.correlation_groups(*read(spark, folder, ETF_PRICES, DIM_ETF), as_of)


def approx_nearest_peers(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Find each fund's five most correlated peers using approximate nearest neighbor search."""
    return nearest_peers(*read(spark, folder, ETF_PRICES), as_of)
