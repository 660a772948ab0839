"""Queries that run the streaming jobs until all available input files are processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.reports import volatility_ranking
from quotemill.queries.context import STORED_ON, read_star, create_scratch_warehouse
from quotemill.sources.inputs import InputFolder
from quotemill.sources.tables import (
    API_HEALTH,
    API_PAYLOADS,
    WATERMARKS,
    DAILY_LEADERS,
    ETF_METADATA_LOG,
    ETF_PRICES,
    FUNDS,
    MOVE_ALERTS,
    PRICE_CUBE,
    PRICE_FEED,
    PRICES,
    VOLATILITY_RANKING,
)
from quotemill.streaming import deliveries, funds, responses


def stream_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the API response stream and return the price table."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES, WATERMARKS)
    responses.stream_load(warehouse, InputFolder(spark, folder).stream(API_PAYLOADS))
    return ETF_PRICES.conform(warehouse.read(PRICES))


def stream_api_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the quote API responses and return hourly request counts by status."""
    warehouse = create_scratch_warehouse(spark, folder)
    responses.stream_api_health(
        warehouse, InputFolder(spark, folder).stream(API_PAYLOADS)
    )
    return warehouse.read(API_HEALTH)


def stream_fund_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fund metadata log as a stream and return the fund dimension."""
    warehouse = create_scratch_warehouse(spark, folder, FUNDS)
    funds.stream_funds(warehouse, InputFolder(spark, folder).stream(ETF_METADATA_LOG))
    return warehouse.read(FUNDS)


def stream_upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the streaming price feed and return the price table."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES)
    deliveries.stream_prices(warehouse, InputFolder(spark, folder).stream(PRICE_FEED))
    return ETF_PRICES.conform(warehouse.read(PRICES))


def stream_daily_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the price feed, including corrections, and return its top three bars per day."""
    warehouse = create_scratch_warehouse(spark, folder)
    deliveries.stream_daily_leaders(
        warehouse, InputFolder(spark, folder).stream(PRICE_FEED)
    )
    return warehouse.read(DAILY_LEADERS)


def stream_price_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Update the price cube from the streaming feed and return the cube."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES, FUNDS)
    deliveries.stream_price_cube(
        warehouse, InputFolder(spark, folder).stream(PRICE_FEED)
    )
    return warehouse.read(PRICE_CUBE)


def stream_move_alerts(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Stream the feed and return alerts for new moves above three reported standard deviations."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.replace(
        VOLATILITY_RANKING, volatility_ranking(read_star(spark, folder), as_of)
    )
    deliveries.stream_move_alerts(
        warehouse, InputFolder(spark, folder).stream(PRICE_FEED), as_of
    )
    return warehouse.read(MOVE_ALERTS)
