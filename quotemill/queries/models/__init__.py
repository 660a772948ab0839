"""Outputs of models trained on the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.learning import return_factors as factors
from quotemill.learning import risk_clusters as clusters
from quotemill.learning import volatility_models
from quotemill.plans.research import publish_forecasts, publish_suggestions
from quotemill.queries.context import STORED_ON, read, create_scratch_warehouse
from quotemill.sources.tables import (
    CATEGORY_SUGGESTIONS,
    DIM_ETF,
    ETF_PRICES,
    VOLATILITY_FORECASTS,
)


def risk_clusters(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Cluster funds into five risk profiles by volatility and benchmark correlation."""
    return clusters.risk_clusters(*read(spark, folder, ETF_PRICES), as_of)


def suggest_category(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Predict each fund's category from its returns, also storing the held-out accuracy."""
    warehouse = create_scratch_warehouse(spark, folder)
    publish_suggestions(warehouse, *read(spark, folder, ETF_PRICES, DIM_ETF), as_of)
    return warehouse.read(CATEGORY_SUGGESTIONS)


def forecast_volatility(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2023, 11, 1),
    last_month: date = date(2024, 2, 1),
) -> DataFrame:
    """Forecast monthly volatility, also storing the model and baseline error metrics."""
    warehouse = create_scratch_warehouse(spark, folder)
    publish_forecasts(
        warehouse, *read(spark, folder, ETF_PRICES), first_month, last_month
    )
    return warehouse.read(VOLATILITY_FORECASTS)


def return_factors(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Extract three common factors from fund returns and compute each fund's exposure to them."""
    return factors.return_factors(*read(spark, folder, ETF_PRICES), as_of)


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model per fund and forecast the next session's volatility."""
    return volatility_models.garch_volatility(*read(spark, folder, ETF_PRICES))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each fund's history into calm and stressed volatility regimes."""
    return volatility_models.volatility_regimes(*read(spark, folder, ETF_PRICES))
