"""Jobs that publish derived histories and model outputs with their audit tables and metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from quotemill.learning.category_model import held_out_accuracy, suggest_categories
from quotemill.learning.volatility_forecast import forecast_errors, forecast_volatility
from quotemill.operators.adjustments import adjusted_prices, find_invalid_bars
from quotemill.operators.anomalies import detect_suspected_splits
from quotemill.session import run_concurrently
from quotemill.sources.tables import (
    ADJUSTED_PRICES,
    APPLIED_SPLITS,
    CATEGORY_ACCURACY,
    CATEGORY_SUGGESTIONS,
    FORECAST_ERRORS,
    UNSOUND_BARS,
    VOLATILITY_FORECASTS,
)
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_adjusted_prices(warehouse: Warehouse, prices: DataFrame) -> None:
    """Overwrite the adjusted price history, the applied splits and the excluded invalid bars."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(UNSOUND_BARS, find_invalid_bars(prices)),
        lambda: warehouse.replace(APPLIED_SPLITS, detect_suspected_splits(prices)),
    )
    warehouse.replace(
        ADJUSTED_PRICES, adjusted_prices(prices, warehouse.read(APPLIED_SPLITS))
    )


def publish_forecasts(
    warehouse: Warehouse, prices: DataFrame, first_month: date, last_month: date
) -> None:
    """Overwrite the monthly volatility forecasts and the model and baseline error metrics."""
    warehouse.replace(
        VOLATILITY_FORECASTS, forecast_volatility(prices, first_month, last_month)
    )
    warehouse.replace(
        FORECAST_ERRORS, forecast_errors(warehouse.read(VOLATILITY_FORECASTS))
    )
    log.info("Forecast errors: %s", warehouse.read(FORECAST_ERRORS).first().asDict())


def publish_suggestions(
    warehouse: Warehouse, prices: DataFrame, dimension: DataFrame, as_of: date
) -> None:
    """Overwrite the category suggestions and their held-out accuracy."""
    warehouse.replace(
        CATEGORY_SUGGESTIONS, suggest_categories(prices, dimension, as_of)
    )
    warehouse.replace(
        CATEGORY_ACCURACY, held_out_accuracy(warehouse.read(CATEGORY_SUGGESTIONS))
    )
    log.info(
        "Held-out accuracy: %s", warehouse.read(CATEGORY_ACCURACY).first().asDict()
    )
