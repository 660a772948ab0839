"""Next-month volatility forecasts from a single regression pooled across all funds.

The features exclude each month's largest absolute return, so that a bad tick does not affect the
next month's forecast. The model is fitted in log space to suit both cash and leveraged funds.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.moments import Moments
from quotemill.operators.staging import RETURN_COLUMN, stage_prices
from quotemill.sources.scratch import materialize

_OTHER_FEATURES = ["last_move", "last_spread", "usual_volatility", "usual_spread"]

# Offset, in percent, that avoids log(0) so that funds with constant prices still have features.
_LOG_EPSILON = 0.001
# Monthly volatility is capped at this multiple of the trimmed mean absolute return or spread.
_CLIP_LIMIT = 4
# The ridge penalty shrinks the model towards the naive forecast of repeating the previous month.
_RIDGE_PENALTY = 1.0


def forecast_volatility(
    prices: DataFrame, first_month: date, last_month: date, min_returns: int = 10
) -> DataFrame:
    """Return predicted and actual volatility for each month from `first_month` through `last_month`.

    The model is trained on bars before `first_month`, and each forecast uses only earlier months.
    """
    features = materialize(_build_monthly_features(prices, last_month, min_returns))
    training_df = features.filter(F.col("month_start") < first_month).dropna()
    return features.filter(
        F.col("month_start").between(first_month, last_month)
    ).select(
        "symbol",
        "month_start",
        "previous_volatility",
        "actual_volatility",
        F.greatest(
            F.exp(_fit_ridge_regression(training_df)) - _LOG_EPSILON, F.lit(0.0)
        ).alias("predicted_volatility"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the model and a previous-month baseline."""
    actual = F.col("actual_volatility")

    def median_absolute_error(forecast_column: str) -> Column:
        return F.percentile_approx(F.abs(actual - F.col(forecast_column)), 0.5)

    return forecasts.agg(
        F.count(actual).alias("tested_forecasts"),
        median_absolute_error("predicted_volatility").alias("model_error"),
        median_absolute_error("previous_volatility").alias("repeat_error"),
    )


def _build_monthly_features(
    prices: DataFrame, last_month: date, min_returns: int
) -> DataFrame:
    """Build one row per fund and month, with features as of the month's start and its `target`."""
    fund_window = Window.partitionBy("symbol").orderBy("month")
    has_next_month = F.lead("month").over(fund_window) == F.add_months("month", 1)
    mean_abs_return = _trimmed_mean_abs(RETURN_COLUMN)
    return (
        stage_prices(
            prices.filter(F.col("price_date") < F.add_months(F.lit(last_month), 1))
        )
        .groupBy("symbol", F.trunc("price_date", "month").alias("month"))
        .agg(
            F.count(RETURN_COLUMN).alias("returns"),
            Moments.of(F.col(RETURN_COLUMN)).stddev().alias("volatility"),
            mean_abs_return.alias("move"),
            F.coalesce(_trimmed_mean_abs("daily_spread_pct"), mean_abs_return).alias(
                "spread"
            ),
        )
        .filter(F.col("returns") >= min_returns)
        .withColumn(
            "level",
            _safe_log(
                F.least("volatility", _CLIP_LIMIT * F.greatest("move", "spread"))
            ),
        )
        .select(
            "symbol",
            F.add_months("month", 1).alias("month_start"),
            F.col("volatility").alias("previous_volatility"),
            F.when(has_next_month, F.lead("volatility").over(fund_window)).alias(
                "actual_volatility"
            ),
            F.when(has_next_month, F.lead("level").over(fund_window)).alias("target"),
            F.col("level").alias("last_volatility"),
            _safe_log(F.col("move")).alias("last_move"),
            _safe_log(F.col("spread")).alias("last_spread"),
            F.avg("level").over(fund_window).alias("usual_volatility"),
            F.avg(_safe_log(F.col("spread"))).over(fund_window).alias("usual_spread"),
        )
    )


def _fit_ridge_regression(training_df: DataFrame) -> Column:
    """Fit a ridge regression to the month-over-month change and return the prediction expression.

    The normal equations are aggregated in Spark and are solvable for any number of training rows.
    """
    baseline = F.col("last_volatility")
    regressors = [
        F.lit(1.0),
        baseline,
        *(F.col(name) - baseline for name in _OTHER_FEATURES),
    ]
    sum_exprs = [
        F.sum(a * b)
        for a in regressors
        for b in (*regressors, F.col("target") - baseline)
    ]
    totals = [total or 0.0 for total in training_df.agg(*sum_exprs).first()]
    equations = np.reshape(totals, (len(regressors), -1))
    weights = np.linalg.solve(
        equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(regressors)), equations[:, -1]
    )
    return sum(
        (
            value * float(weight)
            for value, weight in zip(regressors, weights, strict=True)
        ),
        baseline,
    )


def _trimmed_mean_abs(column: str) -> Column:
    """Return an aggregate expression for the mean absolute value, excluding the largest."""
    abs_value = F.abs(column).cast("double")
    return F.try_divide(F.sum(abs_value) - F.max(abs_value), F.count(abs_value) - 1)


def _safe_log(value: Column) -> Column:
    return F.log(value + _LOG_EPSILON)
