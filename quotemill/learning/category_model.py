"""Nearest-centroid classification of funds into categories, using only daily returns.

A fund's features are its normalised return on each date and its log volatility. A category's
centroid is the mean of its funds' features. Each fund is assigned to the nearest centroid, with a
prior that favours larger categories. A fund is always excluded from its own category's centroid
(leave-one-out), so every prediction is held out and can flag a mislabelled fund.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.funds import get_current_versions
from quotemill.operators.skew import Salting
from quotemill.operators.staging import (
    RETURN_COLUMN,
    compute_daily_returns,
    filter_recent_bars,
)
from quotemill.sources.scratch import materialize

# Cap returns at this multiple of the fund's median absolute return so a bad tick cannot dominate.
_FEATURE_CAP = 4.5
# Offset, in percent, that avoids log(0) for funds with constant prices.
_SCALE_FLOOR = 0.01


def suggest_categories(
    prices: DataFrame,
    dimension: DataFrame,
    as_of: date,
    days: int = 90,
    min_days: int = 30,
) -> DataFrame:
    """Return each fund's current `category`, if any, and the one predicted from recent returns."""
    labels = get_current_versions(dimension).select("symbol", "category")
    features = _build_features(
        compute_daily_returns(filter_recent_bars(prices, as_of, days)), min_days
    )
    features = materialize(features.join(labels, "symbol", "left"))
    category_sums = (
        features.filter(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("candidate"), "feature")
        .agg(F.sum("value").alias("sum"), F.count("*").alias("funds"))
        .withColumn("funds", F.max("funds").over(Window.partitionBy("candidate")))
    )

    value = F.col("value")
    is_own_category = F.col("category").eqNullSafe(F.col("candidate")).cast("int")
    peer_count = F.col("funds") - is_own_category
    centroid = F.try_divide(F.col("sum") - is_own_category * value, peer_count)
    # Squared distance minus the fund's squared norm, so features missing from a centroid add 0.
    distance = F.sum(centroid * (centroid - 2 * value))
    scores = (
        Salting.measure(features, ["feature"], ["symbol"])
        .join(features, category_sums, "left")
        .groupBy("symbol", "category", "candidate")
        .agg(F.round(distance - F.log(F.max(peer_count)), 9).alias("score"))
    )
    best_candidate = F.min(
        F.when(F.col("score").isNotNull(), F.struct("score", "candidate"))
    )["candidate"]
    return scores.groupBy("symbol", "category").agg(
        best_candidate.alias("predicted_category")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled fund count, the accuracy and the majority-class baseline."""
    per_category = (
        predictions.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("funds"),
            F.count_if(F.col("category") == F.col("predicted_category")).alias("right"),
        )
    )
    return per_category.agg(
        F.coalesce(F.sum("funds"), F.lit(0)).alias("labelled_funds"),
        (F.sum("right") / F.sum("funds")).alias("accuracy"),
        (F.max("funds") / F.sum("funds")).alias("commonest_share"),
    )


def _build_features(returns: DataFrame, min_days: int) -> DataFrame:
    """Build long-format (`feature`, `value`) rows for each fund: one per date, plus `size`."""
    fund_window = Window.partitionBy("symbol")
    daily_return = F.col(RETURN_COLUMN).cast("double")
    capped_return = F.col("capped")
    median_abs_return = F.median(F.nullif(F.abs(daily_return), F.lit(0.0))).over(
        fund_window
    )
    is_first = F.col("price_date") == F.min("price_date").over(fund_window)
    rms_return = F.sqrt(F.avg(capped_return * capped_return).over(fund_window))
    features = F.stack(
        F.lit(2),
        F.col("price_date").cast("string"),
        F.coalesce(F.try_divide(capped_return, "size"), F.lit(0.0)),
        F.lit("size"),
        F.when(F.col("is_first"), F.log(F.col("size") + _SCALE_FLOOR)),
    )
    return (
        returns.withColumns(
            {
                "cap": _FEATURE_CAP * median_abs_return,
                "days": F.count("*").over(fund_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "capped", F.signum(daily_return) * F.least(F.abs(daily_return), "cap")
        )
        .withColumns({"size": rms_return, "is_first": is_first})
        .select("symbol", features.alias("feature", "value"))
        .filter("value IS NOT NULL")
    )
