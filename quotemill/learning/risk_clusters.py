"""K-means clustering of funds into risk profiles by volatility and benchmark correlation."""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.moments import PairMoments
from quotemill.operators.benchmark import BENCHMARK, BENCHMARK_RETURN, join_benchmark
from quotemill.operators.slicing import Slicing, sum_before
from quotemill.operators.staging import (
    RETURN_COLUMN,
    compute_daily_returns,
    filter_recent_bars,
)
from quotemill.sources.scratch import materialize

log = logging.getLogger(__name__)

Centroids = list[tuple[float, float]]

# K-means has converged when an iteration reduces the cost by less than this fraction.
_TOLERANCE = 1e-6


def risk_clusters(
    prices: DataFrame,
    as_of: date,
    days: int = 90,
    min_days: int = 30,
    num_clusters: int = 5,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Return each fund's volatility, correlation and cluster (from 1, by ascending volatility).

    Runs k-means on standardised log volatility and correlation. Centroids are initialised from
    volatility quantile buckets, which MLlib does not support, so the result is never worse than
    that baseline.
    """
    moments = PairMoments.of(F.col(BENCHMARK_RETURN), F.col(RETURN_COLUMN))
    funds = materialize(
        join_benchmark(
            compute_daily_returns(filter_recent_bars(prices, as_of, days)), benchmark
        )
        .groupBy("symbol")
        .agg(
            moments.y.stddev().alias("volatility"),
            F.when(F.count("*") >= min_days, moments.correlation()).alias(
                "correlation"
            ),
        )
        .dropna()
    )
    points, fund_count = _standardise_features(funds)
    if not fund_count:
        return funds.withColumn("cluster", F.lit(1))

    volatility_slicing = Slicing.for_ranking(funds, [], "volatility", "symbol")
    ranked_points = volatility_slicing.scan(points, place=sum_before(F.lit(1)))
    bucket_means = ranked_points.groupBy(
        F.floor(F.col("place") * num_clusters / fund_count)
    ).avg("x", "y")
    centroids = sorted((x, y) for _, x, y in bucket_means.collect())
    centroids = _run_lloyd_iterations(points, centroids, num_clusters)
    return points.select(
        *funds.columns, (_nearest_centroid(centroids)["number"] + 1).alias("cluster")
    )


def _standardise_features(funds: DataFrame) -> tuple[DataFrame, int]:
    """Return the funds with standardised features `x` and `y`, and the fund count."""
    features = {"x": F.log("volatility"), "y": F.col("correlation")}
    stat_exprs = [
        F.array(F.avg(value), F.stddev_pop(value)) for value in features.values()
    ]
    fund_count, *stats = funds.agg(F.count("*"), *stat_exprs).first()
    standardised = {
        name: (value - (mean or 0.0)) / (stddev or 1.0)
        for (name, value), (mean, stddev) in zip(features.items(), stats, strict=True)
    }
    return funds.withColumns(standardised), fund_count


def _run_lloyd_iterations(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Run Lloyd's algorithm to convergence, reseeding an empty cluster at the farthest point."""
    previous_cost = math.inf
    while True:
        cluster_stats = (
            points.select("x", "y", F.inline(F.array(_nearest_centroid(centroids))))
            .groupBy("number")
            .agg(
                F.array(F.avg("x"), F.avg("y")).alias("mean"),
                F.sum("distance").alias("cost"),
                F.max(F.struct("distance", "x", "y")).alias("farthest"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in cluster_stats)
        if cost >= (1 - _TOLERANCE) * previous_cost:
            log.info("Risk clusters settled at cost %.2f", cost)
            return sorted(centroids)
        centroids = [tuple(cluster.mean) for cluster in sorted(cluster_stats)]
        previous_cost = cost
        distance, *farthest_point = max(cluster.farthest for cluster in cluster_stats)
        if len(centroids) < num_clusters and distance > 1e-18:
            centroids.append(tuple(farthest_point))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and its index, `number`."""
    candidates_sql = ", ".join(
        f"struct(pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2) AS distance, {index} AS number)"
        for index, (x, y) in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates_sql}))")
