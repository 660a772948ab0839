"""Estimates from mergeable sketches: one pass, bounded memory, and no shuffle of the input rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.staging import RETURN_COLUMN
from quotemill.operators.star import StarSchema

QUANTILE_LEVELS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_REGISTER_BITS = 15

# Pre-merge sketches in this many buckets, so no task receives a sketch from every other task.
_MERGE_BUCKETS = 256


def estimate_return_quantiles(
    star: StarSchema,
    levels: Mapping[str, float] = QUANTILE_LEVELS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate daily return quantiles per category and year, within a relative `rank_error`."""
    estimates = F.percentile_approx(
        RETURN_COLUMN, list(levels.values()), math.ceil(1 / rank_error)
    )
    return (
        star.rows()
        .groupBy("category", F.year("price_date").alias("year"))
        .agg(
            F.count(RETURN_COLUMN).alias("observations"),
            *[estimates[index].alias(name) for index, name in enumerate(levels)],
        )
        .filter("observations > 0")
    )


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Count rows per fetch date, and estimate distinct symbols, bars and cumulative bars."""
    has_symbol = F.col("symbol").isNotNull()
    symbol_hash = F.when(has_symbol, F.xxhash64("symbol"))
    bar_hash = F.when(
        has_symbol & F.col("price_date").isNotNull(), F.xxhash64("symbol", "price_date")
    )
    daily_stats = (
        feed.withColumn("lot", _merge_bucket())
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_date"), "lot")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(symbol_hash, _REGISTER_BITS).alias("symbols"),
            F.hll_sketch_agg(bar_hash, _REGISTER_BITS).alias("bars"),
        )
        .groupBy("fetch_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbols"),
            F.hll_union_agg("bars").alias("bars"),
        )
    )
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("fetch_date"))
    return daily_stats.select(
        "fetch_date",
        "row_count",
        "symbols",
        F.hll_sketch_estimate("bars").alias("bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("bars_so_far"),
    )


def find_frequent_symbols(feed: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find all symbols in at least a `min_support` fraction of rows, and none below half of that.

    The frequent-items sketch is sized so that its count error is at most a tenth of `min_support`.
    """
    max_tracked = math.ceil(40 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        feed.filter(F.col("symbol").isNotNull())
        .withColumn("lot", _merge_bucket())
        .groupBy("lot")
        .agg(
            F.expr(f"approx_top_k_accumulate(symbol, {max_tracked}) AS top"),
            F.expr("count(*) AS n"),
        )
    )
    # Group by a constant so that an empty feed, which has no sketch to read, produces no row.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(top, {max_tracked}) AS top"),
        F.expr("sum(n) AS n"),
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(top, {top_k}))", "n")
        .filter(F.col("count") >= 0.75 * min_support * F.col("n"))
        .toDF("symbol", "estimated_rows", "total_rows")
    )


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS
