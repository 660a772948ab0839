"""Aggregations by fund category. Categories are skewed: one may contain a third of all funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import rounded_mean, overflow_safe_sum
from quotemill.functions.moments import PairMoments
from quotemill.operators.calendar import in_calendar
from quotemill.operators.facts import (
    build_version_intervals,
    is_within_version_interval,
)
from quotemill.operators.funds import get_current_versions
from quotemill.operators.ordering import compute_group_medians
from quotemill.operators.slicing import Slicing
from quotemill.operators.staging import RETURN_COLUMN, stage_prices
from quotemill.operators.star import StarSchema, year_and_quarter
from quotemill.sources.scratch import materialize


def category_daily_summary(star: StarSchema) -> DataFrame:
    """Summarize advancers, decliners, volume, median return and top fund per category and day."""
    return_col = F.col(RETURN_COLUMN)
    best_fund_sort_key = F.when(return_col.isNotNull(), F.struct(-return_col, "symbol"))
    return _daily_medians(
        star,
        F.count("*").alias("funds"),
        F.count_if(return_col > 0).alias("rising"),
        F.count_if(return_col < 0).alias("falling"),
        overflow_safe_sum("volume").alias("total_volume"),
        F.min(best_fund_sort_key)["symbol"].alias("best_symbol"),
    ).select(
        "category",
        F.col("price_date").alias("full_date"),
        "funds",
        "rising",
        "falling",
        "total_volume",
        F.col("median").alias("median_return"),
        "best_symbol",
    )


def category_correlation_matrix(star: StarSchema) -> DataFrame:
    """Compute the correlation of daily median returns for each pair of categories."""
    # A doubled median fits in four decimal places again, and correlation is scale-invariant.
    doubled_median = (F.col("median") * 2).alias("doubled")
    medians = materialize(
        _daily_medians(star).dropna().select("price_date", "category", doubled_median)
    )
    left_df, right_df = (
        medians.toDF("price_date", f"category_{side}", side) for side in "ab"
    )
    return (
        left_df.join(right_df, "price_date")
        .filter("category_a < category_b")
        .groupBy("category_a", "category_b")
        .agg(
            F.count("*").alias("shared_days"),
            PairMoments.of(F.col("a"), F.col("b")).correlation().alias("correlation"),
        )
    )


def category_history_report(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate quarterly results by each fund's point-in-time category.

    `restated_bars` counts the bars whose category at the time differs from the fund's current one.
    """
    fund_totals = (
        stage_prices(prices.filter(in_calendar(F.col("price_date"))))
        .join(build_version_intervals(dimension), "symbol")
        .filter(is_within_version_interval())
        .groupBy("symbol", "category", *year_and_quarter())
        .agg(
            F.count("*").alias("bars"),
            overflow_safe_sum("volume").alias("volume"),
            F.sum(RETURN_COLUMN).alias("return_total"),
            F.count(RETURN_COLUMN).alias("return_count"),
        )
    )
    current_categories = get_current_versions(dimension).select(
        "symbol", F.col("category").alias("category_today")
    )
    restated_bars = F.when(
        F.col("category") != F.col("category_today"), F.col("bars")
    ).otherwise(0)
    return (
        fund_totals.join(current_categories, "symbol", "left")
        .groupBy("category", "year", "quarter")
        .agg(
            F.sum("bars").alias("bar_count"),
            F.count("*").alias("funds"),
            F.sum("volume").alias("total_volume"),
            rounded_mean(F.sum("return_total"), F.sum("return_count")).alias(
                "avg_return_pct"
            ),
            F.sum(restated_bars).alias("restated_bars"),
        )
    )


def _daily_medians(star: StarSchema, *extra_aggs: Column) -> DataFrame:
    """Compute the `median` return and any `extra_aggs` per category and date.

    Slice boundaries are computed from the bars, before the dimension join.
    """
    date_slicing = Slicing.for_ranking(
        star.bars, ["price_date"], RETURN_COLUMN, star.fund_key
    )
    return compute_group_medians(
        star.rows(), date_slicing.also_by("category"), RETURN_COLUMN, *extra_aggs
    )
