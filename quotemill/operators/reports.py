"""The three standard reports: daily performance, volatility ranking and benchmark correlation.

Lookback windows are measured in calendar days, include their start date and have no upper bound.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import (
    WIDE_INTEGER_TYPE,
    percent_change,
    rounded_mean,
    overflow_safe_sum,
)
from quotemill.functions.moments import Moments, PairMoments
from quotemill.operators.benchmark import BENCHMARK, BENCHMARK_RETURN, benchmark_series
from quotemill.operators.slicing import Slicing
from quotemill.operators.staging import RETURN_COLUMN
from quotemill.operators.star import StarSchema
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    BENCHMARK_CORRELATION,
    DAILY_PERFORMANCE,
    VOLATILITY_RANKING,
)

VOLATILITY_DAYS = 30
CORRELATION_DAYS = 90

# Polish report labels, keyed by exclusive lower bound: very high, high, moderate, low.
# Any other correlation, including null, is labelled negative.
CORRELATION_LABELS = {
    0.9: "Bardzo wysoka",
    0.7: "Wysoka",
    0.5: "Umiarkowana",
    0.0: "Niska",
}
NEGATIVE_LABEL = "Ujemna"


def daily_performance(star: StarSchema, calendar: DataFrame) -> DataFrame:
    """Rank bars by return within each date, with null returns first.

    Adjacent dates end up in the same partition, so the report can be written by month as is.
    """
    slicing = Slicing.for_ranking(
        star.bars, ["price_date"], RETURN_COLUMN, star.fund_key, descending=True
    )
    ranked = slicing.rank_in_order(star.rows(), "daily_rank")
    ranked = ranked.withColumnRenamed("price_date", "full_date")
    date_attributes = calendar.select("full_date", "year", "month_name", "day_name")
    return DAILY_PERFORMANCE.conform(
        ranked.join(F.broadcast(date_attributes), "full_date")
    )


def volatility_ranking(
    star: StarSchema, as_of: date, days: int = VOLATILITY_DAYS
) -> DataFrame:
    """Summarize each fund's recent return, range, spread and volume, ranked least volatile first.

    The rank uses the unrounded standard deviation of returns, with nulls last.
    """
    returns = Moments.of(F.col(RETURN_COLUMN))
    bar_count = F.count("*")
    latest_close = F.max_by("close", "price_date")
    fund_stats = materialize(
        star.since(as_of - timedelta(days)).per_fund(
            bar_count.alias("trading_days"),
            latest_close.alias("latest_close"),
            F.min("close").alias("period_low"),
            F.max("close").alias("period_high"),
            percent_change(F.min_by("close", "price_date"), latest_close).alias(
                "return_30d_pct"
            ),
            returns.rounded_stddev().alias("volatility_stddev"),
            returns.stddev().alias("deviation"),
            Moments.of(F.col("daily_spread_pct"))
            .rounded_mean()
            .alias("avg_spread_pct"),
            rounded_mean(
                overflow_safe_sum("volume"), bar_count, WIDE_INTEGER_TYPE
            ).alias("avg_daily_volume"),
        )
    )
    ranked = Slicing.for_ranking(fund_stats, [], "deviation", "symbol").rank(
        fund_stats, "stability_rank"
    )
    return VOLATILITY_RANKING.conform(ranked)


def benchmark_correlation(
    star: StarSchema,
    as_of: date,
    days: int = CORRELATION_DAYS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Correlate the benchmark's returns with every other fund's, on dates where both have bars."""
    star = star.since(as_of - timedelta(days))
    aligned = star.bars.join(
        benchmark_series(star.rows_of(benchmark), benchmark), "price_date"
    )
    returns = Moments.of(F.col(RETURN_COLUMN))
    fund_stats = replace(star, bars=aligned).per_fund(
        F.count("*").alias("observations"),
        PairMoments.of(F.col(BENCHMARK_RETURN), F.col(RETURN_COLUMN))
        .correlation()
        .alias("correlation"),
        returns.rounded_mean().alias("avg_daily_return"),
        returns.rounded_stddev().alias("return_stddev"),
    )
    correlation = F.col("correlation")
    return BENCHMARK_CORRELATION.conform(
        fund_stats.filter(F.col("symbol") != benchmark).withColumns(
            {
                "correlation_vs_spy": correlation,
                "correlation_label": correlation_label(correlation),
            }
        )
    )


def correlation_label(
    correlation: Column,
    labels: Mapping[float, str] = CORRELATION_LABELS,
    default: str = NEGATIVE_LABEL,
) -> Column:
    """Return the label of the highest bound that `correlation` exceeds, or `default` if none."""
    bounds = sorted(labels, reverse=True)
    candidates = [F.when(correlation > bound, labels[bound]) for bound in bounds]
    return F.coalesce(*candidates, F.lit(default))
