"""Queries for dashboards and business questions, sorted in display order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import MEASURE_TYPE
from quotemill.operators.benchmark import BENCHMARK
from quotemill.operators.cube import cube_slice
from quotemill.operators.ordering import top_n_per_period
from quotemill.operators.staging import RETURN_COLUMN
from quotemill.operators.star import StarSchema
from quotemill.sources.tables import ETF_PRICES

BENCHMARK_LABEL = "Benchmark"


def leaderboard(daily_performance: DataFrame) -> DataFrame:
    """Sort the daily performance report by date descending, then by rank."""
    return daily_performance.orderBy(F.desc("full_date"), "daily_rank", "symbol")


def closing_prices(star: StarSchema) -> DataFrame:
    """Return each fund's closing price by date, oldest first."""
    closes = star.rows().select(
        F.col("price_date").alias("full_date"), "symbol", "close"
    )
    return closes.orderBy("full_date", "symbol")


def latest_bars(prices: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest `count` raw bars across all symbols, breaking ties by symbol ascending."""
    return (
        ETF_PRICES.conform(prices).orderBy(F.desc("price_date"), "symbol").limit(count)
    )


def steadiest_first(volatility_ranking: DataFrame) -> DataFrame:
    """Sort the full volatility report by volatility ascending, nulls last."""
    return volatility_ranking.orderBy(F.asc_nulls_last("volatility_stddev"), "symbol")


def most_correlated_first(benchmark_correlation: DataFrame) -> DataFrame:
    """Sort the full correlation report by correlation descending, nulls first."""
    return benchmark_correlation.orderBy(
        F.desc_nulls_first("correlation_vs_spy"), "symbol"
    )


def volatility_summary(volatility_ranking: DataFrame) -> DataFrame:
    """Select volatility and return from the volatility report, most volatile first."""
    summary = volatility_ranking.select("symbol", "volatility_stddev", "return_30d_pct")
    return summary.orderBy(F.desc_nulls_first("volatility_stddev"), "symbol")


def correlation_summary(benchmark_correlation: DataFrame) -> DataFrame:
    """Select correlation and label from the correlation report, most correlated first."""
    summary = benchmark_correlation.select(
        "symbol", "correlation_vs_spy", "correlation_label"
    )
    return most_correlated_first(summary)


def risk_vs_correlation(
    volatility_ranking: DataFrame,
    benchmark_correlation: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build risk vs. correlation scatter plot data for the benchmark and funds in both reports.

    `return_size` sets the marker size: the absolute mean daily return in percent for a fund, but
    the absolute 30-day return as a fraction for the benchmark.
    """
    size_type = "decimal(20,6)"
    fund_points = benchmark_correlation.join(volatility_ranking, "symbol").select(
        "symbol",
        F.col("volatility_stddev").alias("risk"),
        F.col("correlation_vs_spy").alias("correlation"),
        F.abs("avg_daily_return").cast(size_type).alias("return_size"),
        "correlation_label",
    )
    benchmark_point = volatility_ranking.filter(F.col("symbol") == benchmark).select(
        "symbol",
        "volatility_stddev",
        F.lit(1).cast(MEASURE_TYPE),
        (F.abs("return_30d_pct") / 100).cast(size_type),
        F.lit(BENCHMARK_LABEL),
    )
    return fund_points.union(benchmark_point).orderBy(
        F.desc_nulls_first("correlation"), "symbol"
    )


def best_fund_per_day(star: StarSchema) -> DataFrame:
    """Find the fund with the highest return on each date, including ties."""
    return top_n_per_period(star.rows(), ["price_date"], RETURN_COLUMN).select(
        F.col("price_date").alias("full_date"),
        "symbol",
        "etf_name",
        "category",
        RETURN_COLUMN,
    )


def volatility_by_quarter(cube: DataFrame) -> DataFrame:
    """Select each fund's quarterly bar count, mean return and standard deviation from the cube."""
    return cube_slice(
        cube, keep=["symbol", "year", "quarter"], collapse=["category"]
    ).select(
        "symbol",
        *[F.col(name).try_cast("int").alias(name) for name in ("year", "quarter")],
        "trading_days",
        "avg_return_pct",
        "volatility_stddev",
    )


def best_fund_per_quarter(cube: DataFrame) -> DataFrame:
    """Find the fund with the highest mean return in each quarter of the cube, including ties."""
    top_funds = top_n_per_period(
        volatility_by_quarter(cube), ["year", "quarter"], "avg_return_pct"
    )
    return top_funds.select(
        "year", "quarter", "symbol", "trading_days", "avg_return_pct"
    )
