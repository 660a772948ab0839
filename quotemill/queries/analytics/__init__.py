"""Performance, volatility and benchmark metrics over time, per fund and per category."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import (
    adjustments,
    benchmark,
    categories,
    sessions,
    trends,
    volatility,
)
from quotemill.operators.anomalies import detect_suspected_splits
from quotemill.plans.research import publish_adjusted_prices
from quotemill.queries.context import read, read_star, create_scratch_warehouse
from quotemill.sources.tables import ADJUSTED_PRICES, DIM_ETF, ETF_PRICES


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and quarterly bars with period returns."""
    return trends.resample_bars(*read(spark, folder, ETF_PRICES))


def moving_average_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's trend and crossovers from 20- and 50-bar moving averages of the close."""
    return trends.compute_moving_average_trend(*read(spark, folder, ETF_PRICES))


def adjusted_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid bars adjusted for splits, so closing prices are comparable over time."""
    warehouse = create_scratch_warehouse(spark, folder)
    publish_adjusted_prices(warehouse, *read(spark, folder, ETF_PRICES))
    return warehouse.read(ADJUSTED_PRICES)


def stability_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest five monthly portfolios, from least to most volatile, against the benchmark."""
    (prices,) = read(spark, folder, ETF_PRICES)
    adjusted = adjustments.adjusted_prices(prices, detect_suspected_splits(prices))
    return adjustments.stability_backtest(
        volatility.rank_monthly_stability(prices), adjusted
    )


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's maximum drawdown and recovery date."""
    return trends.compute_max_drawdown(*read(spark, folder, ETF_PRICES))


def filled_closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Align all funds' closes to the same sessions, forward-fill gaps and rebase to 100."""
    return sessions.forward_fill_closing_prices(*read(spark, folder, ETF_PRICES))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's rolling 30-day volatility and return for every bar."""
    return volatility.compute_rolling_volatility(*read(spark, folder, ETF_PRICES))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's daily exponentially weighted volatility."""
    return volatility.compute_ewma_volatility(*read(spark, folder, ETF_PRICES))


def clipped_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's volatility excluding outlier returns."""
    return volatility.compute_clipped_volatility(*read(spark, folder, ETF_PRICES))


def unusual_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find bad ticks and shocks: returns over four standard deviations from the 30-day mean."""
    return volatility.find_outlier_returns(*read(spark, folder, ETF_PRICES))


def monthly_stability_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank funds by stability each month and report rank changes."""
    return volatility.rank_monthly_stability(*read(spark, folder, ETF_PRICES))


def rolling_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's rolling 90-day correlation with the benchmark for every shared date."""
    return benchmark.rolling_correlation(*read(spark, folder, ETF_PRICES))


def benchmark_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's yearly beta, alpha, relative volatility and tracking error."""
    return benchmark.benchmark_beta(*read(spark, folder, ETF_PRICES))


def outperformance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each fund outperformed the benchmark and the length of its streaks."""
    return benchmark.outperformance_streaks(*read(spark, folder, ETF_PRICES))


def category_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize gainers, losers, volume, median return and top fund per category and day."""
    return categories.category_daily_summary(read_star(spark, folder))


def category_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between categories."""
    return categories.category_correlation_matrix(read_star(spark, folder))


def category_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report quarterly results by point-in-time category, and restatements under current ones."""
    return categories.category_history_report(*read(spark, folder, ETF_PRICES, DIM_ETF))
