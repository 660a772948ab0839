"""Benchmark-relative fund metrics: rolling correlation, beta and outperformance streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import fund_history_window, trailing_sum
from quotemill.functions.decimals import to_ticks
from quotemill.functions.moments import Moments, PairMoments
from quotemill.operators.staging import (
    RETURN_COLUMN,
    daily_return,
    compute_daily_returns,
)
from quotemill.sources.tables import BAR_KEY

BENCHMARK = "SPY"
BENCHMARK_RETURN = "benchmark_return"


def benchmark_series(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the benchmark's daily returns. Always broadcast, as there is at most one row a day."""
    benchmark_bars = bars.filter(F.col("symbol") == benchmark)
    return F.broadcast(
        benchmark_bars.select(
            "price_date", F.col(RETURN_COLUMN).alias(BENCHMARK_RETURN)
        )
    )


def join_benchmark(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Inner join the non-benchmark bars to the benchmark's return on `price_date`."""
    fund_bars = bars.filter(F.col("symbol") != benchmark)
    return fund_bars.join(benchmark_series(bars, benchmark), "price_date")


def rolling_correlation(
    prices: DataFrame, days: int = 90, benchmark: str = BENCHMARK
) -> DataFrame:
    """Correlate fund and benchmark returns over each shared date and the preceding `days` days."""
    fund_return = F.col(RETURN_COLUMN)
    benchmark_return = F.col(BENCHMARK_RETURN)
    a = F.col("a")
    b = F.col("b")
    paired_returns = join_benchmark(
        prices.select(*BAR_KEY, daily_return()), benchmark
    ).select(
        *BAR_KEY,
        F.when(benchmark_return.isNotNull(), to_ticks(fund_return)).alias("a"),
        F.when(fund_return.isNotNull(), to_ticks(benchmark_return)).alias("b"),
    )
    terms = {
        "n": a.isNotNull().cast("int"),
        "x": a,
        "xx": a * a,
        "y": b,
        "yy": b * b,
        "xy": a * b,
    }
    # Repartition first to avoid shuffling the wide product columns.
    rolling_sums = paired_returns.repartition("symbol").withColumns(
        {name: trailing_sum(term, days) for name, term in terms.items()}
    )
    n, x, xx, y, yy, xy = map(F.col, terms)
    moments = PairMoments(Moments(n, x, xx), Moments(n, y, yy), xy)
    return rolling_sums.select(
        *BAR_KEY, n.alias("shared_days"), moments.correlation().alias("correlation")
    )


def benchmark_beta(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute beta, alpha, volatility ratio and tracking error per fund and year."""
    fund_return = F.col(RETURN_COLUMN)
    benchmark_return = F.col(BENCHMARK_RETURN)
    moments = PairMoments.of(benchmark_return, fund_return)
    return (
        join_benchmark(compute_daily_returns(prices), benchmark)
        .groupBy("symbol", F.year("price_date").alias("year"))
        .agg(
            F.count("*").alias("shared_days"),
            moments.slope().alias("beta"),
            moments.intercept().alias("alpha"),
            F.sqrt(F.try_divide(moments.y.scatter(), moments.x.scatter())).alias(
                "volatility_ratio"
            ),
            Moments.of(fund_return - benchmark_return).stddev().alias("tracking_error"),
        )
    )


def outperformance_streaks(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Count the days each fund beat the benchmark and find its longest streak (earliest if tied).

    Matching or underperforming the benchmark ends a streak. Dates on which either return is missing
    neither extend nor end it.
    """
    outperformed = F.col("won")
    winning_date = F.when(outperformed, F.col("price_date"))
    cumulative_window = fund_history_window().rowsBetween(Window.unboundedPreceding, 0)
    streaks = (
        join_benchmark(compute_daily_returns(prices), benchmark)
        .select(*BAR_KEY, (F.col(RETURN_COLUMN) > F.col(BENCHMARK_RETURN)).alias("won"))
        .withColumn("setbacks", F.count_if(~outperformed).over(cumulative_window))
        .groupBy("symbol", "setbacks")
        .agg(
            F.count("*").alias("days"),
            F.count_if(outperformed).alias("wins"),
            F.min(winning_date).alias("first_win"),
            F.max(winning_date).alias("last_win"),
        )
    )
    longest_then_earliest = F.struct("wins", -F.col("setbacks"))
    return streaks.groupBy("symbol").agg(
        F.sum("days").alias("compared_days"),
        F.sum("wins").alias("winning_days"),
        F.max("wins").alias("longest_streak"),
        F.max_by("first_win", longest_then_earliest).alias("streak_start"),
        F.max_by("last_win", longest_then_earliest).alias("streak_end"),
    )
