"""Queries for staging, the fact table, the reports, the cube and downstream dashboards."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import calendar, cube, dashboards, reports
from quotemill.operators.star import StarSchema
from quotemill.plans.adhoc import query_tables
from quotemill.plans.marts import register_staging_view
from quotemill.queries.context import (
    STORED_AT,
    STORED_ON,
    derive_fact,
    write_and_read_back,
    read,
    read_star,
)
from quotemill.session import run_concurrently
from quotemill.sources.tables import (
    BENCHMARK_CORRELATION,
    CALENDAR,
    DAILY_PERFORMANCE,
    DIM_ETF,
    ETF_PRICES,
    FACT,
    MARKETS,
    PRICE_CUBE,
    PRICES,
    VOLATILITY_RANKING,
)

WEEKDAY_PROFILE_SQL = """
WITH current_funds AS (
    SELECT max(etf_key) AS etf_key, max_by(category, etf_key) AS category
    FROM dim_etf
    WHERE is_current
    GROUP BY symbol
),
fund_weekdays AS (
    SELECT /*+ BROADCAST(dim_date) */ etf_key, market_key, day_of_week,
           count(*) AS bars,
           sum(CAST(volume AS DECIMAL(38, 0))) AS volume,
           sum(daily_change_pct) AS return_total,
           count(daily_change_pct) AS return_count
    FROM fact_prices JOIN dim_date USING (date_key)
    GROUP BY ALL
),
profile AS (
    SELECT category, day_of_week, market_key,
           sum(bars) AS bar_count,
           count(*) AS funds,
           sum(volume) AS total_volume,
           try_divide(sum(return_total)::DECIMAL(28, 4), sum(return_count)) AS avg_return_pct
    FROM fund_weekdays JOIN current_funds USING (etf_key)
    GROUP BY ALL
)
SELECT category, day_of_week, market_code, bar_count, funds, total_volume,
       avg_return_pct::DECIMAL(18, 4)
FROM profile JOIN dim_market USING (market_key)
"""


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view: all raw bars with absolute and percentage change and spread."""
    return register_staging_view(*read(spark, folder, ETF_PRICES))


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar dimension with the number of stored bars per day."""
    return calendar.calendar_coverage(*read(spark, folder, CALENDAR, ETF_PRICES))


def fact_prices(
    spark: SparkSession, folder: str, loaded_at: datetime = STORED_AT
) -> DataFrame:
    """Build the fact table with one row per bar and fund version."""
    return write_and_read_back(FACT, derive_fact(spark, folder, loaded_at))


def fact_point_in_time(
    spark: SparkSession, folder: str, loaded_at: datetime = STORED_AT
) -> DataFrame:
    """Build the fact table with each bar joined to the fund version valid on its date."""
    return write_and_read_back(
        FACT, derive_fact(spark, folder, loaded_at, point_in_time=True)
    )


def daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank funds by return for each day, most recent day first."""
    report = reports.daily_performance(
        read_star(spark, folder), calendar.build_calendar(spark)
    )
    return dashboards.leaderboard(write_and_read_back(DAILY_PERFORMANCE, report))


def volatility_ranking(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Rank funds by 30-day volatility, including return, range, spread and volume."""
    report = reports.volatility_ranking(read_star(spark, folder), as_of)
    return write_and_read_back(VOLATILITY_RANKING, report)


def benchmark_correlation(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Compute and label each fund's correlation with the benchmark over the last 90 days."""
    report = reports.benchmark_correlation(read_star(spark, folder), as_of)
    return write_and_read_back(BENCHMARK_CORRELATION, report)


def price_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the price, volume, return and volatility cube by symbol, category, year and quarter."""
    return write_and_read_back(PRICE_CUBE, cube.price_cube(read_star(spark, folder)))


def price_cube_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube with each fund's category as of the bar date, so history is not restated."""
    star = StarSchema.at_the_time(*read(spark, folder, ETF_PRICES, DIM_ETF))
    return write_and_read_back(PRICE_CUBE, cube.price_cube(star))


def cube_slice(
    spark: SparkSession,
    folder: str,
    keep: Collection[str] = ("year",),
    collapse: Collection[str] = (),
) -> DataFrame:
    """Return stored cube rows grouped by the `keep` dimensions and rolled up over `collapse`."""
    return cube.cube_slice(price_cube(spark, folder), keep, collapse)


def closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard of closing prices by date for all current funds."""
    return dashboards.closing_prices(read_star(spark, folder))


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard of the 20 most recent raw bars."""
    return dashboards.latest_bars(*read(spark, folder, ETF_PRICES))


def volatility_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Build the volatility and return dashboard from the stored report, most volatile first."""
    return dashboards.volatility_summary(volatility_ranking(spark, folder, as_of))


def correlation_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Build the dashboard of labeled correlations from the stored report, most correlated first."""
    return dashboards.correlation_summary(benchmark_correlation(spark, folder, as_of))


def risk_vs_correlation(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Build the dashboard of risk versus correlation per fund from the two stored reports."""
    stored_reports = run_concurrently(
        spark,
        lambda: volatility_ranking(spark, folder, as_of),
        lambda: benchmark_correlation(spark, folder, as_of),
    )
    return dashboards.risk_vs_correlation(*stored_reports)


def best_fund_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-performing fund for each day."""
    return dashboards.best_fund_per_day(read_star(spark, folder))


def best_fund_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fund with the highest mean daily return in each quarter."""
    return dashboards.best_fund_per_quarter(price_cube(spark, folder))


def volatility_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's quarter-over-quarter change in volatility."""
    return dashboards.volatility_by_quarter(price_cube(spark, folder))


def adhoc_weekday_profile(
    spark: SparkSession, folder: str, question: str = WEEKDAY_PROFILE_SQL
) -> DataFrame:
    """Run ad hoc SQL on the star schema. The default query aggregates by category and weekday."""
    tables = (PRICES, FACT, CALENDAR, DIM_ETF, MARKETS)
    return query_tables(
        spark, question, dict(zip(tables, read(spark, folder, *tables), strict=True))
    )
