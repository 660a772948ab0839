"""Rebuild and validate staging, the fact table, the reports and the cube from the raw layer."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import overflow_safe_sum
from quotemill.operators import reports
from quotemill.operators.benchmark import BENCHMARK
from quotemill.operators.cube import price_cube
from quotemill.operators.facts import MARKET_PATTERN, build_fact
from quotemill.operators.funds import get_current_versions
from quotemill.operators.quality import fact_constraints, build_quality_report
from quotemill.operators.staging import stage_prices
from quotemill.operators.star import StarSchema
from quotemill.session import fits_broadcast, run_concurrently, small_splits
from quotemill.sources.tables import (
    BENCHMARK_CORRELATION,
    CALENDAR,
    DAILY_PERFORMANCE,
    FACT,
    FACT_CONSTRAINTS,
    FUNDS,
    MARKETS,
    PRICE_CUBE,
    PRICES,
    QUALITY_REPORT,
    VOLATILITY_RANKING,
    Table,
)
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "stage_prices"
_POINT_IN_TIME_KEY = f"{FACT.name}.point_in_time"
_MARKET_PATTERN_KEY = f"{FACT.name}.market_pattern"
_FACT_AND_SOURCES = (FACT, PRICES, CALENDAR, FUNDS, MARKETS)

# Maps each stored model to the column summed as its control total for reconciliation.
_CONTROL_COLUMNS = {
    FACT: "volume",
    DAILY_PERFORMANCE: "daily_rank",
    VOLATILITY_RANKING: "trading_days",
    BENCHMARK_CORRELATION: "observations",
    PRICE_CUBE: "trading_days",
}
MODELS = (STAGING_VIEW, *(table.name for table in _CONTROL_COLUMNS))

# Time of the weekday run in UTC, after the New York close.
RUN_TIME = time(22)


@dataclass(frozen=True)
class MartSettings:
    """Configuration for building the marts. These settings do not affect column names.

    With `point_in_time`, each bar joins to the fund version valid on its date instead of to all
    versions, and the leaderboard and cube use the names and categories as of that date.
    """

    benchmark: str = BENCHMARK
    volatility_days: int = reports.VOLATILITY_DAYS
    correlation_days: int = reports.CORRELATION_DAYS
    market_pattern: str = MARKET_PATTERN
    point_in_time: bool = False


def rebuild_marts(
    warehouse: Warehouse,
    fund_list: DataFrame,
    as_of: date,
    models: Collection[str] = MODELS,
    settings: MartSettings = MartSettings(),
) -> bool:
    """Rebuild the selected models, run the data quality checks and return whether all passed.

    Failed checks are reported but do not roll back any writes. The job uses `as_of` in place of
    the system clock.
    """
    if unknown := set(models) - set(MODELS):
        raise ValueError(f"Unknown models {sorted(unknown)}; choose from {MODELS}")
    warehouse.require(CALENDAR, MARKETS)
    warehouse.prepare(PRICES, FUNDS, FACT)
    prices = warehouse.read(PRICES)
    if STAGING_VIEW in models:
        register_staging_view(prices)
    if FACT.name in models:
        rebuild_fact(warehouse, datetime.combine(as_of, RUN_TIME), settings)

    def publish(table: Table, build: Callable[[], DataFrame]) -> None:
        warehouse.replace(table, build(), by_period=table is DAILY_PERFORMANCE)
        warehouse.notes.write_text(f"{table.name}.as_of", as_of.isoformat())
        log.info("Published %s", table.name)

    builders = _get_report_builders(warehouse, as_of, settings).items()
    tasks = [
        partial(publish, table, build)
        for table, build in builders
        if table.name in models
    ]
    fact = warehouse.read(FACT)
    checks_passed, fact_is_valid, *_ = run_concurrently(
        warehouse.spark,
        partial(run_checks, warehouse, stage_prices(prices), fact, fund_list),
        partial(check_fact, warehouse, fact),
        *tasks,
    )
    return checks_passed and fact_is_valid


def rebuild_fact(
    warehouse: Warehouse, loaded_at: datetime, settings: MartSettings = MartSettings()
) -> None:
    """Rebuild the fact table from the stored prices and dimensions.

    The price and fact tables are both partitioned by month, so the prices need no shuffle if the
    fund keys can be broadcast.
    """
    can_broadcast = fits_broadcast(warehouse.spark, warehouse.read(FUNDS).count())
    fact = build_fact_rows(
        warehouse, warehouse.read(PRICES), loaded_at, settings, can_broadcast
    )
    with small_splits(warehouse.spark):
        warehouse.replace(FACT, fact, by_period=can_broadcast)
    warehouse.notes.write_text(_POINT_IN_TIME_KEY, str(settings.point_in_time))
    warehouse.notes.write_text(_MARKET_PATTERN_KEY, settings.market_pattern)
    mark_fact_current(warehouse)


def mark_fact_current(warehouse: Warehouse) -> None:
    """Record that the fact table is in sync with the stored prices and dimensions."""
    warehouse.mark_in_step(FACT.name, *_FACT_AND_SOURCES)


def is_fact_current(warehouse: Warehouse, settings: MartSettings) -> bool:
    """Return whether a fact rebuild with `settings` is known to change only load timestamps."""
    return (
        warehouse.is_in_step(FACT.name, *_FACT_AND_SOURCES)
        and warehouse.notes.read_text(_POINT_IN_TIME_KEY) == str(settings.point_in_time)
        and warehouse.notes.read_text(_MARKET_PATTERN_KEY) == settings.market_pattern
    )


def get_report_date(warehouse: Warehouse, report: Table) -> date:
    """Return the `as_of` date of the report's last rebuild."""
    if not (text := warehouse.notes.read_text(f"{report.name}.as_of")):
        raise FileNotFoundError(
            f"{warehouse.root} has no dated {report.name}; rebuild the marts"
        )
    return date.fromisoformat(text)


def read_stored_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema with one row per bar, using current or point-in-time fund versions."""
    dimension = warehouse.read(FUNDS)
    is_point_in_time = warehouse.notes.read_text(_POINT_IN_TIME_KEY) == str(True)
    versions = dimension if is_point_in_time else get_current_versions(dimension)
    return StarSchema.from_fact(
        warehouse.read(FACT), warehouse.read(CALENDAR), versions
    )


def register_staging_view(prices: DataFrame) -> DataFrame:
    """Register the staged bars as a temporary view and return it."""
    stage_prices(prices).createOrReplaceTempView(STAGING_VIEW)
    return prices.sparkSession.table(STAGING_VIEW)


def build_fact_rows(
    warehouse: Warehouse,
    prices: DataFrame,
    loaded_at: datetime,
    settings: MartSettings,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Build fact rows for `prices`, looking up foreign keys in the stored dimensions."""
    dimensions = map(warehouse.read, (CALENDAR, FUNDS, MARKETS))
    return build_fact(
        stage_prices(prices),
        *dimensions,
        loaded_at,
        settings.point_in_time,
        settings.market_pattern,
        broadcast_keys,
    )


def run_checks(
    warehouse: Warehouse, staged: DataFrame, fact: DataFrame, fund_list: DataFrame
) -> bool:
    """Run the nine standard checks, write the results and return whether all passed."""
    return _write_check_results(
        warehouse, QUALITY_REPORT, build_quality_report(staged, fact, fund_list)
    )


def check_fact(warehouse: Warehouse, fact: DataFrame) -> bool:
    """Check `fact` for key uniqueness and referential integrity, and write the results."""
    dimensions = map(warehouse.read, (CALENDAR, FUNDS, MARKETS))
    return _write_check_results(
        warehouse, FACT_CONSTRAINTS, fact_constraints(fact, *dimensions)
    )


def _write_check_results(
    warehouse: Warehouse, table: Table, results: DataFrame
) -> bool:
    warehouse.replace(table, results)
    failed_checks = warehouse.read(table).filter("NOT passed").collect()
    for check in failed_checks:
        log.warning(
            "Check %s on %s.%s: %d failures",
            check.check_name,
            check.model,
            check.column_name,
            check.failures,
        )
    level, status = (
        (logging.WARNING, "failed") if failed_checks else (logging.INFO, "passed")
    )
    log.log(level, "Data checks in %s %s", table.name, status)
    return not failed_checks


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each published model."""
    models = [(STAGING_VIEW, stage_prices(warehouse.read(PRICES)), "volume")]
    models += [
        (table.name, warehouse.read(table), col)
        for table, col in _CONTROL_COLUMNS.items()
    ]
    totals = [
        df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.coalesce(overflow_safe_sum(col), F.lit(0)).alias("control_total"),
        )
        for name, df, col in models
    ]
    return reduce(lambda left, right: left.union(right), totals)


def _get_report_builders(
    warehouse: Warehouse, as_of: date, settings: MartSettings
) -> dict[Table, Callable[[], DataFrame]]:
    calendar = warehouse.read(CALENDAR)
    dimension = warehouse.read(FUNDS)
    current_versions = get_current_versions(dimension)
    versions = dimension if settings.point_in_time else current_versions
    full_star = StarSchema.from_fact(warehouse.read(FACT), calendar, versions)

    def read_recent_star(lookback_days: int) -> StarSchema:
        fact = warehouse.read_since(FACT, as_of - timedelta(lookback_days))
        if not settings.point_in_time:
            return StarSchema.from_fact(fact, calendar, current_versions)
        # Join on symbol so each fund gets one report row even if it changed in the lookback window.
        symbols = dimension.select("etf_key", "symbol")
        bars = StarSchema.from_fact(fact, calendar, symbols).rows().drop("etf_key")
        return StarSchema(bars, current_versions, "symbol")

    volatility_days = settings.volatility_days
    correlation_days = settings.correlation_days
    return {
        DAILY_PERFORMANCE: lambda: reports.daily_performance(full_star, calendar),
        VOLATILITY_RANKING: lambda: reports.volatility_ranking(
            read_recent_star(volatility_days), as_of, volatility_days
        ),
        BENCHMARK_CORRELATION: lambda: reports.benchmark_correlation(
            read_recent_star(correlation_days),
            as_of,
            correlation_days,
            settings.benchmark,
        ),
        PRICE_CUBE: lambda: price_cube(full_star),
    }
