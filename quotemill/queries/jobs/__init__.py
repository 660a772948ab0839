"""Queries that run jobs end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import dashboards, load, marts, refresh, setup
from quotemill.queries.context import (
    LAST_RUN_DAY,
    STORED_ON,
    read,
    create_scratch_warehouse,
)
from quotemill.sources.tables import (
    API_PAYLOADS,
    CALENDAR,
    WATERMARKS,
    DIM_ETF,
    ETF_METADATA,
    FUNDS,
    MARKETS,
    PRICES,
    VOLATILITY_RANKING,
)

# The two daily rankings are not part of the standard export.
_EXCLUDED_DASHBOARDS = ("leaderboard", "best_fund_per_day")


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a warehouse with the listed funds and markets and return its fund dimension."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.init_warehouse(warehouse, *read(spark, folder, ETF_METADATA, MARKETS))
    return DIM_ETF.conform(warehouse.read(FUNDS))


def rebuild_marts(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Rebuild and validate all six models and return their row counts and control totals."""
    warehouse = create_scratch_warehouse(
        spark, folder, PRICES, CALENDAR, FUNDS, MARKETS
    )
    marts.rebuild_marts(warehouse, *read(spark, folder, ETF_METADATA), as_of)
    return marts.compute_control_totals(warehouse)


def refresh_warehouse(
    spark: SparkSession, folder: str, as_of: date = LAST_RUN_DAY
) -> DataFrame:
    """Run the full weekday job on the fund list and responses and return the volatility report."""
    warehouse = create_scratch_warehouse(
        spark, folder, PRICES, WATERMARKS, CALENDAR, FUNDS, MARKETS
    )
    refresh.refresh_warehouse(
        warehouse, *read(spark, folder, API_PAYLOADS, ETF_METADATA), as_of
    )
    return warehouse.read(VOLATILITY_RANKING)


def export_dashboards(
    spark: SparkSession, folder: str, as_of: date = STORED_ON
) -> DataFrame:
    """Build the marts, load newer responses, export ten dashboards and return one row for each."""
    warehouse = create_scratch_warehouse(
        spark, folder, PRICES, WATERMARKS, CALENDAR, FUNDS, MARKETS
    )
    marts.rebuild_marts(warehouse, *read(spark, folder, ETF_METADATA), as_of)
    load.load_responses(warehouse, *read(spark, folder, API_PAYLOADS))
    available = dashboards.dashboards()
    selected = {
        name: available[name] for name in available if name not in _EXCLUDED_DASHBOARDS
    }
    return dashboards.export_dashboards(warehouse, selected)
