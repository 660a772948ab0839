"""Data quality checks on the input and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import anomalies, quality, sessions
from quotemill.operators.cursors import reconcile_cursors
from quotemill.operators.staging import stage_prices
from quotemill.plans.deliveries import backfill_fact
from quotemill.plans.marts import rebuild_fact, run_checks
from quotemill.queries.context import (
    BACKFILLED_AT,
    STORED_AT,
    read,
    create_scratch_warehouse,
)
from quotemill.sources.tables import (
    CALENDAR,
    WATERMARKS,
    DIM_ETF,
    ETF_METADATA,
    ETF_METADATA_LOG,
    ETF_PRICES,
    FACT,
    FUNDS,
    MARKETS,
    PRICE_FEED,
    PRICES,
    QUALITY_REPORT,
)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine standard checks on staging and the fact table, and log the overall status."""
    prices, fact, fund_list = read(spark, folder, ETF_PRICES, FACT, ETF_METADATA)
    warehouse = create_scratch_warehouse(spark, folder)
    run_checks(warehouse, stage_prices(prices), fact, fund_list)
    return warehouse.read(QUALITY_REPORT)


def check_fact_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the fact table, then check key uniqueness and referential integrity."""
    warehouse = create_scratch_warehouse(
        spark, folder, PRICES, CALENDAR, FUNDS, MARKETS
    )
    rebuild_fact(warehouse, STORED_AT)
    backfill_fact(warehouse, *read(spark, folder, PRICE_FEED), BACKFILLED_AT)
    return quality.fact_constraints(
        *map(warehouse.read, (FACT, CALENDAR, FUNDS, MARKETS))
    )


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed records and fund observations with missing, too long or too large values."""
    return quality.find_column_violations(
        *read(spark, folder, PRICE_FEED, ETF_METADATA_LOG)
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate bar keys in the feed and flag those with conflicting values."""
    return quality.find_duplicate_bar_keys(*read(spark, folder, PRICE_FEED))


def check_accepted_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed symbols that are not in the fund list."""
    return quality.find_unlisted_symbols(*read(spark, folder, PRICE_FEED, ETF_METADATA))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars the marts drop due to a missing calendar date, fund or current version."""
    return quality.find_orphan_bars(*read(spark, folder, ETF_PRICES, DIM_ETF))


def check_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find fund versions with overlaps, gaps, inverted date ranges or incorrect flags."""
    return quality.find_version_violations(*read(spark, folder, DIM_ETF))


def check_bar_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars with implausible prices, volumes or dates."""
    return quality.find_implausible_bars(*read(spark, folder, ETF_PRICES))


def reconcile_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare watermarks with the stored bars to find symbols a restart would reload or skip."""
    return reconcile_cursors(*read(spark, folder, WATERMARKS, ETF_PRICES))


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each fund's history as date ranges to backfill."""
    return sessions.find_missing_sessions(*read(spark, folder, ETF_PRICES))


def suspected_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect overnight jumps that suggest share splits, which distort returns and drawdowns."""
    return anomalies.detect_suspected_splits(*read(spark, folder, ETF_PRICES))


def check_copied_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find funds with 20 or more bars whose prices duplicate another fund's."""
    return anomalies.detect_duplicate_bars(*read(spark, folder, ETF_PRICES))
