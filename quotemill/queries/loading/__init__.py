"""Ingest bars into the warehouse from raw API responses and the price feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import cursors, feed, responses
from quotemill.operators.load_failures import build_failure_report
from quotemill.operators.load_plan import OUTCOME_COLUMNS, mark_stored, plan_load
from quotemill.plans import deliveries
from quotemill.plans.load import load_responses
from quotemill.plans.marts import rebuild_fact
from quotemill.queries.context import (
    BACKFILLED_AT,
    STORED_AT,
    read,
    create_scratch_warehouse,
)
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    API_PAYLOADS,
    CALENDAR,
    WATERMARKS,
    ETF_METADATA,
    ETF_PRICES,
    FACT,
    FUNDS,
    LOAD_AUDIT,
    MARKETS,
    PRICE_FEED,
    PRICES,
)

log = logging.getLogger(__name__)


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each raw API response as usable, rate limited or failed."""
    return responses.classify_payloads(*read(spark, folder, API_PAYLOADS))


def parse_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Parse usable responses into typed bars and log the number dropped for invalid dates."""
    series = materialize(responses.parse_series(*read(spark, folder, API_PAYLOADS)))
    if invalid_count := responses.explode_invalid_dates(series).count():
        log.warning(
            "Left out %d entries with bad dates; bad_series_dates lists them",
            invalid_count,
        )
    return responses.explode_daily_bars(series)


def bad_series_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries in usable responses whose date is not a valid year-month-day."""
    return responses.explode_invalid_dates(
        responses.parse_series(*read(spark, folder, API_PAYLOADS))
    )


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each fetch run completed, was rate limited or failed, and where it stopped."""
    return responses.get_run_outcomes(*read(spark, folder, API_PAYLOADS))


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed funds that earlier runs missed and the next run must request."""
    return responses.find_funds_to_refetch(
        *read(spark, folder, API_PAYLOADS, ETF_METADATA, WATERMARKS)
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load API responses incrementally from each symbol's watermark and return the price table."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES, WATERMARKS)
    load_responses(warehouse, *read(spark, folder, API_PAYLOADS))
    return ETF_PRICES.conform(warehouse.read(PRICES))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's load status, inserted and updated bar counts, and watermark."""
    plan = plan_load(*read(spark, folder, API_PAYLOADS, WATERMARKS))
    bars = mark_stored(plan.bars, *read(spark, folder, ETF_PRICES))
    return plan.audit(bars).select(OUTCOME_COLUMNS)


def load_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the responses and report why runs aborted and whether the missed data was recovered."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES, WATERMARKS)
    load_responses(warehouse, *read(spark, folder, API_PAYLOADS))
    return build_failure_report(warehouse.read(LOAD_AUDIT))


def filter_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated feed records dated after their symbol's watermark."""
    return cursors.filter_after_cursor(*read(spark, folder, PRICE_FEED, WATERMARKS))


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid feed record for each bar and return the price table."""
    warehouse = create_scratch_warehouse(spark, folder, PRICES)
    deliveries.upsert_deliveries(warehouse, *read(spark, folder, PRICE_FEED))
    return ETF_PRICES.conform(warehouse.read(PRICES))


def upsert_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted and updated bars per feed batch and symbol."""
    return feed.build_upsert_audit(*read(spark, folder, PRICE_FEED, ETF_PRICES))


def advance_watermarks(
    spark: SparkSession, folder: str, now: datetime = BACKFILLED_AT
) -> DataFrame:
    """Advance each symbol's watermark to its latest feed record and return the watermark table."""
    warehouse = create_scratch_warehouse(spark, folder, WATERMARKS)
    deliveries.advance_watermarks(warehouse, *read(spark, folder, PRICE_FEED), now)
    return warehouse.read(WATERMARKS)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving bars and corrections that a watermark-only load would silently drop."""
    return feed.find_ignored_corrections(
        *read(spark, folder, PRICE_FEED, ETF_PRICES, WATERMARKS)
    )


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Build each bar's revision history from its feed records."""
    return feed.build_bar_revisions(*read(spark, folder, PRICE_FEED))


def backfill_fact(
    spark: SparkSession, folder: str, now: datetime = BACKFILLED_AT
) -> DataFrame:
    """Merge the feed into the fact table and return it. Only changed rows get a new timestamp."""
    warehouse = create_scratch_warehouse(
        spark, folder, PRICES, CALENDAR, FUNDS, MARKETS
    )
    rebuild_fact(warehouse, STORED_AT)
    deliveries.backfill_fact(warehouse, *read(spark, folder, PRICE_FEED), now)
    return warehouse.read(FACT)
