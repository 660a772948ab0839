"""Jobs that load backfills and corrections from the price feed into the warehouse."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_literal
from quotemill.operators.cursors import advance_cursors
from quotemill.operators.feed import (
    get_latest_records,
    get_rejected_records,
    filter_valid_records,
)
from quotemill.plans.marts import (
    MartSettings,
    check_fact,
    build_fact_rows,
    is_fact_current,
    mark_fact_current,
)
from quotemill.session import run_concurrently
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    BAR_KEY,
    BAR_VALUES,
    CALENDAR,
    WATERMARKS,
    FACT,
    FUNDS,
    MARKETS,
    PRICES,
    REJECTED_DELIVERIES,
)
from quotemill.sources.warehouse import Warehouse

_VALUES_DIFFER = " OR ".join(f"new.{name} != old.{name}" for name in BAR_VALUES)


class UpsertResult(NamedTuple):
    """The `latest` record per bar, and the `changed` bars: updates if `is_stored`, otherwise inserts."""

    latest: DataFrame
    changed: DataFrame


def upsert_deliveries(warehouse: Warehouse, feed: DataFrame) -> UpsertResult:
    """Upsert each bar's latest valid record into the prices table and quarantine invalid rows.

    Stored bars keep their `feed_id`, so a late-arriving older record never overwrites a newer one.
    The result lets downstream jobs propagate the changes.
    """
    warehouse.prepare(PRICES, REJECTED_DELIVERIES)
    latest_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_latest_records(feed)),
        lambda: warehouse.insert_absent(
            REJECTED_DELIVERIES, get_rejected_records(feed)
        ),
    )
    is_newer = F.expr("old.feed_id IS NULL OR new.feed_id > old.feed_id")
    return UpsertResult(
        latest_df,
        warehouse.overlay(PRICES, latest_df, is_newer, F.expr(_VALUES_DIFFER)),
    )


def advance_watermarks(warehouse: Warehouse, feed: DataFrame, now: datetime) -> None:
    """Advance each symbol's stored watermark to its latest valid record."""
    warehouse.prepare(WATERMARKS)
    watermarks_df = warehouse.read(WATERMARKS)
    timestamp = timestamp_literal(now)
    warehouse.rewrite(
        WATERMARKS,
        advance_cursors(watermarks_df, filter_valid_records(feed), timestamp),
    )


def backfill_fact(
    warehouse: Warehouse,
    feed: DataFrame,
    now: datetime,
    settings: MartSettings = MartSettings(),
) -> bool:
    """Upsert the feed, then load only new and changed bars into the fact table, timestamped `now`.

    If the fact table was in sync with the prices, only the upsert's changes are applied. Otherwise,
    such as after a failure between the two writes, it is compared with all delivered bars so none
    is lost. Return whether the affected fact partitions satisfy their constraints afterwards.
    """
    warehouse.require(CALENDAR, MARKETS)
    warehouse.prepare(PRICES, FACT, FUNDS)
    was_current = is_fact_current(warehouse, settings)
    latest_df, changed_df = upsert_deliveries(warehouse, feed)

    def to_fact_rows(bars_df: DataFrame) -> DataFrame:
        return build_fact_rows(warehouse, bars_df, now, settings)

    if was_current:
        inserts_df = to_fact_rows(changed_df.filter("NOT is_stored")).withColumn(
            "is_stored", F.lit(False)
        )
        updates_df = to_fact_rows(changed_df.filter("is_stored")).withColumn(
            "is_stored", F.lit(True)
        )
        warehouse.apply_changes(FACT, materialize(inserts_df.union(updates_df)))
        mark_fact_current(warehouse)
    else:
        affected_prices_df = warehouse.read_units(
            PRICES, warehouse.units_of(PRICES, latest_df)
        )
        fact_df = materialize(
            to_fact_rows(affected_prices_df.join(latest_df, BAR_KEY, "left_semi"))
        )
        warehouse.merge(FACT, fact_df, F.expr(_VALUES_DIFFER))
    partitions = warehouse.units_of(FACT, to_fact_rows(latest_df))
    return check_fact(warehouse, warehouse.read_units(FACT, partitions))
