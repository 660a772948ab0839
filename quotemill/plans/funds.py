"""Jobs that maintain the fund dimension table (SCD Type 2)."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators import funds
from quotemill.operators.fund_history import get_baseline_keys, replay_history
from quotemill.operators.skew import Salting
from quotemill.session import run_concurrently
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    FIRST_SIGHTINGS,
    FORMER_VERSIONS,
    FUND_OBSERVATIONS,
    FUNDS,
)
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class FundChanges(NamedTuple):
    new: int
    updated: int


def maintain_funds(
    warehouse: Warehouse, fund_list: DataFrame, effective_date: date
) -> FundChanges:
    """Insert a version for each new or changed fund, and expire the versions they supersede."""
    _validate_unique_symbols(fund_list)
    warehouse.prepare(FUNDS)
    dimension_df = warehouse.read(FUNDS)
    diff_df = funds.diff_fund_list(dimension_df, fund_list)
    diff_df = materialize(diff_df.filter(F.col("change_type") != funds.UNCHANGED))

    counts = dict(diff_df.groupBy("change_type").count().collect())
    if counts:
        warehouse.rewrite(
            FUNDS, funds.apply_changes(dimension_df, diff_df, effective_date)
        )
    changes = FundChanges(counts.get(funds.NEW, 0), counts.get(funds.UPDATED, 0))
    log.info("Fund dimension: %d new and %d updated funds", *changes)
    return changes


def seed_funds(warehouse: Warehouse, fund_list: DataFrame) -> None:
    """Insert the listed funds that have no version in the dimension, leaving existing funds unchanged."""
    _validate_unique_symbols(fund_list)
    warehouse.prepare(FUNDS)
    warehouse.append(
        FUNDS, funds.build_initial_versions(warehouse.read(FUNDS), fund_list)
    )


def replay_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Update the dimension from dated observations, recording every change as a version.

    All observations are stored, along with each fund's baseline version. Late-arriving observations
    are therefore applied in the correct order, and duplicates have no effect.
    Only the buckets of the observed funds are rewritten.
    """
    warehouse.prepare(FUNDS, FUND_OBSERVATIONS, FIRST_SIGHTINGS)
    symbols_df = observations.select("symbol").distinct()
    read_affected_buckets = partial(
        warehouse.read_units, units=warehouse.units_of(FUNDS, observations)
    )
    dimension_df = read_affected_buckets(FUNDS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_absent(
            FIRST_SIGHTINGS, get_baseline_keys(dimension_df, symbols_df)
        ),
        lambda: warehouse.insert_absent(FUND_OBSERVATIONS, observations.distinct()),
    )
    stored_df = read_affected_buckets(FUND_OBSERVATIONS)
    history_df = materialize(
        Salting.measure(stored_df, ["symbol"], ["entry_id"]).join(stored_df, symbols_df)
    )
    existing_keys_df = warehouse.read(FUNDS).select("etf_key")
    replayed_df = replay_history(
        dimension_df,
        history_df,
        read_affected_buckets(FIRST_SIGHTINGS),
        existing_keys_df,
    )
    warehouse.rewrite(FUNDS, replayed_df)


def repair_funds(warehouse: Warehouse) -> None:
    """Repair overlaps, gaps and incorrect flags in the dimension, after archiving the original rows."""
    warehouse.prepare(FUNDS, FORMER_VERSIONS)
    repaired_df = materialize(funds.repair_versions(warehouse.read(FUNDS)))
    original_df = repaired_df.filter("is_repaired").select(
        "etf_key", "symbol", "former.*"
    )
    if not original_df.isEmpty():
        warehouse.append(
            FORMER_VERSIONS, original_df.subtract(warehouse.read(FORMER_VERSIONS))
        )
        warehouse.rewrite(FUNDS, repaired_df)


def _validate_unique_symbols(fund_list: DataFrame) -> None:
    duplicates = fund_list.groupBy("symbol").count().filter("count > 1").take(5)
    if duplicates:
        examples = ", ".join(sorted(repr(row.symbol) for row in duplicates))
        raise ValueError(
            f"The fund list names symbols more than once, such as {examples}"
        )
