"""Incremental load of landed quote responses into the raw layer."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cursors import advance_cursors
from quotemill.operators.load_plan import is_run_cutoff, mark_stored, plan_load
from quotemill.operators.responses import API_ERROR, HTTP_ERROR, INVALID, RATE_LIMITED
from quotemill.session import run_concurrently
from quotemill.sources.redo import RedoLog
from quotemill.sources.scratch import materialize_columns
from quotemill.sources.tables import (
    WATERMARKS,
    ENDED_RUNS,
    LOAD_AUDIT,
    PLANNED_BARS,
    PRICES,
    REQUEST_KEY,
    Table,
)
from quotemill.sources.warehouse import PartitionKey, Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_FAILURES = 10
_PLANNED_AUDIT = replace(LOAD_AUDIT, period=None)


class LoadReport(NamedTuple):
    """Totals for the given requests. A rate limit also ends a run but is not counted as a failure."""

    requests: int
    inserted: int
    updated: int
    rate_limited_runs: int
    failed_runs: int


def load_responses(warehouse: Warehouse, payloads_df: DataFrame) -> LoadReport:
    """Load requests not yet in the audit table, writing their bars, watermarks and audit rows.

    A request's outcome depends on watermarks that the load itself advances. The full plan is
    therefore saved to a redo log before any table changes, and a restart replays it without replanning.
    """
    warehouse.prepare(PRICES, WATERMARKS, LOAD_AUDIT, ENDED_RUNS)
    days = warehouse.units_of(LOAD_AUDIT, payloads_df)
    # Some bars may already be written on a retry, so use a merge to look them up again.
    redo_log = RedoLog(
        warehouse.redo_folder("load"),
        partial(_apply_load_plan, warehouse, warehouse.merge),
    )
    redo_log.resume()
    redo_log.run(
        partial(_write_load_plan, warehouse, payloads_df, days),
        partial(_apply_load_plan, warehouse, warehouse.apply_changes),
    )
    request_keys_df = payloads_df.select(REQUEST_KEY).distinct()
    return _build_load_report(
        warehouse.read_units(LOAD_AUDIT, days).join(request_keys_df, REQUEST_KEY)
    )


def _write_load_plan(
    warehouse: Warehouse, payloads_df: DataFrame, days: list[PartitionKey], folder: str
) -> None:
    plan_store = Warehouse(warehouse.spark, folder)
    audit_df = None
    ended_runs_df = None
    if warehouse.holds(LOAD_AUDIT):
        audit_df = warehouse.read_units(LOAD_AUDIT, days)
        ended_runs_df = warehouse.read_units(
            ENDED_RUNS, warehouse.units_of(ENDED_RUNS, payloads_df)
        )
    materialize_fn = partial(materialize_columns, folder=folder)
    plan = plan_load(
        payloads_df, warehouse.read(WATERMARKS), audit_df, ended_runs_df, materialize_fn
    )
    existing_prices_df = warehouse.read_units(
        PRICES, warehouse.units_of(PRICES, plan.bars)
    )
    plan_store.append(PLANNED_BARS, mark_stored(plan.bars, existing_prices_df))
    plan_store.append(_PLANNED_AUDIT, plan.audit(plan_store.read(PLANNED_BARS)))


def _apply_load_plan(
    warehouse: Warehouse, upsert: Callable[[Table, DataFrame], None], folder: str
) -> None:
    bars_df, audit_df = map(
        Warehouse(warehouse.spark, folder).read, (PLANNED_BARS, _PLANNED_AUDIT)
    )
    upsert(PRICES, bars_df)
    watermarks_df = advance_cursors(
        warehouse.read(WATERMARKS), bars_df, F.col("fetched_at")
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.rewrite, WATERMARKS, watermarks_df),
        partial(warehouse.insert_absent, LOAD_AUDIT, audit_df),
        partial(warehouse.insert_absent, ENDED_RUNS, audit_df.filter(is_run_cutoff())),
    )


def _build_load_report(audit_df: DataFrame) -> LoadReport:
    # A failure or rate limit skips the rest of the run, so each one corresponds to exactly one run.
    has_failed = F.col("status").isin(HTTP_ERROR, API_ERROR, INVALID)
    totals = audit_df.agg(
        F.count("*"),
        F.sum("inserted"),
        F.sum("updated"),
        F.count_if(F.col("status") == RATE_LIMITED),
        F.count_if(has_failed),
    ).first()
    report = LoadReport(*(total or 0 for total in totals))
    log.info("%s", report)
    if report.failed_runs or report.rate_limited_runs:
        latest_cutoffs = (
            audit_df.filter(is_run_cutoff())
            .orderBy(F.desc("fetched_at"))
            .take(_MAX_LOGGED_FAILURES)
        )
        log.warning(
            "%d runs failed and %d met a rate limit; %s lists them all. The latest: %s",
            report.failed_runs,
            report.rate_limited_runs,
            LOAD_AUDIT.name,
            "; ".join(
                f"{row.run_id} at {row.symbol} ({row.reason}) {row.message or ''}".strip()
                for row in latest_cutoffs
            ),
        )
    return report
