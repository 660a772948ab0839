"""Scheduler entry point for the end-to-end weekday job."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.plans.funds import FundChanges, maintain_funds
from quotemill.plans.load import LoadReport, load_responses
from quotemill.plans.marts import MartSettings, rebuild_marts
from quotemill.sources.tables import CALENDAR, MARKETS
from quotemill.sources.warehouse import Warehouse


class LoadFailed(RuntimeError):
    """Raised when fetch runs fail. Data already loaded is kept, but the marts are not rebuilt."""


class RefreshReport(NamedTuple):
    funds: FundChanges
    load: LoadReport
    checks_passed: bool


def refresh_warehouse(
    warehouse: Warehouse,
    payloads: DataFrame,
    fund_list: DataFrame,
    as_of: date,
    stop_on_failure: bool = False,
    settings: MartSettings = MartSettings(),
) -> RefreshReport:
    """Update the fund dimension, load the responses, rebuild the marts and run the checks.

    A failed request aborts only its own run. With `stop_on_failure`, any failed run in `payloads`
    blocks the mart rebuild, even a previously loaded one, so pass only the current day's responses
    when using that option.
    """
    warehouse.require(CALENDAR, MARKETS)
    funds = maintain_funds(warehouse, fund_list, as_of)
    load = load_responses(warehouse, payloads)
    if stop_on_failure and load.failed_runs:
        raise LoadFailed(f"{load.failed_runs} fetch runs failed; see the load audit")
    return RefreshReport(
        funds, load, rebuild_marts(warehouse, fund_list, as_of, settings=settings)
    )
