"""Streaming job that consumes fund attribute observations."""

from functools import partial

from pyspark.sql import DataFrame

from quotemill.plans.funds import replay_observations
from quotemill.sources.tables import FUNDS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import run_stream


def stream_funds(
    warehouse: Warehouse, observations: DataFrame, every: str | None = None
) -> None:
    """Update the fund dimension; late-arriving observations may split or remove earlier versions.

    Each batch rebuilds history only for the funds it contains.
    """
    warehouse.prepare(FUNDS)
    run_stream(
        warehouse,
        FUNDS.name,
        observations,
        partial(replay_observations, warehouse),
        every,
    )
