"""Streaming jobs that consume landed quote service responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import hour_start
from quotemill.operators.responses import get_request_statuses
from quotemill.plans.load import load_responses
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    API_HEALTH,
    WATERMARKS,
    LOAD_AUDIT,
    PRICES,
    REQUEST_STATUSES,
)
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import run_stream


def stream_load(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> None:
    """Load responses incrementally in fetch order, with the same result as a single batch load.

    All state is stored in the warehouse: the watermarks, the audit table used to detect duplicate
    requests, and the runs cut off by an earlier batch. A failed request never stops the stream.
    """
    warehouse.prepare(PRICES, WATERMARKS, LOAD_AUDIT)
    run_stream(warehouse, "load", payloads, partial(load_responses, warehouse), every)


def stream_api_health(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> None:
    """Maintain hourly request counts by status; late arrivals count toward their event-time hour.

    Duplicates can arrive at any time, so seen requests are stored, partitioned by day. Each batch
    reads only the affected days and recomputes only the affected hours; the stream is stateless.
    """
    hour_col = hour_start(F.col("fetched_at")).alias("hour_start")

    def process_batch(batch_df: DataFrame) -> None:
        statuses = materialize(get_request_statuses(batch_df))
        warehouse.insert_absent(REQUEST_STATUSES, statuses)
        partitions = warehouse.units_of(REQUEST_STATUSES, statuses)
        hours = statuses.select(hour_col).distinct()
        hourly_stats = (
            warehouse.read_units(REQUEST_STATUSES, partitions)
            .groupBy(hour_col, "status")
            .agg(
                F.count("*").alias("requests"),
                F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
            )
        )
        warehouse.replace_groups(
            API_HEALTH, hours, hourly_stats.join(hours, "hour_start", "left_semi")
        )

    warehouse.prepare(API_HEALTH, REQUEST_STATUSES)
    run_stream(warehouse, API_HEALTH.name, payloads, process_batch, every)
