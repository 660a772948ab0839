"""Run a Structured Streaming query against a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> None:
    """Process available data and stop, or keep running at `trigger_interval` (e.g. "1 minute").

    Progress is checkpointed in the warehouse under `name`, and the next run resumes from there.
    """
    writer = stream_df.writeStream
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start(
        checkpointLocation=warehouse.stream_folder(name)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
