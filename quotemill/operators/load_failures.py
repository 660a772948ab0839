"""Report why load runs were aborted, using only the load audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import epoch_microseconds
from quotemill.operators.load_plan import SKIPPED, is_run_cutoff
from quotemill.operators.responses import (
    OK,
    RATE_LIMITED,
    REQUEST_COLUMNS,
    request_order,
)
from quotemill.operators.skew import Salting
from quotemill.operators.slicing import Slicing, min_before
from quotemill.sources.tables import REQUEST_KEY


def build_failure_report(audit: DataFrame) -> DataFrame:
    """Return each request that aborted a run, with its `reason` and the service's `message`.

    `skipped` counts the run's later requests. `recovered_at` is when the symbol was next loaded
    successfully, if ever. A rate limit also aborts a run, but has `is_failure` set to false.
    """
    skipped_counts = audit.filter(F.col("status") == SKIPPED).groupBy("run_id").count()
    return (
        _with_recovered_at(audit)
        .join(skipped_counts, "run_id", "left")
        .select(
            *REQUEST_COLUMNS,
            "http_status",
            "reason",
            "message",
            "bad_bar_date",
            (F.col("reason") != RATE_LIMITED).alias("is_failure"),
            F.zeroifnull("count").alias("skipped"),
            "recovered_at",
        )
    )


def _with_recovered_at(audit: DataFrame) -> DataFrame:
    """Return failures with `recovered_at`, using one reverse-chronological scan per symbol."""
    join_keys = ["symbol", "fetched_at"]
    successes = audit.filter(F.col("status") == OK).groupBy(*join_keys)
    successes = successes.agg(F.max(request_order()).alias("last_success"))
    failures = Salting.measure(audit, join_keys, REQUEST_KEY).join(
        audit.filter(is_run_cutoff()), successes, "left"
    )
    # Successes have a null status here. The reverse scan sorts them after failures with the same
    # timestamp.
    events = failures.unionByName(successes, allowMissingColumns=True)
    time_desc = -epoch_microseconds(F.col("fetched_at"))
    is_success = F.isnull("status")
    reverse_slicing = Slicing.measure(audit, ["symbol"], time_desc, is_success)
    same_time_recovery = F.when(
        F.col("last_success") > request_order(), F.col("fetched_at")
    )
    return (
        reverse_slicing.scan(
            events, later=min_before(F.when(is_success, F.col("fetched_at")))
        )
        .filter(~is_success)
        .withColumn("recovered_at", F.coalesce(same_time_recovery, "later"))
    )
