"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are optional and do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The benchmark symbol skews every feed, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, and streams repeat the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_ROWS_SETTING = "spark.quotemill.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# In local mode, listing monthly partitions on the driver is faster than launching a listing job.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings. `master` defaults to the launcher's."""
    local_settings = _LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("quotemill")
    builder = builder.config(map={**SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep all executors busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def fits_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Return whether `num_keys` keys can be broadcast to avoid shuffling a large table."""
    return num_keys <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small input splits for tasks that widen and sort highly compressed rows."""
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "16m")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return the results. Wait for all before raising."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
