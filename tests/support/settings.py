"""Spark session configuration for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quotemill.operators.skew import MIN_ROWS_SETTING
from quotemill.sources.warehouse import BUCKETS_SETTING

# Force large-table code paths on small tables. In this time zone, 2024-03-10 02:30 is in a DST gap.
CLUSTER_LIKE_CONF = {
    MIN_ROWS_SETTING: "3",
    BUCKETS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
