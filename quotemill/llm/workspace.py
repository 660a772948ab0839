"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.folders import Folder
from quotemill.sources.scratch import create_scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_SPARK_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch of texts expands to several times its size in a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def keep(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and return a DataFrame that reads it back.

    By default, the files last for the lifetime of the application.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid4().hex}"
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SPARK_CONF}
    _apply_spark_conf(spark, _WRITE_SPARK_CONF)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        _apply_spark_conf(spark, original_conf)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `keep` whose tables are deleted if the block exits successfully."""
    with Folder(spark, create_scratch_folder(spark)).working_child(
        "_SUCCESS"
    ) as folder:
        yield partial(keep, folder=folder.path)


def _apply_spark_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
