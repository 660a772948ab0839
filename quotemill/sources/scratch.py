"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.folders import Folder
from quotemill.sources.tables import PARQUET_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quotemill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).session_child().path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to compute them once and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet so that reads of wide data benefit from column pruning.

    The data is written under `folder`, which defaults to a new scratch directory.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
