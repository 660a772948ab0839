"""Batch and streaming readers for input files with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.tables import Table

# Fail on records that do not match the schema instead of parsing them as nulls.
FILE_FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "multiLine": "true", "escape": '"'},
}


def read_input(
    spark: SparkSession, table: Table, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory using the schema of `table`."""
    return spark.read.load(path, file_format, table.ddl, **FILE_FORMATS[file_format])


def stream_input(
    spark: SparkSession,
    table: Table,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory, oldest first, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.options(**FILE_FORMATS[file_format])
    # By default, Spark skips late-arriving files over a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, table.ddl)


@dataclass(frozen=True)
class InputFolder:
    """An input directory with one Parquet file or directory per table, named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return read_input(self.spark, table, f"{self.path}/{table.name}.parquet")

    def stream(self, table: Table) -> DataFrame:
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        return stream_input(self.spark, table, f"{self.path}/{{{table.name}.parquet}}")
