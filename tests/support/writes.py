"""Helpers for capturing a job's writes and inspecting their physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def recorded_plans() -> Iterator[list[tuple[str, str]]]:
    """Record the path and physical plan of every Parquet write within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?!SinglePartition)", plan))
