"""Fault injection that simulates a job crashing at a chosen write."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at_write(
    is_target: Callable[[str], bool], when: str, skip: int = 0
) -> Iterator[None]:
    """Fail `before`, `after` or `during` a write to a matching path, after `skip` such writes.

    Failing during an overwrite leaves the worst-case state: old files deleted, new files missing.
    """
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count()

    def failing_write(writer: DataFrameWriter, path: str, **options) -> None:
        if not is_target(path) or next(write_counter) != skip:
            return original_write(writer, path, **options)
        existing_files = set(Path(path).rglob("*.parquet"))
        if when != "before":
            original_write(writer, path, **options)
        if when == "during":
            for new_file in sorted(set(Path(path).rglob("*.parquet")) - existing_files)[
                ::2
            ]:
                new_file.unlink()
        raise Stopped(path)

    with patch.object(DataFrameWriter, "parquet", failing_write):
        yield
