"""A landing zone for feeding a streaming job one file at a time."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import Warehouse
from quotemill.sources import tables
from quotemill.sources.inputs import stream_input
from tests.support.rows import make_arrow_table
from tests.support.stops import stop_at_write


class LandingZone:
    """A table's landing directory and a streaming job that reads one file per micro-batch."""

    def __init__(
        self, warehouse: Warehouse, table: tables.Table, folder: Path, job: Callable
    ):
        self.warehouse = warehouse
        self.table = table
        self.folder = folder
        self.job = job

    def land(self, rows: list[tuple]) -> None:
        file_index = len(list(self.folder.glob("*.parquet")))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), path)
        os.utime(path, (1_700_000_000 + file_index,) * 2)

    def run(self) -> None:
        spark = self.warehouse.spark
        pattern = f"{self.folder}/*.parquet"
        self.job(
            self.warehouse, stream_input(spark, self.table, pattern, files_per_batch=1)
        )

    def run_roughly(self, rows: list[tuple], crash_at: tables.Table) -> None:
        """Process a third of the rows, land the rest with duplicates, crash mid-batch, restart."""
        chunk_size = len(rows) // 3
        self.land(rows[:chunk_size])
        self.run()
        self.land(rows[chunk_size : 2 * chunk_size])
        self.land(rows[2 * chunk_size :] + rows[: 2 * chunk_size : 5])
        with stop_at_write(self.warehouse.path(crash_at).__eq__, "during"):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self.run()
        self.run()
