"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)

    def child(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.create(self._hadoop_path(f"{self.path}/{name}")).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this directory."""
        with closing(
            self._files.create(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a text file, or an empty string if it does not exist."""
        path = self._hadoop_path(f"{self.path}/{name}")
        if not self._files.exists(path):
            return ""
        with closing(self._files.open(path)) as stream:
            return stream.readAllBytes().decode()

    def session_child(self) -> Self:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.child(uuid4().hex)
        child.create()
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def working_child(self, marker: str) -> Iterator[Self]:
        """Yield a new subdirectory. On success, delete its `marker` file, then the directory."""
        child = self.child(uuid4().hex)
        child.create()
        yield child
        self._files.delete(self._hadoop_path(f"{child.path}/{marker}"), False)
        self._files.delete(child._location, True)
