"""Folder operations on any Spark-supported file system, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, which supports local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._fs.getFileStatus(self._entry()).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist. Meant for small folders."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )

    def any_name(self) -> str | None:
        """Return the name of an arbitrary entry, if any, without listing the whole folder."""
        if not self.exists():
            return None
        entries = self._fs.listStatusIterator(self._entry())
        return entries.next().getPath().getName() if entries.hasNext() else None

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI of the folder."""
        return self._fs.makeQualified(self._entry()).toUri().toString()

    def make(self) -> Folder:
        self._fs.mkdirs(self._entry())
        return self

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._entry().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = "."):
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A new, uniquely named folder under ``spark.checkpoint.dir`` that is removed when the application ends.

    Only a local session may leave that setting out, because a temporary folder on one machine is out of reach of
    executors on the others.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        sc = spark.sparkContext
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="warchest-"))
            checkpoint_dir = sc.getCheckpointDir()
        super().__init__(
            spark, f"{checkpoint_dir.rstrip('/')}/warchest-{purpose}-{uuid.uuid4().hex}"
        )
        self.make()
        self._fs.deleteOnExit(self._entry())

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to this folder as Parquet and return a DataFrame backed by its files."""
        rows.write.parquet(
            self.path, mode="append", partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the folder immediately. Scratch folders are the only folders the library ever deletes."""
        self._fs.delete(self._entry(), True)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics
    for choosing between a broadcast and a shuffle. With ``partition_by``, downstream steps that filter on those
    columns benefit from partition pruning.
    """
    return ScratchFolder(rows.sparkSession, purpose).store(rows, partition_by)


class IterationMaterializer:
    """Materializes the state of an iterative algorithm, deleting the previous iteration's files after each write."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._current: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._current = self._current, ScratchFolder(
            rows.sparkSession, self._purpose
        )
        materialized_df = self._current.store(rows)
        if previous_folder:
            previous_folder.discard()
        return materialized_df
