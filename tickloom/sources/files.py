"""Utilities for folders and small metadata files on any file system that Spark supports."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import runs_in_one_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MIN_FILE_BYTES, _MAX_FILE_BYTES = 2**19, 2**27


@dataclass(frozen=True)
class Location:
    """A path, accessed through the session's Hadoop file systems."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._target.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._target)

    def is_file(self) -> bool:
        return self._fs.isFile(self._target)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._target).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> "OwnPath":
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_path = self._target.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._target):
            raise FileExistsError(self.path)
        return OwnPath(self.spark, self.path)

    def stamp(self, mtime_ms: int) -> bool:
        """Set the modification time and return whether it took effect. Object stores ignore it."""
        self._fs.setTimes(self._target, mtime_ms, -1)
        return self._fs.getFileStatus(self._target).getModificationTime() == mtime_ms

    def new_folder(self, label: str) -> "OwnPath":
        """Return a unique subfolder path without creating the folder."""
        return OwnPath(self.spark, (self / f"{label}-{uuid.uuid4().hex}").path)

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._target) or []

    @cached_property
    def _target(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._target.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnPath(Location):
    """A file or folder created by the current run. Only these paths are ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._target, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._target)


def create_work_folder(spark: SparkSession, label: str) -> OwnPath:
    """Return a unique work folder path under the cluster's shared checkpoint directory."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
        spark.sparkContext.setCheckpointDir(root)
    return Location(spark, root).new_folder(label)


def resolve_target_folder(
    spark: SparkSession, target: str | None, label: str
) -> Location:
    """Return a job's output folder: ``target`` if given, otherwise a new work folder."""
    return Location(spark, target or create_work_folder(spark, label).path)


def estimate_file_count(spark: SparkSession, size: int) -> int:
    """Estimate the file count for ``size`` bytes, using all cores within the file size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_FILE_BYTES + 1
    )
    return max(parallelism, size // _MAX_FILE_BYTES + 1)


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    folder = create_work_folder(rows.sparkSession, label)
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
