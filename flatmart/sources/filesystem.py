"""Hadoop FileSystem path helpers and scratch folders on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class Location:
    """A file or folder accessible to Spark on local disk, HDFS or an object store."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def has_entries(self) -> bool:
        """Return True if the folder exists and is not empty, without listing all its entries."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.listStatusIterator(path).hasNext()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def make_folder(self) -> "Location":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def touch(self) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        fs, path = self._resolve()
        fs.create(path, True).close()

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_folder(self, label: str) -> "OwnFolder":
        """Create a uniquely named subfolder prefixed with `label`."""
        folder = OwnFolder(self.spark, (self / f"{label}-{uuid.uuid4().hex}").path)
        folder.make_folder()
        return folder


class OwnFolder(Location):
    """A folder created by this run. Only these folders may be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def shared_folder(spark: SparkSession) -> Location:
    """Return a folder that all executors can access and that survives executor loss.

    Uses the checkpoint directory, falling back to the system temp directory only in local mode.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if path:
        return Location(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
        )
    return Location(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a scratch folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = shared_folder(spark).new_folder(f"flatmart-{label}")
    if (scope := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
