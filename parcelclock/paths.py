"""Paths on the cluster's file system, and the shared folder for intermediate job data."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelclock.session import is_single_node, settings

Folder = str | os.PathLike
Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are not read after its table is written, so they can be removed without
# waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SharedPath(os.PathLike):
    """A path on any Hadoop-compatible file system, for marker files and other small metadata."""

    def __init__(self, spark: SparkSession, path: Folder):
        self.spark = spark
        self._text = os.fspath(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    __fspath__ = __repr__ = __str__

    def __truediv__(self, name: str) -> "SharedPath":
        child = SharedPath(self.spark, f"{self}/{name}")
        # Reuse these handles, because looking them up takes several JVM calls.
        child._path_type, child._files = self._path_type, self._files
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @cached_property
    def _path_type(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _path(self):
        return self._path_type(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of this folder's direct children that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def folders_with(self, marker: str) -> list[str]:
        """List the names of the direct subfolders that contain the marker file."""
        statuses = self._files.globStatus((self / "*" / marker)._path) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def move_to(self, target: "SharedPath") -> None:
        """Move this file within the same file system. Do nothing if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if not target.exists() and not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder that every executor can reach, which the cluster names in spark.checkpoint.dir.

    Only a session on one machine may go without; it gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_single_node(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_folder = tempfile.mkdtemp(prefix="parcelclock-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        context.setCheckpointDir(temp_folder)
        folder = context.getCheckpointDir()
    return SharedPath(spark, folder)


def resolve_job_folder(
    spark: SparkSession, prefix: str, folder: Folder | None = None
) -> SharedPath:
    """Return ``folder`` if given, or else a new unique path under the shared folder."""
    if folder is not None:
        return SharedPath(spark, folder)
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame under the shared folder and read it back to truncate its lineage."""
    return _write_and_reload(df, resolve_job_folder(df.sparkSession, prefix))


@contextmanager
def scratch_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Yield a new folder that is deleted on success and kept for recovery on failure."""
    folder = parent / uuid.uuid4().hex
    folder._files.mkdirs(folder._path)
    yield folder
    folder._files.delete(folder._path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` for intermediate tables that are deleted on success."""
    with scratch_folder(get_shared_folder(spark)) as folder, settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda df: _write_and_reload(df, folder / uuid.uuid4().hex)


def _write_and_reload(df: DataFrame, path: SharedPath) -> DataFrame:
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
