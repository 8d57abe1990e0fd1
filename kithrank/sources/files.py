"""Hadoop FileSystem helpers for HDFS, object stores and local disks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def unique_token() -> str:
    """Generate a random token that keeps names unique across runs."""
    return uuid.uuid4().hex[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, target = _resolve(spark, path)
    file_system.create(target, False).close()


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the block succeeds.

    This keeps partial or duplicate output from appearing at ``path``. Nothing is deleted: existing output
    is moved to a sibling path prefixed with ``_replaced``, which Spark's readers skip.
    """
    file_system, target = _resolve(spark, path)
    parent = target.getParent().toString()
    suffix = f"{target.getName()}-{unique_token()}"
    staging_path = f"{parent}/_staging-{suffix}"
    yield staging_path
    if file_system.exists(target):
        _rename(spark, path, f"{parent}/_replaced-{suffix}")
    _rename(spark, staging_path, path)


class ManagedFolder:
    """A new, uniquely named folder. An instance can only delete the folder that it created."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{unique_token()}"
        self._file_system, self._folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._folder)
        self._file_system.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._folder)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    file_system, source = _resolve(spark, old)
    if not file_system.rename(source, _resolve(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
