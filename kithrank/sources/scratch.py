"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results and the output of each iteration step are materialized there as Parquet. Unlike caching,
this survives executor loss, truncates the lineage and lets Spark plan the next step from the actual
data size. The folders are removed no later than application exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithrank.functions.rows import alias_columns
from kithrank.session import temporary_settings
from kithrank.sources.files import ManagedFolder

Arguments = ParamSpec("Arguments")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kithrank-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder that is removed when the enclosing ``scratch_scope`` or the application exits."""
    folder = ManagedFolder(spark, scratch_root(spark), f"kithrank-{label}")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit. DataFrames backed by them must not outlive the block."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path that does not exist yet, inside a new scratch folder."""
    return f"{scratch_folder(spark, label).path}/{label}"


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in a scratch folder, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the scratch folder early to free space. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``rows`` to a scratch table, computing the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    stored_df, folder = _store(
        rows.observe(observation, *alias_columns(_rows=F.count("*"), **metrics)),
        rows.schema,
    )
    observed_metrics = dict(observation.get)
    return Snapshot(stored_df, observed_metrics.pop("_rows"), observed_metrics, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, rows.schema)[0]


def materialized(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to eagerly materialize its result and remove its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            result = job(*args, **kwargs)
            stored_df, folder = _store(result, result.schema)
            _scoped_folders.get().remove(folder)
        _scoped_folders.get([]).append(folder)
        return stored_df

    return wrapper


def _store(rows: DataFrame, schema: StructType) -> tuple[DataFrame, ManagedFolder]:
    folder = scratch_folder(rows.sparkSession, "table")
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder.path, "append")
    return rows.sparkSession.read.schema(schema).parquet(folder.path), folder
