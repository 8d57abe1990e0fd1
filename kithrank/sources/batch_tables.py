"""Parquet tables with exactly-once batch writes.

Each batch is written to its own folder and committed by adding a marker file. An interrupted write
leaves a folder without a marker, which readers ignore, and retried batches are deduplicated by batch
ID. Nothing is renamed or modified in place, so the guarantee also holds on object stores. Each table
supports only one writer at a time.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from kithrank.operators.skew import first_per_group
from kithrank.schemas import LONG, STRING, Layout, struct
from kithrank.session import empty_frame
from kithrank.sources import files

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
DELETED = "deleted"

_COMMIT_MARKER = "_COMMITTED"
_BATCH, _FULL = "batch", "full"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<sequence>\d+)-(?P<kind>{_BATCH}|{_FULL})-(?P<label>.*)-[0-9a-f]+"
)


@dataclass(frozen=True)
class _Commit:
    sequence: int
    kind: str
    label: str
    path: str


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._known: dict[str, _Commit] = {}
        self._own_folders: list[files.ManagedFolder] = []

    def has_batch(self, batch_id: str | int) -> bool:
        return bool(self._commits_of(batch_id))

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        """Append ``df`` unless this batch has already been committed."""
        if not self.has_batch(batch_id):
            self._write(df, _BATCH, _encode_batch_id(batch_id))

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._read(self._commits_of(batch_id)).drop("_sequence")

    def read(self) -> DataFrame:
        return self._read(self._commits()).drop("_sequence")

    def _commits(self) -> list[_Commit]:
        for name in files.list_names(self.spark, self.path):
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if (
                match
                and name not in self._known
                and files.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
            ):
                self._known[name] = _Commit(
                    int(match["sequence"]), match["kind"], match["label"], path
                )
        return sorted(self._known.values(), key=lambda commit: commit.sequence)

    def _commits_of(self, batch_id: str | int) -> list[_Commit]:
        return [
            commit
            for commit in self._commits()
            if (commit.kind, commit.label) == (_BATCH, _encode_batch_id(batch_id))
        ]

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        sequence = 1 + max((commit.sequence for commit in self._commits()), default=0)
        self._own_folders.append(
            files.ManagedFolder(
                self.spark, self.path, f"{sequence:010d}-{kind}-{label}"
            )
        )
        folder = self._own_folders[-1].path
        typed_columns = (col(field.name).cast(field.dataType) for field in self._schema)
        df.select(
            *typed_columns, lit(sequence).cast(LONG).alias("_sequence")
        ).write.parquet(folder, "append")
        files.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _read(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self._schema, *struct(_sequence=LONG)])
        if not commits:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts.

    Each batch writes only its changes, which readers merge with the latest full snapshot. The table is
    compacted into a new snapshot every ``batches_per_copy`` batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, batches_per_copy: int = 32
    ):
        super().__init__(
            spark, path, StructType([*layout.schema, *struct(outcome=STRING)])
        )
        self.layout = layout
        self._batches_per_copy = batches_per_copy

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already has commits."""
        if not self._commits():
            self._write_full_copy(df)

    def upsert(self, changes: DataFrame, batch_id: str | int) -> None:
        """Idempotently upsert a batch with one row per changed key. An ``outcome`` of "deleted" removes the key."""
        with_outcome = (
            changes
            if "outcome" in changes.columns
            else changes.withColumn("outcome", lit(UPDATED))
        )
        self.append(with_outcome, batch_id)
        if len(self._current_commits()[1]) >= self._batches_per_copy:
            self._write_full_copy(self.read())

    def read(self) -> DataFrame:
        snapshot_commits, batch_commits = self._current_commits()
        df = self._read(snapshot_commits)
        if batch_commits:
            changes = self._read(batch_commits)
            latest = (
                first_per_group(changes, self.layout.key, [desc("_sequence")])
                if batch_commits[1:]
                else changes
            )
            unchanged = df.join(changes, self.layout.key, "left_anti")
            df = unchanged.unionByName(latest.filter(col("outcome") != DELETED))
        return df.select(self.layout.columns)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table, then delete the older versions written by this instance."""
        self._write_full_copy(df)
        while self._own_folders[1:]:
            self._own_folders.pop(0).remove()
        self._known.clear()

    def superseded_folders(self) -> list[str]:
        """List the folders of older versions and interrupted writes, which readers no longer use."""
        active_paths = {
            commit.path for commits in self._current_commits() for commit in commits
        }
        names = filter(
            _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        folders = (f"{self.path}/{name}" for name in names)
        return [folder for folder in folders if folder not in active_paths]

    def _write_full_copy(self, df: DataFrame) -> None:
        self._write(df.withColumn("outcome", lit(KEPT)), _FULL, "copy")

    def _current_commits(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest full snapshot commit, if any, and the batch commits after it."""
        snapshot_commits, batch_commits = [], []
        for commit in self._commits():
            if commit.kind == _FULL:
                snapshot_commits, batch_commits = [commit], []
            else:
                batch_commits.append(commit)
        return snapshot_commits, batch_commits


def _encode_batch_id(batch_id: str | int) -> str:
    """Encode a batch ID so that it is safe to use in paths, globs and URIs."""
    return quote(str(batch_id), safe="").replace("%", "@")
