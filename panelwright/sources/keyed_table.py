"""A versioned Parquet table with atomic upserts and deletes by key."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from panelwright.errors import MissingInputError
from panelwright.operators.aggregate import latest_per_key
from panelwright.sources.files import glob_paths, resolve_path

DELETED = "_deleted"
_VERSION = "_version"
_COMMIT = re.compile(
    r"(?P<path>.*/(?P<version>\d+)\.(?P<kind>changes|snapshot)\.\w+)/_SUCCESS"
)


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class VersionedTable:
    """A merge-on-read table stored as a snapshot plus one directory of changes per later update.

    An update writes only the changed rows to a new directory, which is committed once Spark writes
    its ``_SUCCESS`` marker. An interrupted write therefore leaves the previous version intact. Keys
    must not be null, and concurrent writers are not supported.

    Every ``compact_every`` updates are compacted into a new snapshot. Files are never deleted:
    :meth:`superseded` lists the directories that a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_every = compact_every
        self._written: list[_Commit] = []

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def read(self) -> DataFrame:
        """Read the current version. The result is unaffected by later updates."""
        if not (live_commits := self._live_commits()):
            raise MissingInputError(f"no table is stored at {self.folder}")
        return self._merged(live_commits)

    def update(self, changes: DataFrame, version: int | None = None) -> bool:
        """Upsert one row per key, and delete the keys whose ``DELETED`` column is true.

        Returns False without writing if ``version`` is already committed, which makes batch replays
        idempotent. The directory is listed only on the first update, so a long-running writer
        doesn't slow down as commits accumulate.
        """
        live_commits, self._written = self._written or self._live_commits(), []
        current_version = live_commits[-1].version if live_commits else -1
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if live_commits:
            commit_df = changes.withColumn(_VERSION, expr(f"{version}L"))
            kind = "changes"
        else:
            commit_df = changes.where(~col(DELETED)).drop(DELETED)
            kind = "snapshot"
        live_commits = [*live_commits, self._write(commit_df, version, kind)]
        if len(live_commits) > self.compact_every:
            live_commits = [
                self._write(self._merged(live_commits), version, "snapshot")
            ]
        self._written = live_commits
        return True

    def superseded(self) -> list[str]:
        """List the commit directories that the current version no longer needs."""
        live_commits = self._live_commits()
        return [
            commit.path
            for commit in self._commits()
            if live_commits and commit < live_commits[0]
        ]

    def _merged(self, live_commits: Sequence[_Commit]) -> DataFrame:
        snapshot, *updates = live_commits
        snapshot_df = self.spark.read.parquet(snapshot.path)
        if not updates:
            return snapshot_df
        schema = snapshot_df.withColumns(
            {DELETED: lit(False), _VERSION: expr("0L")}
        ).schema
        changes = self.spark.read.schema(schema).parquet(
            *(update.path for update in updates)
        )
        unchanged = snapshot_df.join(changes, self.keys, "left_anti")
        if len(updates) > 1:
            changes = latest_per_key(changes, self.keys, [_VERSION])
        return (
            changes.where(~col(DELETED))
            .select(*snapshot_df.columns)
            .unionByName(unchanged)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> _Commit:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        path = resolve_path(self.folder, f"{version:08d}.{kind}.{uuid.uuid4().hex[:8]}")
        writer.parquet(path)
        return _Commit(version, kind == "snapshot", path)

    def _commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT.fullmatch,
            glob_paths(self.spark, resolve_path(self.folder, "*/_SUCCESS")),
        )
        return sorted(
            _Commit(int(match["version"]), match["kind"] == "snapshot", match["path"])
            for match in matches
            if match
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits."""
        commits = self._commits()
        snapshot_indices = [i for i, commit in enumerate(commits) if commit.is_snapshot]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []
