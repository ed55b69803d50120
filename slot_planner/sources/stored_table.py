"""Parquet tables with atomic overwrites and appends, so readers never see a partial write."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slot_planner.files import (
    create_empty_file,
    escape_glob,
    resolve_hadoop_path,
    glob_paths,
)

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT, INCREMENT = "snapshot", "increment"
NO_BATCH = -1
DEFAULT_MAX_INCREMENTS = 100

Rewrite = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    number: int
    kind: str
    batch_id: int
    token: str
    # An increment supersedes all earlier increments of a lower tier.
    tier: int = 0

    @classmethod
    def parse(cls, folder_name: str) -> _Commit:
        number, kind, batch_id, token, *tier = folder_name.split("_")
        return cls(int(number), kind, int(batch_id), token, *map(int, tier))

    @property
    def folder_name(self) -> str:
        return f"{self.number:08d}_{self.kind}_{self.batch_id}_{self.token}_{self.tier}"


class StoredTable:
    """A table stored under ``path`` as its latest snapshot plus the increments appended since.

    Each write goes to a new directory and becomes visible only once its commit marker exists. A
    failed write therefore leaves the table unchanged, even on object stores without atomic renames.
    Streaming jobs pass their ``batch_id`` and check ``has_batch`` before writing, which makes batch
    replays after a restart idempotent. Concurrent writers are not supported.

    Reading a table that has not been written yet returns no rows if ``schema`` is set, and raises otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.path = str(path).rstrip("/")
        self._own_commits: list[_Commit] = []

    def exists(self) -> bool:
        return bool(self._commits())

    def has_batch(self, batch_id: int) -> bool:
        return any(commit.batch_id >= batch_id for commit in self._commits())

    def has_increments(self) -> bool:
        return bool(self._current(INCREMENT))

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid until the table has been replaced twice."""
        return self._read(self._current(SNAPSHOT, INCREMENT))

    def read_snapshot(self) -> DataFrame:
        return self._read(self._current(SNAPSHOT))

    def read_increments(self) -> DataFrame:
        return self._read(self._current(INCREMENT))

    def append(self, df: DataFrame, batch_id: int = NO_BATCH) -> None:
        self._commit(df, INCREMENT, batch_id)

    def replace(self, df: DataFrame, batch_id: int = NO_BATCH) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        The previous version is retained for in-flight readers. Older commits are deleted, but only
        if this instance wrote them.
        """
        self._supersede(df, SNAPSHOT, batch_id)

    def compact(
        self,
        max_increments: int = DEFAULT_MAX_INCREMENTS,
        rewrite: Rewrite | None = None,
    ) -> None:
        """Compact the table into a snapshot once it exceeds ``max_increments``, applying ``rewrite`` if given."""
        if len(self._current(INCREMENT)) > max_increments:
            self.replace(self.read() if rewrite is None else rewrite(self.read()))

    def merge_increments(
        self,
        max_increments: int = DEFAULT_MAX_INCREMENTS,
        rewrite: Rewrite | None = None,
    ) -> None:
        """Merge a tier that exceeds ``max_increments`` into one next-tier increment, applying ``rewrite`` if given.

        Unlike ``compact``, this tiered compaction leaves older data untouched: each row is rewritten
        once per tier, and the number of tiers is logarithmic in the number of batches.
        """
        for tier in count():
            increments = [
                commit for commit in self._current(INCREMENT) if commit.tier <= tier
            ]
            if len(increments) <= max(max_increments, 1):
                return
            df = self._read(increments)
            self._supersede(
                df if rewrite is None else rewrite(df), INCREMENT, NO_BATCH, tier + 1
            )

    def outdated_folders(self) -> list[str]:
        """List the directories of superseded commits. They are safe to delete once no reader is using them."""
        return [self._folder(commit) for commit in self._outdated()]

    def _outdated(self) -> list[_Commit]:
        return sorted(set(self._commits()) - set(self._current(SNAPSHOT, INCREMENT)))

    def _supersede(
        self, df: DataFrame, kind: str, batch_id: int, tier: int = 0
    ) -> None:
        expired_commits = set(self._outdated()).intersection(self._own_commits)
        self._commit(df, kind, batch_id, tier)
        for commit in expired_commits:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, self._folder(commit)
            )
            file_system.delete(hadoop_path, True)
            self._own_commits.remove(commit)

    def _commit(self, df: DataFrame, kind: str, batch_id: int, tier: int = 0) -> None:
        latest = max(self._commits(), default=_Commit(0, SNAPSHOT, NO_BATCH, ""))
        commit = _Commit(
            latest.number + 1,
            kind,
            max(batch_id, latest.batch_id),
            uuid.uuid4().hex,
            tier,
        )
        df.write.parquet(self._folder(commit))
        create_empty_file(self.spark, f"{self._folder(commit)}/{COMMIT_MARKER}")
        self._own_commits.append(commit)

    def _commits(self) -> list[_Commit]:
        markers = glob_paths(
            self.spark, f"{escape_glob(self.path)}/[0-9]*/{COMMIT_MARKER}"
        )
        return sorted(_Commit.parse(marker.split("/")[-2]) for marker in markers)

    def _current(self, *kinds: str) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in reversed(self._commits()):
            if (
                not active_commits
                or commit.kind == SNAPSHOT
                or commit.tier >= active_commits[-1].tier
            ):
                active_commits.append(commit)
            if commit.kind == SNAPSHOT:
                break
        return [commit for commit in reversed(active_commits) if commit.kind in kinds]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        paths = [escape_glob(self._folder(commit)) for commit in commits]
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self.spark.read.parquet(*paths)

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder_name}"
