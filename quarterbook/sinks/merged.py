"""Atomic, crash-safe upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook import storage
from quarterbook.operators.rows import keep_last

# Sequence number of the merge that wrote a row, used by last-write-wins reducers.
MERGE_NO = "_merge_no"

_SNAPSHOT = "snapshot"


class _Commit(NamedTuple):
    number: str
    folder: str
    load: str


class MergedTable:
    """A merge-on-read table of append-only loads, resolved to the current rows by a reducer.

    Each merge writes its rows to a new directory, then commits them with an empty marker file that
    records the load as applied. Merges are therefore atomic and idempotent, and their cost scales
    with the load rather than the table. The reducer runs at read time. To bound that work, loads
    are compacted into a new snapshot once they grow large enough relative to the previous one.

    Concurrent writers to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        reducer: Callable[[DataFrame], DataFrame] = lambda df: df,
        loads_per_snapshot: int = 16,
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.reduce = reducer
        self.loads_per_snapshot = loads_per_snapshot

    def applied_loads(self) -> list[str]:
        return [commit.load for commit in self._commits() if commit.load != _SNAPSHOT]

    def merge(self, load_name: str, df: DataFrame) -> bool:
        """Merge a named load and return True, or return False if it has already been applied."""
        if load_name == _SNAPSHOT or "/" in load_name:
            raise ValueError(f"not a valid load name: {load_name}")
        commits = self._commits()
        if any(commit.load == load_name for commit in commits):
            return False
        commits.append(self._commit(len(commits), load_name, df))
        base, *deltas = _commits_since_snapshot(commits)
        if len(deltas) >= self.loads_per_snapshot and 2 * sum(
            map(self._bytes, deltas)
        ) >= self._bytes(base):
            self._commit(len(commits), _SNAPSHOT, self.read())
        return True

    def read(self) -> DataFrame:
        """Return the current rows as a point-in-time view that later merges do not affect."""
        return self.reduce(self._scan(_commits_since_snapshot(self._commits()))).select(
            *self.schema.names
        )

    def read_loads(self, load_names: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of the given loads (all by default) without applying the reducer."""
        selected_loads = set(self.applied_loads() if load_names is None else load_names)
        return self._scan(
            [commit for commit in self._commits() if commit.load in selected_loads]
        ).drop(MERGE_NO)

    def superseded_folders(self) -> list[str]:
        """Return the directories ``read`` no longer needs, for cleanup by the owner's retention policy."""
        commits = self._commits()
        return [
            self._folder(commit)
            for commit in commits[
                : len(commits) - len(_commits_since_snapshot(commits))
            ]
        ]

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split(".", 2))
            for name in storage.list_names(self.spark, f"{self.path}/applied")
        ]

    def _commit(self, commit_no: int, load_name: str, df: DataFrame) -> _Commit:
        commit = _Commit(f"{commit_no:010d}", uuid.uuid4().hex, load_name)
        df.select(*self.schema.names, lit(commit_no).alias(MERGE_NO)).write.parquet(
            self._folder(commit)
        )
        storage.create_marker(self.spark, f"{self.path}/applied/{'.'.join(commit)}")
        return commit

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add(MERGE_NO, "integer")
        return self.spark.read.schema(schema).parquet(
            *(storage.escape_glob(self._folder(c)) for c in commits)
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/rows/{commit.number}-{commit.folder}"

    def _bytes(self, commit: _Commit) -> int:
        return storage.stored_bytes(self.spark, self._folder(commit))


def last_write_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert reducer that keeps the most recently merged row for each key."""
    return lambda df: keep_last(df, keys, [MERGE_NO])


def compute_content_hash(df: DataFrame) -> str | None:
    """Return a content-based load name, so identical rows map to the same load, or None if empty."""
    digest = df.selectExpr(
        "sum(cast(xxhash64(to_json(struct(*))) AS decimal(38,0)))"
    ).first()[0]
    return None if digest is None else f"load-{int(digest) % 2**64:016x}"


def _commits_since_snapshot(commits: list[_Commit]) -> list[_Commit]:
    start = max(
        (index for index, commit in enumerate(commits) if commit.load == _SNAPSHOT),
        default=0,
    )
    return commits[start:]
