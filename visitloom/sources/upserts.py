"""Merge-on-read upserts on plain Parquet.

Each commit writes its changed rows to a new folder, then publishes a versioned manifest listing all live folders.
Readers load the latest manifest and keep the latest row per key. An incomplete commit has no manifest and is never
visible, and existing files are never overwritten.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from visitloom.schemas import build_schema
from visitloom.sources.folders import Folder, ManagedDirectory, check_name
from visitloom.sources.tables import create_empty_df

# Partition used for unpartitioned tables and for rows with a null partition value.
DEFAULT_PARTITION = "rest"

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class KeyedTable:
    """An `UpsertStore` table definition. `columns` is a schema or DDL string. A table without a key is append-only.

    `part_by` returns the partition expression, a date or a number. Partitions can be read independently.
    """

    name: str
    columns: StructType | str
    key: tuple[str, ...] = ()
    part_by: Callable[[], Column] | None = None

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def part(self) -> Column:
        return (
            F.coalesce(self.part_by().cast("string"), F.lit(DEFAULT_PARTITION))
            if self.part_by
            else F.lit(DEFAULT_PARTITION)
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in `df`."""
        return {
            partition for (partition,) in df.select(self.part()).distinct().collect()
        }


def partition_by_day(column: str) -> Callable[[], Column]:
    return lambda: F.col(column).cast("date")


def partition_by_bucket(column: str, num_buckets: int = 16) -> Callable[[], Column]:
    return lambda: F.pmod(F.xxhash64(column), num_buckets)


class Writer(Protocol):
    def __call__(
        self, table: KeyedTable, df: DataFrame, replacing: Collection[str] = ()
    ) -> DataFrame:
        """Write `df`, replacing all rows in the `replacing` partitions. Call at most once per table per commit."""


@dataclass(frozen=True)
class _Commit:
    """A manifest entry covering `span` commits. `parts` maps each table to its live partitions in `folder`."""

    folder: str
    label: str
    span: int = 1
    parts: dict[str, list[str]] = field(default_factory=dict)


class UpsertStore:
    """A single-writer store with atomic commits across the tables under one folder.

    Whenever `merge_every` commits of equal span accumulate, they are compacted into one, so read and write
    amplification grow only logarithmically with the number of commits. `tables` must list every table in the store;
    leaving it empty disables compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[KeyedTable] = (),
        merge_every: int = 16,
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self._data, self._manifests = (
            Folder(spark, path).child(name) for name in ("data", "manifests")
        )
        self._tables = tuple(tables)
        self._merge_every = merge_every
        self._version, self._live = 0, []
        self._made: dict[str, ManagedDirectory] = {}

    def version(self) -> int:
        """Return the latest manifest version, or 0 if none. Uses exponential search to avoid listing manifests."""

        def is_missing(version: int) -> bool:
            return not self._manifests.child(str(version)).exists()

        offset = 1
        while not is_missing(self._version + offset):
            offset *= 2
        if offset > 1:
            known_version = self._version + offset // 2
            missing_version = self._version + offset
            self._version = (
                bisect_left(
                    range(missing_version), True, known_version + 1, key=is_missing
                )
                - 1
            )
            self._live = [
                _Commit(**commit)
                for commit in json.loads(
                    self._manifests.read_marker(str(self._version))
                )
            ]
        return self._version

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return self._live[0].label if self.version() else None

    def parts(self, table: KeyedTable) -> set[str]:
        return {
            partition
            for commit in self._live_commits()
            for partition in commit.parts.get(table.name, ())
        }

    def read(
        self,
        table: KeyedTable,
        matching: DataFrame | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, or of the partitions in `parts`. Later commits do not affect the result.

        `matching` holds a subset of the columns and is applied as a semi join before deduplication by key.
        It is also used for partition pruning unless `parts` is given.
        """
        if (
            parts is None
            and matching is not None
            and table.part_by
            and self.parts(table)
        ):
            parts = table.parts_of(matching)
        return self._read(table, self._live_commits(), matching, parts)

    @contextmanager
    def commit(self, label: str) -> Iterator[Writer]:
        """Yield a `Writer` that returns the rows as stored. Writes become visible when the context exits cleanly."""
        commit = self._begin(check_name(label))
        prior_commits = [
            replace(prior, parts=dict(prior.parts)) for prior in self._live
        ]

        def write(
            table: KeyedTable, df: DataFrame, replacing: Collection[str] = ()
        ) -> DataFrame:
            for prior in prior_commits:
                prior.parts[table.name] = [
                    partition
                    for partition in prior.parts.get(table.name, ())
                    if partition not in replacing
                ]
            return self._write(commit, table, df)

        base_version = self._version
        yield write
        self._publish(
            base_version + 1,
            [commit, *(prior for prior in prior_commits if any(prior.parts.values()))],
        )
        self._merge_commits()

    def superseded(self) -> list[Folder]:
        """Return the folders not referenced by the latest manifest, including that of any in-progress commit."""
        return [self._data.child("/".join(segments)) for segments in self._superseded()]

    def free_own(self) -> list[Folder]:
        """Delete the superseded folders created by this instance and return the remaining superseded folders."""
        for commit_folder, *segments in self._superseded():
            if commit_folder in self._made:
                self._made[commit_folder].remove(*segments)
        return self.superseded()

    def _superseded(self) -> list[tuple[str, ...]]:
        live_folders = {commit.folder: commit.parts for commit in self._live_commits()}
        return [(name,) for name in self._data.names() if name not in live_folders] + [
            (name, table, f"{_PARTITION_COLUMN}={partition}")
            for name, tables in live_folders.items()
            for table, live_partitions in tables.items()
            for partition in self._data.child(name)
            .child(table)
            .partitions(_PARTITION_COLUMN)
            if partition not in live_partitions
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return the live commits, newest first."""
        self.version()
        return self._live

    def _begin(self, label: str, span: int = 1) -> _Commit:
        commit_dir = ManagedDirectory(self._data, f"{self.version() + 1:010d}")
        self._made[commit_dir.name] = commit_dir
        return _Commit(commit_dir.name, label, span)

    def _publish(self, version: int, live_commits: list[_Commit]) -> None:
        self._manifests.add_marker(
            str(version), json.dumps([asdict(commit) for commit in live_commits])
        )
        self._version, self._live = version, live_commits

    def _merge_commits(self) -> None:
        recent_commits = self._live[: self._merge_every]
        older_commits = self._live[self._merge_every :]
        if (
            self._tables
            and len(recent_commits) == self._merge_every
            and recent_commits[0].span >= recent_commits[-1].span
        ):
            merged_commit = self._begin(
                recent_commits[0].label, sum(commit.span for commit in recent_commits)
            )
            for table in self._tables:
                self._write(merged_commit, table, self._read(table, recent_commits))
            self._publish(self._version + 1, [merged_commit, *older_commits])
            self._merge_commits()

    def _write(self, commit: _Commit, table: KeyedTable, df: DataFrame) -> DataFrame:
        folder = self._data.child(commit.folder).child(table.name)
        df = (
            df.select(*table.schema.names)
            .to(table.schema)
            .withColumn("_commit", F.expr(f"{self._version}L"))
        )
        # Sort by key so that filters on the key can skip most row groups.
        if table.part_by:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, table.part()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *table.key
            ).write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        else:
            sorted_df = df.sortWithinPartitions(*table.key) if table.key else df
            sorted_df.write.parquet(
                folder.child(f"{_PARTITION_COLUMN}={DEFAULT_PARTITION}").path
            )
        commit.parts[table.name] = sorted(folder.partitions(_PARTITION_COLUMN))
        return self._read(table, [commit])

    def _read(
        self,
        table: KeyedTable,
        commits: Sequence[_Commit],
        matching: DataFrame | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        selected_partitions = [
            (commit.folder, partition)
            for commit in commits
            for partition in commit.parts.get(table.name, ())
            if parts is None or partition in parts
        ]
        if not selected_partitions:
            return create_empty_df(self.spark, table.schema)
        paths = (
            f"{self._data.path}/{folder}/{table.name}/{_PARTITION_COLUMN}={partition}"
            for folder, partition in selected_partitions
        )
        reader = self.spark.read.schema(build_schema(table.schema, _commit=LongType()))
        df = reader.parquet(*paths, recursiveFileLookup=True)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if table.key and len(dict(selected_partitions)) > 1:
            value_columns = (
                name for name in table.schema.names if name not in table.key
            )
            df = df.groupBy(*table.key).agg(
                *(F.max_by(name, "_commit").alias(name) for name in value_columns)
            )
        return df.select(*table.schema.names)
