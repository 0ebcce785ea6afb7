"""A Parquet table with atomic, exactly-once batch writes.

Overwriting partitions in place is not safe for running totals: after a failure mid-write, some partitions contain
the batch and some do not. Instead, each batch writes its rows to a new folder, followed by a small
commit file that lists the table's current folders. Uncommitted batches are invisible, committed batches are
skipped on replay, and readers never see a partial batch.

Concurrent writers are not supported. Nothing is ever deleted; ``unused_folders`` lists what a retention job can remove.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage
from ledgermill.sources.folders import Folder

_PARTITION_COLUMN = "part"
_VERSION_DIGITS = 10

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and optional low-cardinality partition expression (a date or bucket number).

    With ``resolve``, the table is merge-on-read: a batch only appends its changes, and that function merges the
    versions of each key at read time. It must return the same result if some of the rows have already been merged.
    """

    schema: StructType | str
    keys: Sequence[str]
    partition: Column | None = None
    resolve: Transform | None = None


class _Commit(NamedTuple):
    version: int
    folders: dict[str, list[str]]

    def of(self, partitions: Iterable[str]) -> list[str]:
        return [
            folder
            for partition in sorted(partitions)
            for folder in self.folders.get(partition, ())
        ]


class BatchTable:
    """The table at ``path``. It holds no in-memory state, so reopening it resumes from the latest commit."""

    max_folders = 30

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._path = path
        self._layout = spec
        self._schema = (
            StructType.fromDDL(spec.schema)
            if isinstance(spec.schema, str)
            else spec.schema
        )
        partition = lit(None) if spec.partition is None else spec.partition
        self._partition = coalesce(partition.cast("string"), lit("none"))
        self._cluster_by = [] if spec.partition is None else [_PARTITION_COLUMN]
        self._commits = Folder(spark, f"{path}/_commits")

    def has_batch(self, batch_id: int | str) -> bool:
        return (
            self._commits.count(
                f"{'?' * _VERSION_DIGITS}-{_escape_batch_id(batch_id)}.json"
            )
            > 0
        )

    def folders(self) -> dict[str, list[str]]:
        """Return the current folders of each partition, relative to the table's path."""
        return self._latest().folders

    def unused_folders(self) -> list[str]:
        """Return folders that were superseded by later batches, or written but not committed."""
        in_use = {folder for folders in self.folders().values() for folder in folders}
        write_dirs = Folder(self._spark, self._path).names("write-*")
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir).values()
        )
        return [
            f"{self._path}/{folder}" for folder in all_folders if folder not in in_use
        ]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._resolved(self.stored())

    def stored(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the committed rows of the partitions matching ``partition_filter``, without resolving row versions."""
        commit = self._latest()
        return self._rows_in(commit.of(filter(partition_filter, commit.folders)))

    def append(self, batch_id: int | str, df: DataFrame) -> None:
        """Append rows, also compacting the small folders of any partition that has reached ``max_folders``."""
        if self.has_batch(batch_id):
            return
        commit = self._latest()
        df = df.select(self._schema.names)
        fragmented_partitions = (
            folders
            for folders in commit.folders.values()
            if len(folders) >= self.max_folders
        )
        if small_folders := [
            folder
            for folders in fragmented_partitions
            for folder in self._small_ones(folders)
        ]:
            df = self._resolved(self._rows_in(small_folders)).unionByName(df)
        self._commit(batch_id, commit, small_folders, df)

    def merge(
        self, batch_id: int | str, changes: DataFrame, combine: Transform | None = None
    ) -> None:
        """Upsert ``changes``, which must have one row per key, by rewriting the affected partitions.

        This suits aggregate tables with small partitions derived from the key. By default a change replaces the
        existing row. If ``combine`` is given, it receives the union of existing rows and changes, and its result is stored.
        """
        # Stage first, even for a replayed batch: a stateful stream only saves its state when the batch is consumed.
        staged = stage(changes, partitions=collect_set(self._partition))
        if self.has_batch(batch_id):
            return
        commit = self._latest()
        affected = commit.of(staged.metrics["partitions"])
        if combine:
            merged = combine(self._rows_in(affected).unionByName(staged.frame))
        else:
            merged = lookup_join(
                self._rows_in(affected), staged, self._layout.keys, "left_anti"
            ).unionByName(staged.frame)
        self._commit(batch_id, commit, affected, merged)

    def _latest(self) -> _Commit:
        """Load the latest commit. Commit files are named ``<version>-<batch id>.json``, starting at version 1."""
        if not (version := self._commits.count("*.json")):
            return _Commit(0, {})
        (filename,) = self._commits.names(f"{version:0{_VERSION_DIGITS}d}-*.json")
        return _Commit(version, json.loads(self._commits.read_text(filename)))

    def _commit(
        self,
        batch_id: int | str,
        previous: _Commit,
        removed_folders: Iterable[str],
        df: DataFrame,
    ) -> None:
        """Atomically remove ``removed_folders`` from the table and add the rows of ``df``."""
        write_dir = f"write-{uuid.uuid4().hex}"
        columns = (col(field.name).cast(field.dataType) for field in self._schema)
        partitioned = df.select(
            *columns, self._partition.alias(_PARTITION_COLUMN)
        ).hint("rebalance", *self._cluster_by)
        partitioned.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{write_dir}"
        )

        removed_folders = set(removed_folders)
        folders = defaultdict(list)
        existing = (
            (partition, folder)
            for partition, paths in previous.folders.items()
            for folder in paths
        )
        for partition, folder in (*existing, *self._folders_of(write_dir).items()):
            if folder not in removed_folders:
                folders[partition].append(folder)
        filename = f"{previous.version + 1:0{_VERSION_DIGITS}d}-{_escape_batch_id(batch_id)}.json"
        self._commits.write_text(filename, json.dumps(folders))

    def _small_ones(self, folders: Sequence[str]) -> list[str]:
        """Select folders to compact, skipping those larger than all smaller ones combined to limit write amplification."""
        sizes = {
            folder: Folder(self._spark, f"{self._path}/{folder}").size_bytes()
            for folder in folders
        }
        candidates = sorted(folders, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(0).select(*null_cols).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def _resolved(self, versions: DataFrame) -> DataFrame:
        return (
            self._layout.resolve(versions).select(self._schema.names)
            if self._layout.resolve
            else versions
        )

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        names = Folder(self._spark, f"{self._path}/{write_dir}").names(
            f"{_PARTITION_COLUMN}=*"
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in names
        }


def _escape_batch_id(batch_id: int | str) -> str:
    """URL-encode a batch ID. Scheduler run IDs often contain colons and slashes, which are invalid in file names."""
    return quote(str(batch_id), safe="")
