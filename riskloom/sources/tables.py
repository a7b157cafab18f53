"""Parquet tables with atomic commits.

Each write goes to a new folder under `data/` and becomes visible only when a commit file in `commits/`
references it. An interrupted job therefore leaves the last committed snapshot readable, and rows can be
validated before they are published. Table data is never deleted; `superseded` lists the folders a
retention job may remove. Each table supports a single writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskloom.operators.relational import (
    broadcast_if_small,
    top_n_per_key,
    join_null_safe,
)
from riskloom.sources.files import Folder, join_path
from riskloom.sources.scratch import Scratch

# Push a filter down to the Parquet scan if a batch's first key column has at most this many distinct values.
_MAX_PUSHDOWN_VALUES = 200

# Sentinel commit number and folder suffix for rows whose key is new to the table.
_INSERTED, _INSERTS = -1, "-inserts"


@dataclass(frozen=True)
class Commit:
    """A committed table snapshot: its data folders (oldest first), schema and writer metadata."""

    number: int
    folders: list[str]
    schema: dict
    notes: dict


@dataclass(frozen=True)
class PendingWrite:
    """Rows that have been written but not yet committed."""

    folder: str
    rows: DataFrame


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _key_hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)}) AS _hash"


class Table:
    """A table that is fully overwritten by each commit."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = str(location)
        self.partition_by = tuple(partition_by)
        self._commits = Folder(spark, join_path(location, "commits"))

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        # Commit numbers are contiguous, so binary search finds the latest without listing the whole commit log.
        upper_bound = 1
        while self._commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        commit_number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._commits.has(_commit_file_name(n)),
        )
        return (
            Commit(
                **json.loads(self._commits.read_text(_commit_file_name(commit_number)))
            )
            if commit_number
            else None
        )

    def current(self) -> Commit:
        """Return the latest commit, raising FileNotFoundError if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no finished table at {self.location}")
        return latest

    def notes(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if the table has no commits."""
        latest = self.latest()
        return latest.notes if latest else {}

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commit = self.current()
        return self._scan(commit.folders, commit.schema)

    def draft(self, df: DataFrame) -> PendingWrite:
        """Stage a write without making it visible to readers."""
        folder = uuid.uuid4().hex
        self._write(df, self._data(folder))
        return PendingWrite(
            folder, self._scan(self._pieces(folder), df.schema.jsonValue())
        )

    def commit(self, pending: PendingWrite, **metadata) -> None:
        """Commit a pending write, replacing the table's contents."""
        self._record(self.latest(), self._pieces(pending.folder), pending, metadata)

    def replace(self, df: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        pending = self.draft(df)
        self.commit(pending, **metadata)
        return pending.rows

    def superseded(self) -> list[str]:
        """List data folders not referenced by the latest commit: old snapshots and uncommitted writes."""
        latest = self.latest()
        write_ids = Folder(self.spark, join_path(self.location, "data")).names()
        folders = [
            folder
            for write_id in write_ids
            for folder in self._pieces(write_id) or [write_id]
        ]
        return [
            self._data(folder)
            for folder in folders
            if not latest or folder not in latest.folders
        ]

    def _write(self, df: DataFrame, location: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(location)

    def _pieces(self, folder: str) -> list[str]:
        """Return the folder paths that a commit records for one write."""
        return [folder]

    def _data(self, folder: str) -> str:
        return join_path(self.location, "data", folder)

    def _scan(self, folders: Sequence[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        df = self.spark.read.schema(schema).parquet(*map(self._data, folders))
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def _record(
        self,
        previous: Commit | None,
        folders: list[str],
        pending: PendingWrite,
        metadata: dict,
    ) -> None:
        commit = Commit(
            previous.number + 1 if previous else 1,
            folders,
            pending.rows.schema.jsonValue(),
            metadata,
        )
        self._commits.add_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit), indent=1)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per null-safe key, supporting inserts, updates and deletes.

    Rows are partitioned by the key columns in `partition_by`, such as the feed, and sorted by key within
    each file. A merge writes only the changed rows, and readers apply these deltas to the partition's base
    snapshot. New keys from an `upsert` are simply appended to the base. A partition is compacted into a
    new base after `max_changes` merges have modified it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_changes: int = 16,
    ):
        super().__init__(spark, location, partition_by)
        self.key = tuple(key)
        self._max_changes = max_changes
        self._scratch = Scratch(spark)
        self._partition = f"hex(xxhash64({', '.join(['0', *partition_by])}))"

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. `key_filter` can filter on key columns before any shuffle."""
        commit = self.current()
        return self._live(
            self._overlaid(commit, list(self._partitions(commit)), key_filter)
        )

    def alongside(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Union `df`, evaluated once, with the matching current rows. The result is valid until the next `merge`.

        Rows are matched on the hash of `on`, which is the key or a subset of it that includes `partition_by`.
        The `stored` column flags existing rows; aggregate the result by key to get the changes to merge. Only
        the partitions in `df` are scanned, and existing rows are shuffled only if a very large number match.
        """
        on, commit = on or self.key, self.latest()
        if commit is None:
            return df.selectExpr("*", "false AS stored")
        df = self._scratch.store(df)
        key_hashes = broadcast_if_small(
            self._scratch.store(df.selectExpr(_key_hash_expr(on)).distinct())
        )
        return self._with_current(
            df, self._candidates(commit, df, on).join(key_hashes, "_hash", "left_semi")
        )

    def replace(self, df: DataFrame, **metadata) -> DataFrame:
        return self._live(
            super().replace(
                df.selectExpr("*", "false AS _deleted", "0 AS _commit"), **metadata
            )
        )

    def merge(
        self, changes: DataFrame, delete_where: str = "false", **metadata
    ) -> DataFrame:
        """Upsert `changes`, which must have one row per key. Rows matching `delete_where` are deletes.

        Returns the inserted and updated rows as stored.
        """
        previous = self.latest()
        commit_number = previous.number + 1 if previous else 1
        versions = changes.selectExpr(
            "*", f"{delete_where} AS _deleted", f"{commit_number} AS _commit"
        )
        return self._append(previous, versions, metadata)

    def upsert(self, df: DataFrame, order_by: str) -> DataFrame:
        """Keep the first incoming or existing row per key by the SQL `order_by`, and return the rows written.

        Existing keys are identified by hash alone. Unless a very large number match, unmatched existing
        rows are not shuffled on write or on read, regardless of batch size.
        """
        commit = self.latest()
        if commit is None:
            return self.merge(top_n_per_key(df, self.key, order_by))
        df = self._scratch.store(df)
        key_hash = _key_hash_expr(self.key)
        candidates = self._candidates(commit, df, self.key)
        matched_hashes = (
            df.selectExpr(key_hash)
            .distinct()
            .join(candidates.select("_hash").hint("merge"), "_hash", "left_semi")
        )
        matched_hashes = broadcast_if_small(self._scratch.store(matched_hashes))
        versions = self._with_current(
            df, candidates.join(matched_hashes, "_hash", "left_semi")
        )
        changes = (
            top_n_per_key(versions, self.key, f"{order_by}, stored DESC")
            .filter("NOT stored")
            .selectExpr("*", key_hash)
            .join(
                matched_hashes.selectExpr("_hash", f"{commit.number + 1} AS _commit"),
                "_hash",
                "left",
            )
            .selectExpr(
                *df.columns,
                "false AS _deleted",
                f"coalesce(_commit, {_INSERTED}) AS _commit",
            )
        )
        return self._append(commit, changes, {})

    def compact(self, min_changes: int = 1) -> None:
        """Compact each partition with at least `min_changes` incremental writes. Other partitions are unchanged."""
        commit = self.current()
        partitions = self._partitions(commit)
        write_ids = {
            name: {folder.partition("/")[0] for folder in folders}
            for name, folders in partitions.items()
        }
        if to_compact := [
            name for name in partitions if len(write_ids[name]) > min_changes
        ]:
            live_df = self._overlaid(commit, to_compact, lambda df: df).filter(
                "NOT _deleted"
            )
            pending = self.draft(live_df.withColumn("_commit", lit(0)))
            unchanged_folders = [
                folder
                for name, folders in partitions.items()
                if name not in to_compact
                for folder in folders
            ]
            self._record(
                commit,
                [*unchanged_folders, *self._pieces(pending.folder)],
                pending,
                commit.notes,
            )

    def _candidates(
        self, commit: Commit, df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return stored row versions, including tombstones, that may match `df` on `on`, with the join key hash."""
        partitions = self._partitions(commit)
        affected_partitions = [
            f"part={part}"
            for (part,) in df.selectExpr(self._partition).distinct().collect()
        ]
        candidates = self._scan(
            [
                folder
                for name in affected_partitions
                for folder in partitions.get(name, ())
            ],
            commit.schema,
        )
        pushdown_values = [
            value
            for (value,) in df.select(on[0]).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(pushdown_values) <= _MAX_PUSHDOWN_VALUES and None not in pushdown_values:
            candidates = candidates.filter(col(on[0]).isin(pushdown_values))
        return candidates.selectExpr("*", _key_hash_expr(on))

    def _with_current(self, df: DataFrame, versions: DataFrame) -> DataFrame:
        current_df = self._live(top_n_per_key(versions, self.key, "_commit DESC"))
        return df.selectExpr("*", "false AS stored").unionByName(
            current_df.selectExpr(*df.columns, "true AS stored")
        )

    def _append(
        self, previous: Commit | None, versions: DataFrame, metadata: dict
    ) -> DataFrame:
        pending = self.draft(versions)
        self._record(
            previous,
            [*(previous.folders if previous else []), *self._pieces(pending.folder)],
            pending,
            metadata,
        )
        self._scratch.clear()
        self.compact(self._max_changes)
        return self._live(pending.rows)

    def _write(self, df: DataFrame, location: str) -> None:
        partition_expr = f"concat({self._partition}, if(_commit = {_INSERTED}, '{_INSERTS}', '')) AS part"
        sorted_df = df.selectExpr("*", partition_expr).sortWithinPartitions(
            "part", *self.key
        )
        sorted_df.write.partitionBy("part").parquet(location)

    def _pieces(self, folder: str) -> list[str]:
        return [
            join_path(folder, name)
            for name in Folder(self.spark, self._data(folder)).names()
        ]

    def _partitions(self, commit: Commit) -> dict[str, list[str]]:
        """Map each partition to its folders: the base snapshot, followed by inserts and deltas."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in commit.folders:
            if "/" not in folder:
                raise ValueError(
                    f"the table at {self.location} has no partitions; build it anew"
                )
            folders_by_partition.setdefault(
                folder.rpartition("/")[2].removesuffix(_INSERTS), []
            ).append(folder)
        return folders_by_partition

    def _overlaid(
        self,
        commit: Commit,
        partition_names: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        partitions = self._partitions(commit)
        incremental_folders = [
            folder for name in partition_names for folder in partitions[name][1:]
        ]
        insert_folders = [
            folder for folder in incremental_folders if folder.endswith(_INSERTS)
        ]
        df = key_filter(
            self._scan(
                [*(partitions[name][0] for name in partition_names), *insert_folders],
                commit.schema,
            )
        )
        if delta_folders := [
            folder for folder in incremental_folders if not folder.endswith(_INSERTS)
        ]:
            changes = key_filter(self._scan(delta_folders, commit.schema))
            unchanged_df = join_null_safe(
                df, changes.selectExpr(*self.key), self.key, "left_anti"
            )
            df = unchanged_df.unionByName(
                top_n_per_key(changes, self.key, "_commit DESC")
            )
        return df

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_deleted", "_commit")
