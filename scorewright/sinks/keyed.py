"""A merge-on-read Parquet table with one row per key, where write cost scales with the size of the change."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructType

from scorewright.functions.numeric import zero_if_null
from scorewright.operators.joins import join_null_safe
from scorewright.operators.latest import keep_latest
from scorewright.sinks.commits import Commits
from scorewright.sources.schemas import INT, extend_schema, table
from scorewright.storage import materialize, read_text_file, write_text_file

_HOLDERS = "_holders.json"


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on an integer key column or a SQL expression over it, fixed for the table's lifetime.

    Ranges of ``width`` consecutive values are assigned round-robin to ``count`` partitions. This co-locates recent
    orders, which are the ones that get updated, and bounds the partition count however sparse the values are.
    """

    column: str
    width: int = 1 << 18
    count: int = 4096

    def partition(self) -> Column:
        range_index = F.call_function(
            "div", zero_if_null(F.expr(self.column)), F.lit(self.width)
        )
        return F.pmod(range_index, F.lit(self.count)).alias("key_range")


class KeyedTable:
    """A table with one row per key, using null-safe key equality.

    Upserts write only changed rows, and reads merge them with the latest snapshot of each partition.
    Every ``compact_after`` upserts, the changed partitions are compacted into a new snapshot. Lookups scan only
    the partitions containing their keys. By default, ``ranges`` uses the first integer key column, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        ranges: KeyRanges | None = None,
        compact_after: int = 16,
    ):
        self.path = path
        self.key = list(key)
        self._spark = spark
        self._row = table(**{field.name: field.dataType for field in schema})
        integer_key_cols = (
            name for name in key if isinstance(schema[name].dataType, IntegralType)
        )
        self._ranges = ranges or KeyRanges(next(integer_key_cols, "0"))
        self._compact_after = compact_after
        snapshot_schema = extend_schema(schema, key_range=INT)
        change_schema = extend_schema(
            snapshot_schema, is_deleted=BooleanType(), stored=self._row
        )
        self._changes = Commits(
            spark, f"{path}/changes", change_schema, partition_by=["key_range"]
        )
        self._copies = Commits(
            spark, f"{path}/copies", snapshot_schema, partition_by=["key_range"]
        )

    def commits(self) -> list[int]:
        """Return the commit numbers of all applied upserts in ascending order."""
        return self._changes.numbers()

    def upsert(
        self, df: DataFrame, commit: int | None = None, delete: Column | bool = False
    ) -> int:
        """Insert or replace rows, which must have unique keys. Rows matching ``delete`` delete their key instead.

        If ``df`` has a ``stored`` column of pre-images (the rows being replaced), it is saved for ``replaced``.
        """
        metadata_cols = {
            "is_deleted": F.lit(delete).eqNullSafe(True),
            "key_range": self._ranges.partition(),
        }
        if "stored" not in df.columns:
            metadata_cols["stored"] = F.lit(None)
        commit = self._changes.write(
            _repartition_by_range(df.withColumns(metadata_cols)), commit
        )
        if len(self._layers(commit)[1]) >= self._compact_after:
            self._compact(commit)
        return commit

    def has_changes(self, commit: int) -> bool:
        """Return whether the given commit contains any rows."""
        return bool(self._touched(commit))

    def written(self, commit: int) -> DataFrame:
        """Return the rows inserted or updated by the given commit."""
        return self._live(self._changes.read([commit]))

    def replaced(self, commit: int) -> DataFrame:
        """Return the ``stored`` pre-images saved with the given commit."""
        return (
            self._changes.read([commit]).filter("stored IS NOT NULL").select("stored.*")
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table's current state, or its state after commit ``as_of``."""
        return self._merged(as_of, range(self._ranges.count), lambda df: df)

    def lookup(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows whose key appears in the materialized ``keys_df``, filtering before the merge.

        ``on`` may be a subset of the key columns, but must include the range partitioning column.
        """
        on = on or self.key
        partitions = self._partitions_of(keys_df)
        return self._merged(
            None,
            partitions,
            lambda df: join_null_safe(df, keys_df.select(*on), on, "left_semi"),
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Select the key columns and pack each full row into a ``stored`` struct column."""
        return df.select(*self.key, F.struct(*self._row.names).alias("stored"))

    def newer(self, df: DataFrame, order_cols: Collection[str]) -> DataFrame:
        """Return rows with a new key or greater ``order_cols`` than the existing row, which is added as ``stored``.

        If ``order_cols`` is empty, any row that differs from the existing one counts as newer.
        """
        df = materialize(df)
        compare_cols = order_cols or self._row.names
        incoming = F.struct(*compare_cols)
        existing = F.struct(
            *(F.col("stored")[name].alias(name) for name in compare_cols)
        )
        joined_df = join_null_safe(
            df, self.as_stored(self.lookup(df)), self.key, "left"
        )
        return joined_df.filter(
            F.col("stored").isNull()
            | (incoming > existing if order_cols else incoming != existing)
        )

    def superseded(self) -> list[str]:
        """Return the directories that a retention job can safely delete.

        The state before the latest commit stays readable, because a redelivered batch starts from it.
        """
        commits = self.commits()
        snapshots = self._copies.numbers()
        oldest_needed = max(
            (commit_no for commit_no in snapshots if commit_no < commits[-1]), default=0
        )
        manifest = self._layers(oldest_needed)[0]
        paths = [
            self._changes.folder(commit_no)
            for commit_no in commits
            if commit_no < oldest_needed
        ]
        for commit_no in (
            commit_no for commit_no in snapshots if commit_no < oldest_needed
        ):
            snapshot_dir = self._copies.folder(commit_no)
            stale_partitions = [
                partition
                for partition in self._copies.partitions(snapshot_dir)
                if manifest.get(partition) != commit_no
            ]
            paths += (
                [
                    f"{snapshot_dir}/key_range={partition}"
                    for partition in stale_partitions
                ]
                if commit_no in manifest.values()
                else [snapshot_dir]
            )
        return paths

    def versions(
        self, near: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Return all row versions that ``read`` would consider, including superseded ones, without a shuffle.

        If ``near`` is given, only the partitions containing its keys are scanned.
        """
        partitions = (
            range(self._ranges.count) if near is None else self._partitions_of(near)
        )
        manifest, partition_commits = self._layers_of(as_of, partitions)
        return self._copied(manifest).unionByName(
            self._live(self._changed(partition_commits))
        )

    def _partitions_of(self, keys_df: DataFrame) -> set[int]:
        # Safe to collect on the driver: there are at most ``count`` partitions.
        return set(keys_df.agg(F.collect_set(self._ranges.partition())).first()[0])

    def _layers(self, as_of: int | None) -> tuple[dict[int, int], list[int]]:
        """Return the last compaction's manifest (partition -> snapshot) and the commit numbers of later upserts."""

        def list_visible_commits(commit_log: Commits) -> list[int]:
            return [
                commit_no
                for commit_no in commit_log.numbers()
                if as_of is None or commit_no <= as_of
            ]

        if not (snapshots := list_visible_commits(self._copies)):
            return {}, list_visible_commits(self._changes)
        manifest = json.loads(
            read_text_file(
                self._spark, f"{self._copies.folder(snapshots[-1])}/{_HOLDERS}"
            )
        )
        return dict(manifest), [
            commit_no
            for commit_no in list_visible_commits(self._changes)
            if commit_no > snapshots[-1]
        ]

    def _touched(self, commit: int) -> set[int]:
        return self._changes.partitions(self._changes.folder(commit))

    def _compact(self, commit: int) -> None:
        manifest, uncompacted_commits = self._layers(commit)
        changed_partitions = set().union(*map(self._touched, uncompacted_commits))

        def write_manifest(staging_dir: str) -> None:
            unchanged_entries = [
                (partition, snapshot)
                for partition, snapshot in manifest.items()
                if partition not in changed_partitions
            ]
            compacted_entries = [
                (partition, commit)
                for partition in self._copies.partitions(staging_dir)
            ]
            write_text_file(
                self._spark,
                f"{staging_dir}/{_HOLDERS}",
                json.dumps(unchanged_entries + compacted_entries),
            )

        compacted_df = self._merged(commit, changed_partitions, lambda df: df).select(
            "*", self._ranges.partition()
        )
        self._copies.write(_repartition_by_range(compacted_df), commit, write_manifest)

    def _merged(
        self,
        as_of: int | None,
        partitions: Collection[int],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        manifest, partition_commits = self._layers_of(as_of, partitions)
        changes_df = filter_rows(self._changed(partition_commits))
        latest_df = (
            self._latest(changes_df)
            if len(dict(partition_commits)) < len(partition_commits)
            else changes_df
        )
        if not manifest:
            return self._live(latest_df)
        unchanged_df = join_null_safe(
            filter_rows(self._copied(manifest)),
            changes_df.select(*self.key),
            self.key,
            "left_anti",
        )
        return unchanged_df.unionByName(self._live(latest_df))

    def _layers_of(
        self, as_of: int | None, partitions: Collection[int]
    ) -> tuple[dict[int, int], list[tuple[int, int]]]:
        """Return the manifest entries and uncompacted (partition, commit) pairs for the given partitions."""
        manifest, uncompacted_commits = self._layers(as_of)
        partition_commits = [
            (partition, commit_no)
            for commit_no in uncompacted_commits
            for partition in self._touched(commit_no)
            if partition in partitions
        ]
        return {
            partition: snapshot
            for partition, snapshot in manifest.items()
            if partition in partitions
        }, partition_commits

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return keep_latest(changes_df, self.key, ["commit_no"])

    def _changed(self, partition_commits: list[tuple[int, int]]) -> DataFrame:
        paths = [
            f"{self._changes.folder(commit_no)}/key_range={partition}"
            for partition, commit_no in partition_commits
        ]
        return self._changes.read_folders(paths).drop("stored", "key_range")

    def _copied(self, manifest: dict[int, int]) -> DataFrame:
        paths = [
            f"{self._copies.folder(snapshot)}/key_range={partition}"
            for partition, snapshot in manifest.items()
        ]
        return self._copies.read_folders(paths).select(*self._row.names)

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col("is_deleted")).select(*self._row.names)


class GroupedTable(KeyedTable):
    """A keyed table that allows multiple rows per key. An upsert replaces all rows for each incoming key."""

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_commits_df = changes_df.groupBy(*self.key).agg(
            F.max("commit_no").alias("commit_no")
        )
        return join_null_safe(
            changes_df, latest_commits_df, latest_commits_df.columns, "left_semi"
        )


def _repartition_by_range(df: DataFrame) -> DataFrame:
    """Repartition by ``key_range`` to avoid every task writing a file to every partition.

    Spark ignores the rebalance hint when AQE is disabled, as in the micro-batches of a stateful stream.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "key_range")
    return df.repartition("key_range")
