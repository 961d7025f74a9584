"""Append-only Parquet tables with one directory per commit, so an interrupted job never publishes a partial write.

Published commits are never modified or deleted. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewright.sources.schemas import BIGINT, conform_to_schema, empty, extend_schema
from scorewright.storage import (
    hide_unpublished,
    is_published,
    list_folder,
    staged_folder,
)


class NothingToCommit(Exception):
    """Raised by a pre-commit hook to abort the commit and leave the table unchanged."""


@dataclass(frozen=True)
class Commits:
    """A table partitioned by commit number, with each commit published atomically."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "commit_no"
    partition_by: Sequence[str] = ()

    def numbers(self) -> list[int]:
        """Return the published commit numbers in ascending order."""
        return self._listing()[0]

    def folder(self, commit_no: int) -> str:
        return f"{self.path}/{self.column}={commit_no}"

    def write(
        self,
        df: DataFrame,
        commit_no: int | None = None,
        pre_commit: Callable[[str], None] = lambda staging_dir: None,
    ) -> int | None:
        """Publish ``df`` as a new commit. ``commit_no`` must exceed all published numbers and defaults to the next one.

        ``pre_commit`` receives the written staging directory. It may add files or abort the commit, which returns None.
        """
        df = conform_to_schema(df, self.schema, f"the rows for {self.path}")
        published_commits, incomplete_commit = self._listing()
        if incomplete_commit is not None:
            hide_unpublished(self.spark, self.folder(incomplete_commit))
        if commit_no is None:
            commit_no = max(published_commits, default=0) + 1
        if published_commits and commit_no <= published_commits[-1]:
            raise ValueError(
                f"{self.path} is at commit {published_commits[-1]} and cannot take commit {commit_no}"
            )
        with suppress(NothingToCommit), staged_folder(
            self.spark, self.path, f"{self.column}={commit_no}"
        ) as staging_dir:
            df.write.partitionBy(*self.partition_by).mode("append").parquet(staging_dir)
            pre_commit(staging_dir)
            return commit_no
        return None

    def partitions(self, commit_dir: str) -> set[int]:
        """Return the values of the first partition column present in a commit directory."""
        prefix = f"{self.partition_by[0]}="
        return {
            int(name.removeprefix(prefix))
            for name in list_folder(self.spark, commit_dir)
            if name.startswith(prefix)
        }

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default) with their commit number. Later commits do not affect the result."""
        return self.read_folders(
            [
                self.folder(commit_no)
                for commit_no in (self.numbers() if commits is None else commits)
            ]
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given commit or partition directories."""
        schema = extend_schema(self.schema, **{self.column: BIGINT})
        if not paths:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def feed(self) -> DataFrame:
        """Read all existing and future commits as a stream. Requires at least one non-empty commit."""
        return self.spark.readStream.schema(
            extend_schema(self.schema, **{self.column: BIGINT})
        ).parquet(self.path)

    def newest(self) -> DataFrame:
        """Read only the latest commit, for tables where each commit is a full snapshot."""
        return self.read(self.numbers()[-1:]).drop(self.column)

    def _listing(self) -> tuple[list[int], int | None]:
        """Return the published commit numbers and the incomplete one, if any. Only the last can be incomplete."""
        prefix = f"{self.column}="
        names = list_folder(self.spark, self.path)
        commits = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        if commits and not is_published(self.spark, self.folder(commits[-1])):
            return commits[:-1], commits[-1]
        return commits, None
