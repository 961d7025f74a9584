"""Utilities for the cluster's shared file system and the intermediate tables that jobs store there.

A result used by several steps is materialized once under ``spark.checkpoint.dir``. Unlike a cache, it survives
executor loss, supports column pruning, and has a known size when downstream joins are planned.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_PUBLISHED = "_PUBLISHED"
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage that the session can access."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a file written by ``write_text_file``, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves to the same location outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def staged_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging folder and publish it as ``parent/name`` if the block succeeds.

    Folder renames are not atomic on object stores, so the published marker is set only after the rename. An existing
    target folder is never overwritten.
    """
    staging_name = f"_staging-{uuid.uuid4().hex}"
    fs, staging_path = _get_fs_and_path(spark, f"{parent}/{staging_name}")
    _, target_path = _get_fs_and_path(spark, f"{parent}/{name}")
    # This file moves with the staging folder and becomes the marker, so a job cannot mark another job's folder.
    fs.createNewFile(staging_path.suffix(f"/{staging_name}"))
    try:
        yield f"{parent}/{staging_name}"
        marker = target_path.suffix(f"/{staging_name}")
        renamed = not fs.exists(target_path) and fs.rename(staging_path, target_path)
        if not (
            renamed
            and fs.isFile(marker)
            and fs.rename(marker, target_path.suffix(f"/{_PUBLISHED}"))
        ):
            raise OSError(
                f"could not publish {parent}/{name}: it exists already or cannot be written"
            )
    finally:
        fs.delete(staging_path, True)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``staged_folder`` finished publishing this folder."""
    fs, marker = _get_fs_and_path(spark, f"{path}/{_PUBLISHED}")
    return fs.exists(marker)


def hide_unpublished(spark: SparkSession, path: str) -> None:
    """Move an interrupted job's incomplete folder to a hidden name, keeping its files and freeing the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(
        hadoop_path, hadoop_path.getParent().suffix(f"/_unfinished-{uuid.uuid4().hex}")
    ):
        raise OSError(f"could not set the unfinished folder {path} aside")


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{_local_root().name}"


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="scorewright-", ignore_cleanup_errors=True
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the session ends."""
    path = f"{shared_root(spark).rstrip('/')}/scorewright-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (scope := _cleanup.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        token = _cleanup.set(scope)
        try:
            yield
        finally:
            _cleanup.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
