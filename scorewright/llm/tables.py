"""Helpers for reading corpus tables and materialising intermediate results between operator passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.storage import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ZSTD = {"compression": "zstd"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key() -> Column:
    """Return a non-null composite key that sorts by ``doc_id`` and distinguishes texts with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured.

    Each task holds several copies of a batch off-heap, so Spark's default of 64 MB uses too much memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "7m")


def scratch_path(spark: SparkSession) -> str:
    """Return an unused shared scratch path. Call it before a ``scratch_scope`` if the result must outlive the scope."""
    return f"{scratch_folder(spark)}/rows"


def save(
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in the shared scratch folder, and read it back.

    This truncates the lineage, so losing an executor costs at most the work since the last save. The upstream shuffle
    files are no longer needed, so Spark is asked to remove them immediately instead of at the next garbage collection.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**(options or {})).parquet(
            path, partitionBy=list(partition_by) or None
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
