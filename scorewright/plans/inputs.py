"""Shared input helpers for the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import METRICS, Metric, observe_all
from scorewright.scoring import writer_statistics
from scorewright.sinks import ParquetStore
from scorewright.sources import Sources, parquet_sources
from scorewright.storage import scratch_folder

# A directory of Parquet tables, or an existing Sources instance, such as a catalog or a database.
Data = str | Sources


def tables(spark: SparkSession, data: Data) -> Sources:
    """Return the input tables. Reading a table that is missing a declared column raises an error."""
    return data if isinstance(data, Sources) else parquet_sources(spark, data)


def extract_all_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Extract observations for the five built-in metrics from the default start date."""
    return observe_all(tables(spark, data), METRICS)


def compute_all_statistics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute per-writer statistics for the five built-in metrics."""
    return writer_statistics(extract_all_observations(spark, data))


def read_stored_history(spark: SparkSession, data: Data) -> DataFrame:
    """Read the score versions written by previous runs."""
    return tables(spark, data)["score_history"]


def create_scratch_store(
    spark: SparkSession, history_df: DataFrame | None = None
) -> ParquetStore:
    """Create an isolated store in a scratch directory, optionally seeded with a copy of ``history_df``."""
    store = ParquetStore(spark, scratch_folder(spark))
    if history_df is not None:
        store.import_history(history_df)
    return store


def clone_store(
    spark: SparkSession, data: Data, metrics: Sequence[Metric] = METRICS
) -> ParquetStore:
    """Check the metrics' source tables for required columns, then copy the stored history to a scratch store."""
    observe_all(tables(spark, data), metrics)
    return create_scratch_store(spark, read_stored_history(spark, data))
