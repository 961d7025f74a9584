"""Lookup tables for dashboards and applications, each updated from a single stream."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.times import hour_start
from scorewright.scoring import SCORE_KEY, current_versions
from scorewright.sinks import KeyedTable, KeyRanges
from scorewright.sources.schemas import VERSION
from scorewright.streaming.follow import start_upsert_stream


class LiveTable:
    """A streaming aggregation by ``key``, persisted in ``folder``. ``table_options`` are passed to ``KeyedTable``."""

    def __init__(
        self, updates_df: DataFrame, key: list[str], folder: str, **table_options: Any
    ):
        self._updates = updates_df
        self._table = KeyedTable(
            updates_df.sparkSession, folder, updates_df.schema, key, **table_options
        )

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is ``None``, process the available data and stop."""
        return start_upsert_stream(self._updates, self._table, interval=interval)

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        return self._table.read()

    def superseded(self) -> list[str]:
        """Return the folders of earlier batches that a retention job can safely delete."""
        return self._table.superseded()


def live_current_versions(history_df: DataFrame, folder: str) -> LiveTable:
    """Track each writer's current version from the history stream, ignoring older versions that arrive late."""
    return LiveTable(
        current_versions(history_df.select(*VERSION.names)),
        SCORE_KEY,
        folder,
        ranges=KeyRanges("writer_id"),
    )


def live_hourly_cancellations(cancellations_df: DataFrame, folder: str) -> LiveTable:
    """Count closed and cancelled orders per site and clock hour, from a stream of cancellation observations.

    A late-arriving order updates the hour in which it was closed.
    """
    closed_at = F.col("date_observation")
    hourly_df = (
        cancellations_df.filter(closed_at.isNotNull())
        .groupBy("site_id", hour_start(closed_at).alias("hour_start"))
        .agg(
            F.count("*").alias("closed_orders"),
            F.count_if(F.col("metrics_value") == 1).alias("cancelled_orders"),
        )
        .withColumn("cancel_rate", F.col("cancelled_orders") / F.col("closed_orders"))
    )
    return LiveTable(hourly_df, ["site_id", "hour_start"], folder)
