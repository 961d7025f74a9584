"""Queries on the stored score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.jobs import compact_history
from scorewright.metrics import METRICS_BY_NAME
from scorewright.plans import sql
from scorewright.plans.inputs import (
    Data,
    extract_all_observations,
    read_stored_history,
    tables,
    create_scratch_store,
)
from scorewright.reports import history
from scorewright.scoring import current_versions, score_writers
from scorewright.sources.schemas import VERSION


def current_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest score and the stored version count for each writer and metric."""
    return current_versions(read_stored_history(spark, data), versions=F.count("*"))


CURRENT_SCORES_SQL = f"""
    FROM ({sql.CURRENT_VERSIONS})
    JOIN (SELECT metrics_id, writer_id, count(*) AS versions FROM score_history GROUP BY ALL)
        USING (metrics_id, writer_id)
"""


def changed_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Compare recomputed scores with stored scores to preview what a refresh would append."""
    return history.preview_changes(
        score_writers(extract_all_observations(spark, data)),
        read_stored_history(spark, data),
    )


CHANGED_SCORES_SQL = f"""
    SELECT metrics_id, writer_id,
           CASE WHEN held.id IS NULL THEN 'new'
                WHEN fresh.observation_count IS NULL THEN 'absent'
                WHEN {sql.has_changed("held", "fresh")} THEN 'changed'
                ELSE 'unchanged' END AS status,
           held.id AS stored_id, held.metrics_value AS stored_value, held.observation_count AS stored_count,
           fresh.metrics_value AS fresh_value, fresh.observation_count AS fresh_count
    FROM ({sql.STATISTICS}) AS fresh FULL JOIN ({sql.CURRENT_VERSIONS}) AS held USING (metrics_id, writer_id)
"""


def summary_from_history(spark: SparkSession, data: Data) -> DataFrame:
    """Rebuild the summary statistics using only the stored scores."""
    return history.summarise_history(read_stored_history(spark, data))


SUMMARY_FROM_HISTORY_SQL = f"""
    SELECT metrics_id, count(*) AS writers, {sql.QUANTILES}, {sql.signal_and_noise(20)}
    FROM (SELECT *, std_error * sqrt(observation_count) AS value_std FROM ({sql.CURRENT_VERSIONS}))
    GROUP BY metrics_id
"""


def history_versions(spark: SparkSession, data: Data) -> DataFrame:
    """Return each writer's score timeline: version numbers, deltas, and when each version was superseded."""
    return history.version_timeline(read_stored_history(spark, data))


HISTORY_VERSIONS_SQL = """
    SELECT id, metrics_id, writer_id, row_number() OVER written AS version_no, metrics_value,
           metrics_value - lag(metrics_value) OVER written AS value_change,
           observation_count - lag(observation_count) OVER written AS count_change,
           date_observation, lead(date_observation) OVER written AS superseded_at,
           lead(id) OVER written IS NULL AS is_current
    FROM score_history
    WINDOW written AS (PARTITION BY metrics_id, writer_id ORDER BY id)
"""


def history_rerun_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find history anomalies caused by duplicate inserts and rerun backfills."""
    return history.find_history_anomalies(read_stored_history(spark, data))


HISTORY_RERUN_AUDIT_SQL = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (PARTITION BY {sql.SCORE_COLUMNS} ORDER BY id) > 1 AS is_repeat,
               date_observation < lag(date_observation) OVER (PARTITION BY metrics_id, writer_id ORDER BY id)
                   AS is_rewind
        FROM score_history
    )
    SELECT metrics_id, writer_id, count(*) AS versions, count(*) FILTER (is_repeat) AS repeated_versions,
           count(*) FILTER (is_rewind) AS rewinds,
           coalesce(last(date_observation ORDER BY id) < max(date_observation), false) AS current_is_stale
    FROM marked
    GROUP BY metrics_id, writer_id
    HAVING repeated_versions > 0 OR rewinds > 0 OR current_is_stale
"""


def history_compaction(spark: SparkSession, data: Data) -> DataFrame:
    """Compact the history into a new table, dropping versions that are unchanged within tolerance."""
    compacted_store = create_scratch_store(spark)
    compact_history(read_stored_history(spark, data), compacted_store)
    return compacted_store.history().select(*VERSION.names)


HISTORY_COMPACTION_SQL = sql.deduplicate_versions(
    f"SELECT id, {sql.SCORE_COLUMNS} FROM score_history", "id"
)


def scores_at_order_time(spark: SparkSession, data: Data) -> DataFrame:
    """Join each order to its writer's five scores as of the order time."""
    sources = tables(spark, data)
    return history.scores_as_of_order(
        sources["work_orders"], sources["score_history"], METRICS_BY_NAME
    )


_LATEST_VERSION_JOINS = "".join(f"""
    ASOF LEFT JOIN (FROM versions WHERE metrics_id = {metrics_id}) AS {name}
        ON {name}.writer_id = placed.writer_id AND order_date > {name}.date_observation
    """ for metrics_id, name in sql.METRIC_COLUMNS.items())
SCORES_AT_ORDER_TIME_SQL = f"""
    WITH placed AS (FROM work_orders WHERE writer_id IS NOT NULL AND order_date IS NOT NULL),
    versions AS (
        FROM score_history
        WHERE date_observation IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY metrics_id, writer_id, date_observation)
    )
    SELECT order_id, placed.writer_id, order_date,
           {", ".join(f"{name}.metrics_value AS {name}" for name in sql.METRIC_COLUMNS.values())}
    FROM placed {_LATEST_VERSION_JOINS}
"""
