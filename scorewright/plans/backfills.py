"""Backfill dry runs on a scratch store. ``options``, such as dates and period, are passed to ``backfill``."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import REFRESH_START, DateRange
from scorewright.jobs import backfill, rebuild_history, store_final_summaries
from scorewright.metrics import CANCEL_RATE, CUSTOMER_RATING, METRICS
from scorewright.metrics.events import ERROR_RATE
from scorewright.plans import sql
from scorewright.plans.inputs import (
    Data,
    extract_all_observations,
    clone_store,
    tables,
    create_scratch_store,
)
from scorewright.plans.replay import EXPANDING_SCORES_SQL
from scorewright.scoring import plan_replay, ranked_standing
from scorewright.sources.schemas import SCORE


def _run_scratch_backfill(
    spark: SparkSession, data: Data, onto_history: bool = False, **options: Any
) -> DataFrame:
    store = (
        clone_store(spark, data, options.get("metrics", METRICS))
        if onto_history
        else create_scratch_store(spark)
    )
    backfill(tables(spark, data), store, **options)
    return (
        store.history()
        .filter("run_seq > 0")
        .select(*SCORE.names, "snapshot_no", "cutoff")
    )


def backfill_all_metrics(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Run an hourly backfill of all five metrics into an empty store and return the resulting history."""
    return _run_scratch_backfill(spark, data, **options)


BACKFILL_ALL_METRICS_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS)}
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, cutoff FROM ({sql.deduplicate_versions(sql.statistics_at_update_cutoffs(), "cutoff")})
"""


def backfill_resume(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Resume the hourly backfill from the stored history and return the appended versions."""
    return _run_scratch_backfill(spark, data, onto_history=True, **options)


BACKFILL_RESUME_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS)},
    recorded AS (SELECT metrics_id, max(date_observation) AS latest FROM score_history GROUP BY metrics_id),
    remaining AS (FROM cutoffs LEFT JOIN recorded USING (metrics_id) WHERE cutoff > latest OR latest IS NULL)
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, cutoff
    FROM ({sql.deduplicate_versions(sql.statistics_at_update_cutoffs("remaining"), "cutoff", sql.CURRENT_VERSIONS)})
"""


def backfill_rerun(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Rerun the full backfill on top of the stored history, e.g. after a source fix, and return the new versions."""
    return _run_scratch_backfill(
        spark, data, onto_history=True, resume=False, **options
    )


BACKFILL_RERUN_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS)}
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, cutoff
    FROM ({sql.deduplicate_versions(sql.statistics_at_update_cutoffs(), "cutoff", sql.CURRENT_VERSIONS)})
"""


def backfill_with_tail(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Backfill ratings and cancellations from 2017 and other metrics from 2018, ending with a current snapshot."""
    early_start_metrics = (CUSTOMER_RATING, CANCEL_RATE)
    dates = {
        metric.metrics_id: (
            DateRange(REFRESH_START) if metric in early_start_metrics else DateRange()
        )
        for metric in METRICS
    }
    return _run_scratch_backfill(
        spark, data, **{"dates": dates, "include_tail": True, **options}
    )


_FROM_OWN_STARTS = sql.union_all(
    sql.ratings("2017-01-01"),
    sql.reassignments(),
    sql.cancellations("2017-01-01"),
    sql.plagiarism(),
    sql.fines(),
)
BACKFILL_WITH_TAIL_SQL = f"""
    WITH {sql.replay_ctes(_FROM_OWN_STARTS)},
    closed AS (
        FROM cutoffs
        UNION ALL
        SELECT metrics_id, count(cutoff) + 1, TIMESTAMP 'infinity'
        FROM (SELECT DISTINCT metrics_id FROM timed) LEFT JOIN cutoffs USING (metrics_id)
        GROUP BY metrics_id
    )
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, nullif(cutoff, TIMESTAMP 'infinity') AS cutoff
    FROM ({sql.deduplicate_versions(sql.statistics_at_update_cutoffs("closed"), "cutoff")})
"""


def backfill_ranked_standings(
    spark: SparkSession, data: Data, **options: Any
) -> DataFrame:
    """Run a weekly backfill that re-ranks writers in every snapshot to track their standings over time."""
    defaults = {
        "period": timedelta(weeks=1),
        "top_quantile": ranked_standing(METRICS),
        "include_tail": True,
    }
    return _run_scratch_backfill(spark, data, **{**defaults, **options})


_RANKED_PER_SNAPSHOT = f"""
    SELECT *, CASE WHEN metrics_value IS NOT NULL THEN cume_dist() OVER (
        PARTITION BY metrics_id, snapshot_no, metrics_value IS NULL ORDER BY metrics_value * {sql.DIRECTION}
    ) END AS top_quantile
    FROM ({EXPANDING_SCORES_SQL})
"""
BACKFILL_RANKED_STANDINGS_SQL = f"""
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, cutoff FROM ({sql.deduplicate_versions(_RANKED_PER_SNAPSHOT, "snapshot_no")})
"""


def point_in_time_replay(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Rebuild the history from the data known as of each hour, unaffected by later ratings, rechecks and fines."""
    store = create_scratch_store(spark)
    rebuild_history(tables(spark, data), store, **options)
    return store.history().select(*SCORE.names, "snapshot_no", "cutoff")


def backfill_metric_summaries(spark: SparkSession, data: Data) -> DataFrame:
    """Return the summary table written by the hourly replay, describing each metric's last snapshot."""
    store = create_scratch_store(spark)
    store_final_summaries(
        plan_replay(extract_all_observations(spark, data)), store, METRICS
    )
    return store.summaries()


_IN_LAST_SNAPSHOT = """
    FROM timed WHERE date_observation < (SELECT max(cutoff) FROM cutoffs WHERE cutoffs.metrics_id = timed.metrics_id)
"""
BACKFILL_METRIC_SUMMARIES_SQL = (
    f"WITH {sql.replay_ctes(sql.OBSERVATIONS)} {sql.summary(_IN_LAST_SNAPSHOT, 50)}"
)


def custom_metric_backfill(
    spark: SparkSession, data: Data, **options: Any
) -> DataFrame:
    """The history that replaying a user-defined metric, the error rate of the activity log, leaves."""
    return _run_scratch_backfill(spark, data, metrics=[ERROR_RATE], **options)


CUSTOM_METRIC_BACKFILL_SQL = f"""
    WITH {sql.replay_ctes(sql.ERROR_EVENTS)}
    SELECT {sql.SCORE_COLUMNS}, snapshot_no, cutoff FROM ({sql.statistics_at_update_cutoffs()})
"""
