"""Queries that replay scores and summaries as historical snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import REPLAY_PERIOD
from scorewright.metrics import CANCEL_RATE
from scorewright.plans import sql
from scorewright.plans.inputs import Data, extract_all_observations, tables
from scorewright.scoring import SCORE_KEY, plan_replay
from scorewright.scoring.replay import SNAPSHOT_KEY
from scorewright.scoring.scores import MEASURES


def replay_cutoffs(
    spark: SparkSession, data: Data, period: timedelta = REPLAY_PERIOD
) -> DataFrame:
    """List snapshots (hourly by default) with their cutoff, observation and writer counts, and latest timestamp."""
    observations_df = extract_all_observations(spark, data).select(
        *SCORE_KEY, "date_observation"
    )
    snapshots_df = plan_replay(observations_df, period).snapshots()
    return snapshots_df.select(
        *SNAPSHOT_KEY, "cutoff", "observations", "writers", "last_observation"
    )


REPLAY_CUTOFFS_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS)},
    running AS (
        SELECT DISTINCT metrics_id, date_observation AS last_observation,
               count(*) OVER so_far AS observations, count(DISTINCT writer_id) OVER so_far AS writers
        FROM timed
        WINDOW so_far AS (PARTITION BY metrics_id ORDER BY date_observation)
    )
    SELECT cutoffs.*, observations, writers, last_observation
    FROM cutoffs ASOF JOIN running ON running.metrics_id = cutoffs.metrics_id AND cutoff > last_observation
"""


def expanding_scores(
    spark: SparkSession, data: Data, period: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Compute cumulative writer scores, changed or not, at each cutoff (weekly by default) and in a final snapshot."""
    replay = plan_replay(
        extract_all_observations(spark, data), period, include_tail=True
    )
    return replay.statistics().select(*SCORE_KEY, "snapshot_no", "cutoff", *MEASURES)


_IN_SNAPSHOTS = "FROM timed JOIN snapshots USING (metrics_id) WHERE date_observation < cutoff OR cutoff IS NULL"
EXPANDING_SCORES_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS, "7 DAY")},
    snapshots AS (
        FROM cutoffs
        UNION ALL
        SELECT metrics_id, count(cutoff) + 1, NULL
        FROM (SELECT DISTINCT metrics_id FROM timed) LEFT JOIN cutoffs USING (metrics_id)
        GROUP BY metrics_id
    )
    SELECT metrics_id, writer_id, snapshot_no, cutoff, metrics_value, observation_count, std_error, date_observation
    FROM ({sql.statistics(_IN_SNAPSHOTS, "snapshot_no, cutoff")})
"""


def expanding_summary(
    spark: SparkSession, data: Data, period: timedelta = REPLAY_PERIOD
) -> DataFrame:
    """Compute exact quantiles and the signal-to-noise ratio for each snapshot (hourly by default)."""
    return plan_replay(extract_all_observations(spark, data), period).summaries()


EXPANDING_SUMMARY_SQL = f"""
    WITH {sql.replay_ctes(sql.OBSERVATIONS)},
    spans AS (
        SELECT *, lead(snapshot_no) OVER (PARTITION BY metrics_id, writer_id ORDER BY snapshot_no) AS superseded
        FROM ({sql.statistics_at_update_cutoffs()})
    ),
    everyone AS (
        SELECT metrics_id, metrics_value, value_std, observation_count,
               unnest(range(snapshot_no, coalesce(superseded, snapshots + 1))) AS snapshot_no
        FROM spans JOIN (SELECT metrics_id, count(*) AS snapshots FROM cutoffs GROUP BY ALL) USING (metrics_id)
    ),
    sorted AS (
        SELECT *, row_number() OVER (one_snapshot ORDER BY metrics_value NULLS LAST) - 1 AS place,
               count(metrics_value) OVER one_snapshot - 1 AS last_place
        FROM everyone
        WINDOW one_snapshot AS (PARTITION BY metrics_id, snapshot_no)
    )
    SELECT metrics_id, snapshot_no, cutoff,
           sum(metrics_value * greatest(0, 1 - abs(place - 0.5 * last_place))) AS median,
           sum(metrics_value * greatest(0, 1 - abs(place - 0.2 * last_place))) AS q20,
           sum(metrics_value * greatest(0, 1 - abs(place - 0.8 * last_place))) AS q80,
           {sql.signal_and_noise(50)}
    FROM sorted JOIN cutoffs USING (metrics_id, snapshot_no)
    GROUP BY metrics_id, snapshot_no, cutoff
"""


def approx_expanding_quantiles(
    spark: SparkSession, data: Data, resolution: float = 1 / 128
) -> DataFrame:
    """Approximate cancellation rate quantiles per hourly snapshot, to within 0.004 by default (enough for charts)."""
    replay = plan_replay(CANCEL_RATE.observe(tables(spark, data)))
    return replay.coarse_quantiles(resolution).drop("metrics_id")
