"""Drill-down queries on the data underlying the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import REASSIGN_RATE
from scorewright.metrics.fines import extract_fines
from scorewright.plans import sql
from scorewright.plans.inputs import Data, extract_all_observations, tables
from scorewright.reports import breakdowns

VOLUME_GROUPS = [0, 1, 10, 20, 50, 200]
COMPLETE_PERCENTS = [50, 80, 95]
THRESHOLD_PERCENTS = [5, 10, 20, 30]


def order_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot all five metrics' observations to one row per order, so a score can be traced back to its orders."""
    return breakdowns.observations_by_order(extract_all_observations(spark, data))


ORDER_OUTCOMES_SQL = f"""
    SELECT order_id, avg(metrics_value) FILTER (metrics_id = 1) AS mean_rating,
           sum(metrics_value) FILTER (metrics_id = 2)::BIGINT AS reassignments,
           bool_or(metrics_value = 1) FILTER (metrics_id = 3) AS cancelled,
           bool_or(metrics_value = 1) FILTER (metrics_id = 4) AS plagiarised,
           any_value(metrics_value) FILTER (metrics_id = 5)::BIGINT AS fines,
           count(DISTINCT writer_id) AS writers_involved
    FROM ({sql.OBSERVATIONS})
    WHERE order_id IS NOT NULL
    GROUP BY order_id
"""


def reassign_reason_breakdown(spark: SparkSession, data: Data) -> DataFrame:
    """Break down each writer's reassignments by reason."""
    return breakdowns.reassignment_reasons(tables(spark, data))


REASSIGN_REASON_BREAKDOWN_SQL = f"""
    WITH named AS (
        SELECT * REPLACE (coalesce(nullif(lower(trim(reason, ' ')), ''), 'unknown') AS reason)
        FROM ({sql.reassignments()})
        WHERE metrics_value = 1 AND writer_id IS NOT NULL
    )
    SELECT writer_id, reason, count(*) AS reassignments,
           count(*) / sum(count(*)) OVER (PARTITION BY writer_id) AS share, max(date_observation) AS last_reassigned
    FROM named
    GROUP BY writer_id, reason
"""


def reassign_rate_by_volume(spark: SparkSession, data: Data) -> DataFrame:
    """Return reassignment rates for writers bucketed by their number of closed orders."""
    return breakdowns.reassignments_by_volume(
        REASSIGN_RATE.observe(tables(spark, data)), VOLUME_GROUPS
    )


REASSIGN_RATE_BY_VOLUME_SQL = f"""
    WITH rates AS (
        SELECT sum(metrics_value) AS ones, sum(1 - metrics_value) AS zeros, avg(metrics_value) AS rate
        FROM ({sql.reassignments()})
        WHERE writer_id IS NOT NULL
        GROUP BY writer_id
    )
    SELECT list_max([low FOR low IN {VOLUME_GROUPS} IF low <= zeros]) AS min_closed_orders, count(*) AS writers,
           sum(ones)::BIGINT AS reassignments, sum(zeros)::BIGINT AS closed_orders,
           avg(rate) AS mean_rate, sum(ones) / sum(ones + zeros) AS pooled_rate
    FROM rates
    GROUP BY min_closed_orders
"""


def fine_share_of_pay(spark: SparkSession, data: Data) -> DataFrame:
    """Return each writer's fines as a share of the pay for their orders."""
    return breakdowns.fine_to_pay_ratios(extract_fines(tables(spark, data)))


FINE_SHARE_OF_PAY_SQL = f"""
    SELECT writer_id, count(*) AS order_count, count(*) FILTER (metrics_value > 0) AS fined_orders,
           sum(total_fine_usd) AS total_fine_usd, sum(coalesce(writer_total, 0)) AS total_pay_usd,
           CASE WHEN total_pay_usd > 0 THEN sum(total_fine_usd)::DOUBLE / total_pay_usd::DOUBLE END AS fine_share
    FROM ({sql.fines()})
    GROUP BY writer_id
"""


def plagiarism_threshold_sweep(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the plagiarism metric for each combination of minimum completeness and match threshold."""
    return breakdowns.sweep_plagiarism_settings(
        tables(spark, data), COMPLETE_PERCENTS, THRESHOLD_PERCENTS
    )


PLAGIARISM_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {min_complete} AS min_complete_percent, {threshold} AS threshold_percent, count(*) AS observations,
           count(*) FILTER (metrics_value = 1) AS flagged,
           count(DISTINCT writer_id) FILTER (metrics_value = 1) AS flagged_writers, avg(metrics_value) AS rate
    FROM ({sql.plagiarism(complete=min_complete, threshold=threshold)})
    WHERE writer_id IS NOT NULL
    """ for min_complete in COMPLETE_PERCENTS for threshold in THRESHOLD_PERCENTS)
