"""Queries for metric trends over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import METRICS, observe_all
from scorewright.plans import sql
from scorewright.plans.inputs import Data, extract_all_observations, tables
from scorewright.reports import trends


def score_shifts(
    spark: SparkSession, data: Data, today: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Test whether each writer's mean over the last 90 days is significantly better or worse than before."""
    return trends.recent_shifts(extract_all_observations(spark, data), METRICS, today)


SCORE_SHIFTS_SQL = f"""
    WITH parts AS (
        SELECT metrics_id, writer_id, date_observation >= TIMESTAMP '2019-01-01' - INTERVAL 90 DAY AS is_recent,
               count(*) AS n, avg(metrics_value) AS mean, var_samp(metrics_value) AS spread
        FROM ({sql.OBSERVATIONS})
        WHERE writer_id IS NOT NULL AND metrics_value IS NOT NULL AND date_observation < '2019-01-01'
        GROUP BY ALL
        HAVING n >= 10
    )
    SELECT metrics_id, writer_id, earlier.n AS earlier_count, recent.n AS recent_count,
           earlier.mean AS earlier_mean, recent.mean AS recent_mean,
           CASE WHEN abs(recent.mean - earlier.mean)
                    <= 1.96 * sqrt(earlier.spread / earlier.n + recent.spread / recent.n) THEN 'steady'
                WHEN (recent.mean > earlier.mean) = (metrics_id = 1) THEN 'better'
                ELSE 'worse' END AS verdict
    FROM (FROM parts WHERE NOT is_recent) AS earlier
    JOIN (FROM parts WHERE is_recent) AS recent USING (metrics_id, writer_id)
"""


def site_month_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate each metric by site and month, with subtotals and totals."""
    sources = tables(spark, data)
    return trends.by_site_and_month(
        observe_all(sources, METRICS), sources["work_orders"]
    )


SITE_MONTH_ROLLUP_SQL = f"""
    WITH placed AS (
        SELECT *, date_trunc('month', date_observation)::DATE AS month_start
        FROM ({sql.OBSERVATIONS}) LEFT JOIN (SELECT order_id, site_id FROM work_orders) USING (order_id)
        WHERE writer_id IS NOT NULL
    )
    SELECT metrics_id, ['site_month', 'site', 'month', 'total'][grouping(site_id, month_start) + 1] AS grain,
           site_id, month_start, count(*) AS observations, count(DISTINCT writer_id) AS writers,
           avg(metrics_value) AS mean_value
    FROM placed
    GROUP BY metrics_id, CUBE (site_id, month_start)
"""


def approx_active_writers(spark: SparkSession, data: Data, days: int = 30) -> DataFrame:
    """Estimate the distinct writers per metric and day over a trailing window of ``days`` days."""
    return trends.active_writers(extract_all_observations(spark, data), days)
