"""Data quality queries for the source tables and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import METRICS
from scorewright.plans import sql
from scorewright.plans.inputs import Data, tables
from scorewright.reports import quality


def observation_quality_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report null and duplicate counts for each metric's extract, and whether it can be scored."""
    return quality.extract_quality(tables(spark, data), METRICS)


OBSERVATION_QUALITY_REPORT_SQL = f"""
    SELECT id::INT AS metrics_id, count(metrics_id) AS observations,
           observations - count(writer_id) AS null_writers, observations - count(order_id) AS null_orders,
           observations - count(date_observation) AS null_times, observations - count(metrics_value) AS null_values,
           observations - count(DISTINCT (order_id, writer_id, date_observation, metrics_value))
               FILTER (metrics_id IS NOT NULL) AS repeated_rows,
           min(date_observation) AS first_observation, max(date_observation) AS last_observation,
           count(writer_id) > 0 AS scorable
    FROM range(1, 6) AS ids(id) LEFT JOIN ({sql.OBSERVATIONS}) ON metrics_id = id
    GROUP BY id
"""


def writer_eligibility(spark: SparkSession, data: Data) -> DataFrame:
    """Report each writer's eligibility for the rating metric, any exclusion reason, and the affected rating count."""
    return quality.rating_coverage(tables(spark, data))


WRITER_ELIGIBILITY_SQL = """
    SELECT user_id AS writer_id,
           CASE WHEN is_test_user IS DISTINCT FROM 0 THEN 'test_user'
                WHEN user_id IN (SELECT user_id FROM user_roles WHERE role_id = 20) THEN 'excluded_role'
                WHEN is_active IS DISTINCT FROM 1 THEN 'inactive'
                ELSE 'eligible' END AS status,
           (SELECT count(*) FROM ratings WHERE receiver_id = user_id AND date_upd > '2018-01-01') AS ratings_received
    FROM site_users
    WHERE user_type_id = 2
"""


def order_exclusion_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate all orders by site and outcome: scored for cancellations, or the rule that excluded them."""
    return quality.cancellation_funnel(tables(spark, data))


ORDER_EXCLUSION_FUNNEL_SQL = f"""
    SELECT site_id,
           CASE WHEN (order_date > '2018-01-01') IS NOT TRUE THEN 'out_of_range'
                WHEN (test_order = 0) IS NOT TRUE THEN 'test_order'
                WHEN (site_id <> 31) IS NOT TRUE THEN 'excluded_site'
                WHEN ({sql.CLOSED_ORDER}) IS NOT TRUE THEN 'not_closed'
                WHEN (is_paid_order = 1) IS NOT TRUE THEN 'unpaid'
                WHEN writer_id IS NULL THEN 'no_writer'
                ELSE 'scored' END AS outcome,
           count(*) AS order_count, coalesce(sum(order_total_usd), 0)::DECIMAL(28, 2) AS total_usd,
           count(*) FILTER (((is_paid_order = 1) IS TRUE) <> ((order_total_usd > 0) IS TRUE)) AS paid_conflicts
    FROM work_orders
    GROUP BY ALL
"""


def source_link_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Check each foreign key used by the extracts for nulls, orphaned references and join fan-out."""
    return quality.audit_foreign_keys(tables(spark, data))


def _audit(link: str, target: str) -> str:
    table, column = link.split(".")
    return f"""
        SELECT '{link}' AS link, count(*) AS row_count, count(*) - count({column}) AS null_refs,
               count({column}) FILTER ({column} NOT IN (SELECT #1 FROM {target})) AS dangling_refs,
               coalesce(max(sharing) FILTER ({column} IS NOT NULL), 0) AS max_rows_per_value
        FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS sharing FROM {table})
    """


SOURCE_LINK_AUDIT_SQL = " UNION ALL ".join(
    _audit(foreign_key, target)
    for target, foreign_keys in quality.FOREIGN_KEYS.items()
    for foreign_key in foreign_keys
)
