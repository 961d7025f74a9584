"""Queries that evaluate the reliability of the metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import METRICS
from scorewright.plans import sql
from scorewright.plans.inputs import (
    Data,
    extract_all_observations,
    compute_all_statistics,
)
from scorewright.reports import reliability


def _correlation(x: str, y: str) -> str:
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def signal_to_noise_sweep(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each metric's cohort size and signal-to-noise ratio across a range of minimum observation counts."""
    return reliability.sweep_minimum_counts(
        compute_all_statistics(spark, data), [1, 5, 10, 20, 50, 100, 200]
    )


SIGNAL_TO_NOISE_SWEEP_SQL = f"""
    SELECT metrics_id, min_obs_count, count(*) FILTER (observation_count >= min_obs_count) AS cohort_writers,
           {sql.signal_and_noise("min_obs_count")}
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100, 200]) AS min_obs_count FROM ({sql.STATISTICS}))
    GROUP BY metrics_id, min_obs_count
"""


def metric_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute Pearson and Spearman correlations of writer scores for each pair of the five metrics."""
    return reliability.correlate_metrics(compute_all_statistics(spark, data), METRICS)


METRIC_CORRELATIONS_SQL = f"""
    WITH reliable AS (FROM ({sql.STATISTICS}) WHERE observation_count >= 20 AND metrics_value IS NOT NULL),
    pairs AS (
        SELECT id::INT AS metrics_id_a, unnest(range(id + 1, 6))::INT AS metrics_id_b FROM range(1, 5) AS ids(id)
    ),
    ranked AS (
        SELECT a.metrics_id AS metrics_id_a, b.metrics_id AS metrics_id_b, a.metrics_value AS x, b.metrics_value AS y,
               (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
               (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
        FROM reliable AS a JOIN reliable AS b USING (writer_id)
        WINDOW by_x AS (PARTITION BY a.metrics_id, b.metrics_id ORDER BY a.metrics_value),
               by_y AS (PARTITION BY a.metrics_id, b.metrics_id ORDER BY b.metrics_value)
    )
    SELECT metrics_id_a, metrics_id_b, count(x) AS writers,
           {_correlation("x", "y")} AS pearson, {_correlation("rank_x", "rank_y")} AS spearman
    FROM pairs LEFT JOIN ranked USING (metrics_id_a, metrics_id_b)
    GROUP BY metrics_id_a, metrics_id_b
"""


def split_half_reliability(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each metric's reliability by correlating two halves of every writer's observations."""
    return reliability.split_halves(extract_all_observations(spark, data))


SPLIT_HALF_RELIABILITY_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY metrics_id, writer_id
            ORDER BY date_observation NULLS FIRST, order_id NULLS FIRST, metrics_value
        ) & 1 = 1 AS is_odd
        FROM ({sql.OBSERVATIONS})
        WHERE writer_id IS NOT NULL AND metrics_value IS NOT NULL
    ),
    halves AS (
        SELECT metrics_id, avg(metrics_value) FILTER (is_odd) AS odd, avg(metrics_value) FILTER (NOT is_odd) AS even
        FROM numbered
        GROUP BY metrics_id, writer_id
        HAVING count(*) >= 20
    )
    SELECT metrics_id, count(*) AS writers, {_correlation("odd", "even")} AS half_correlation,
           CASE WHEN half_correlation > 0 THEN 2 * half_correlation / (1 + half_correlation) END AS reliability
    FROM halves
    GROUP BY metrics_id
"""


def band_backtest(
    spark: SparkSession, data: Data, cutoff: datetime = datetime(2018, 7, 1)
) -> DataFrame:
    """Backtest writers' quantile bands at a past cutoff against their later results."""
    return reliability.backtest_bands(extract_all_observations(spark, data), cutoff)


BAND_BACKTEST_SQL = f"""
    WITH usable AS (FROM ({sql.OBSERVATIONS}) WHERE writer_id IS NOT NULL AND metrics_value IS NOT NULL),
    earlier AS ({sql.statistics("FROM usable WHERE date_observation < '2018-07-01'")}),
    later AS (FROM usable WHERE date_observation >= '2018-07-01'),
    banded AS (
        SELECT metrics_id, writer_id, {sql.BAND} AS earlier_band
        FROM earlier JOIN (SELECT metrics_id, {sql.QUANTILES} FROM earlier GROUP BY metrics_id) USING (metrics_id)
    )
    SELECT metrics_id, coalesce(earlier_band, 'unscored') AS band, count(DISTINCT writer_id) AS writers,
           count(DISTINCT later.writer_id) AS continuing_writers, count(metrics_value) AS later_observations,
           avg(metrics_value) AS later_mean
    FROM banded FULL JOIN later USING (metrics_id, writer_id)
    GROUP BY ALL
"""
