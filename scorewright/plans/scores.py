"""Queries for writer scores and per-metric summary statistics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import MIN_OBS_COUNT
from scorewright.metrics import METRICS, builtin_metrics
from scorewright.plans import sql
from scorewright.plans.inputs import (
    Data,
    extract_all_observations,
    compute_all_statistics,
    tables,
)
from scorewright.scoring import (
    SCORE_KEY,
    approximate_quantiles,
    as_of,
    ranked_standing,
    score_writers,
    summarise,
    trailing_statistics,
)
from scorewright.scoring.scores import MEASURES
from scorewright.storage import materialize


def writer_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each writer's mean, count, standard error and last observation time for all five metrics."""
    return score_writers(extract_all_observations(spark, data))


WRITER_SCORES_SQL = sql.scores(sql.OBSERVATIONS)


def metric_summary(
    spark: SparkSession, data: Data, min_obs_count: int = MIN_OBS_COUNT
) -> DataFrame:
    """Compute each metric's median, 20th and 80th percentiles and signal-to-noise ratio."""
    return summarise(
        materialize(compute_all_statistics(spark, data)), METRICS, min_obs_count
    )


METRIC_SUMMARY_SQL = sql.summary(sql.OBSERVATIONS, 20)


def approx_metric_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Approximate each metric's quantiles in a single pass, for very large populations."""
    return approximate_quantiles(compute_all_statistics(spark, data))


def scores_as_of(
    spark: SparkSession, data: Data, cutoff: datetime = datetime(2018, 7, 1)
) -> DataFrame:
    """Compute scores as of a past cutoff from the current extract."""
    return score_writers(as_of(extract_all_observations(spark, data), cutoff))


SCORES_AS_OF_SQL = sql.scores(
    f"FROM ({sql.OBSERVATIONS}) WHERE date_observation < '2018-07-01'"
)


def ranked_top_quantile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute scores with ``top_quantile`` set to each writer's percentile rank within the metric."""
    return score_writers(
        extract_all_observations(spark, data), top_quantile=ranked_standing(METRICS)
    )


RANKED_TOP_QUANTILE_SQL = f"""
    SELECT * REPLACE (
        CASE WHEN metrics_value IS NOT NULL THEN cume_dist() OVER (
            PARTITION BY metrics_id, metrics_value IS NULL ORDER BY metrics_value * {sql.DIRECTION}
        ) END AS top_quantile
    )
    FROM ({WRITER_SCORES_SQL})
"""


def selected_writer_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Compute customer ratings for selected writers, active or not: here, all writers with a reassignment."""
    sources = tables(spark, data)
    reassigned_writers_df = sources["reassignments"].select("writer_id").dropna()
    rating_metric = builtin_metrics(rated_writers=reassigned_writers_df)[
        "customer_rating"
    ]
    return score_writers(rating_metric.observe(sources)).select("writer_id", *MEASURES)


_IS_LISTED = """
    user_id IN (SELECT writer_id FROM reassignments)
    OR is_active = 1 AND (SELECT count(writer_id) FROM reassignments) = 0
"""
SELECTED_WRITER_RATINGS_SQL = f"""
    SELECT * EXCLUDE (metrics_id, top_quantile) FROM ({sql.scores(sql.ratings(covered=_IS_LISTED))})
"""


def trailing_window_scores(
    spark: SparkSession, data: Data, length: timedelta = timedelta(days=90)
) -> DataFrame:
    """Compute scores at each month start over a trailing window (90 days by default) to exclude older observations."""
    return trailing_statistics(extract_all_observations(spark, data), length).select(
        *SCORE_KEY, "cutoff", *MEASURES
    )


_IN_TRAILING_WINDOWS = f"""
    FROM (
        SELECT *, date_trunc('month', date_observation) + to_months(unnest([1, 2, 3, 4, 5])) AS cutoff
        FROM ({sql.OBSERVATIONS})
    )
    WHERE date_observation >= cutoff - INTERVAL 90 DAY
"""
TRAILING_WINDOW_SCORES_SQL = f"""
    SELECT metrics_id, writer_id, cutoff, metrics_value, observation_count, std_error, date_observation
    FROM ({sql.statistics(_IN_TRAILING_WINDOWS, "cutoff")})
"""
