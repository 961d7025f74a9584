"""Queries that rank and compare writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.jobs import export_scorecards
from scorewright.metrics import METRICS
from scorewright.plans import sql
from scorewright.plans.inputs import (
    Data,
    compute_all_statistics,
    read_stored_history,
    tables,
)
from scorewright.reports import standings
from scorewright.scoring import current_versions
from scorewright.storage import scratch_folder


def writer_scorecard(spark: SparkSession, data: Data) -> DataFrame:
    """Export a wide table with one row per writer, containing all five scores and their observation counts."""
    return export_scorecards(tables(spark, data), scratch_folder(spark))


_SCORECARD_COLUMNS = "".join(f"""
    any_value(metrics_value) FILTER (metrics_id = {metrics_id}) AS {name},
    coalesce(any_value(observation_count) FILTER (metrics_id = {metrics_id}), 0) AS {name}_count,
    """ for metrics_id, name in sql.METRIC_COLUMNS.items())
WRITER_SCORECARD_SQL = f"""
    SELECT writer_id, {_SCORECARD_COLUMNS} max(date_observation) AS last_observation, is_active
    FROM ({sql.STATISTICS}) LEFT JOIN site_users ON user_id = writer_id
    GROUP BY writer_id, is_active
"""


def writer_leaderboard(spark: SparkSession, data: Data, places: int = 20) -> DataFrame:
    """Return the best and worst writers per metric, among those meeting the minimum observation count."""
    return standings.leaderboard(
        current_versions(read_stored_history(spark, data)), METRICS, places
    )


WRITER_LEADERBOARD_SQL = f"""
    SELECT metrics_id, side,
           row_number() OVER (
               PARTITION BY metrics_id, side
               ORDER BY metrics_value * {sql.DIRECTION} * if(side = 'best', -1, 1), observation_count DESC, writer_id
           )::INT AS place,
           writer_id, metrics_value, observation_count
    FROM (SELECT *, unnest(['best', 'worst']) AS side FROM ({sql.CURRENT_VERSIONS}))
    WHERE metrics_id BETWEEN 1 AND 5 AND metrics_value IS NOT NULL AND observation_count >= 20
    QUALIFY place <= 20
"""


def writer_quantile_bands(spark: SparkSession, data: Data) -> DataFrame:
    """Bucket each current score by its metric's 20th and 80th percentiles and compare it with the median."""
    return standings.quantile_bands(current_versions(read_stored_history(spark, data)))


WRITER_QUANTILE_BANDS_SQL = f"""
    WITH valued AS (FROM ({sql.CURRENT_VERSIONS}) WHERE metrics_value IS NOT NULL)
    SELECT metrics_id, writer_id, metrics_value, median, {sql.BAND} AS band,
           coalesce(observation_count >= 20 AND abs(metrics_value - median) > 1.96 * std_error, false)
               AS differs_from_median
    FROM valued JOIN (SELECT metrics_id, {sql.QUANTILES} FROM valued GROUP BY metrics_id) USING (metrics_id)
"""


def ban_threshold_review(spark: SparkSession, data: Data) -> DataFrame:
    """Return active writers whose current score reaches a metric's ban threshold."""
    sources = tables(spark, data)
    return standings.ban_threshold_breaches(
        current_versions(sources["score_history"]), sources["site_users"], METRICS
    )


BAN_THRESHOLD_REVIEW_SQL = f"""
    SELECT metrics_id, writer_id, metrics_value, observation_count, observation_count >= 20 AS reliable,
           count(*) OVER (PARTITION BY writer_id)::INT AS metrics_reached
    FROM ({sql.CURRENT_VERSIONS}) JOIN site_users ON user_id = writer_id
    WHERE is_active = 1 AND is_test_user = 0
      AND (metrics_id = 1 AND metrics_value <= 1 OR metrics_id BETWEEN 2 AND 5 AND metrics_value >= 1)
"""


def composite_writer_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank writers by a composite z-score across the five metrics."""
    return standings.composite_ranking(compute_all_statistics(spark, data), METRICS)


COMPOSITE_WRITER_RANKING_SQL = f"""
    WITH standardised AS (
        SELECT writer_id,
               (metrics_value - avg(metrics_value) OVER metric) / stddev_samp(metrics_value) OVER metric
                   * {sql.DIRECTION} AS z
        FROM ({sql.STATISTICS})
        WHERE observation_count >= 20 AND metrics_value IS NOT NULL
        WINDOW metric AS (PARTITION BY metrics_id)
        QUALIFY count(DISTINCT metrics_value) OVER metric > 1
    )
    SELECT writer_id, count(*)::INT AS metrics_used, round(avg(z), 9) AS composite,
           rank() OVER (ORDER BY composite DESC) AS place
    FROM standardised
    GROUP BY writer_id
    HAVING metrics_used >= 3
"""


def shrunken_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Shrink scores towards the metric's prior mean, weighted by observation count and signal-to-noise ratio."""
    return standings.shrink_scores(compute_all_statistics(spark, data))


SHRUNKEN_SCORES_SQL = f"""
    WITH scored AS ({sql.STATISTICS}),
    priors AS (
        SELECT metrics_id, avg(metrics_value) FILTER (observation_count >= 20) AS prior_mean, {sql.signal_and_noise(20)}
        FROM scored
        GROUP BY metrics_id
    )
    SELECT metrics_id, writer_id, metrics_value, observation_count, prior_mean,
           1 - 1 / (observation_count * signal2noise_ratio ** 2 + 1) AS weight,
           prior_mean + weight * (metrics_value - prior_mean) AS shrunken_value
    FROM scored JOIN priors USING (metrics_id)
    WHERE metrics_value IS NOT NULL
"""
