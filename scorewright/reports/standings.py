"""Writer scorecards, rankings and comparisons with the population."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.config import MIN_OBS_COUNT
from scorewright.functions.literals import explode_values, translate
from scorewright.functions.numeric import Z_95, clamp, zero_if_null, has_multiple_values
from scorewright.metrics import Metric
from scorewright.operators.joins import broadcast_if_small
from scorewright.operators.ranks import with_ranks
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.scores import direction, when_metric
from scorewright.scoring.summary import (
    band,
    is_reliable,
    population_quantiles,
    signal_and_noise,
)
from scorewright.storage import materialize


def scorecards(
    scores: DataFrame, users: DataFrame, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Pivot scores to one row per writer: each named metric's value and count, latest timestamp and ``is_active``."""
    aggregates: list[Column] = []
    for name, metric in metrics.items():
        aggregates.append(F.max(when_metric(metric, "metrics_value")).alias(name))
        aggregates.append(
            zero_if_null(F.max(when_metric(metric, "observation_count"))).alias(
                f"{name}_count"
            )
        )
    pivoted = scores.groupBy("writer_id").agg(
        *aggregates, F.max("date_observation").alias("last_observation")
    )
    return pivoted.join(
        users.select(F.col("user_id").alias("writer_id"), "is_active"),
        "writer_id",
        "left",
    )


def leaderboard(
    scores: DataFrame,
    metrics: Sequence[Metric],
    top_n: int = 20,
    min_obs_count: int = MIN_OBS_COUNT,
) -> DataFrame:
    """Return each metric's 'best' and 'worst' reliably scored writers, breaking ties by higher observation count.

    Spark applies the ``top_n`` limit in every task before the shuffle, so only candidate rows are shuffled.
    """
    signed_value = F.col("metrics_value") * direction(metrics)
    sort_key = F.when(F.col("side") == "best", -signed_value).otherwise(signed_value)
    window = Window.partitionBy("metrics_id", "side").orderBy(
        sort_key, F.desc("observation_count"), "writer_id"
    )
    return (
        scores.filter(signed_value.isNotNull() & is_reliable(min_obs_count))
        .withColumn("side", explode_values(["best", "worst"]))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .select(
            "metrics_id",
            "side",
            "place",
            "writer_id",
            "metrics_value",
            "observation_count",
        )
    )


def quantile_bands(scores: DataFrame, min_obs_count: int = MIN_OBS_COUNT) -> DataFrame:
    """Assign each score a ``band`` within its metric; flag reliable ones that differ significantly from the median."""
    value = F.col("metrics_value")
    scores = materialize(
        scores.filter(value.isNotNull()).select(
            *SCORE_KEY, value, "observation_count", "std_error"
        )
    )
    differs = is_reliable(min_obs_count) & (
        F.abs(value - F.col("median")) > Z_95 * F.col("std_error")
    )
    return scores.join(
        broadcast_if_small(population_quantiles(scores)), "metrics_id"
    ).select(
        *SCORE_KEY,
        value,
        "median",
        band(value).alias("band"),
        differs.eqNullSafe(True).alias("differs_from_median"),
    )


def ban_threshold_breaches(
    scores: DataFrame,
    users: DataFrame,
    metrics: Sequence[Metric],
    min_obs_count: int = MIN_OBS_COUNT,
) -> DataFrame:
    """Return the scores of active, non-test writers that are at or worse than their metric's ban threshold.

    ``metrics_reached`` counts the writer's breaches. The report is for manual review and does not ban anyone.
    """
    threshold = translate(
        F.col("metrics_id"),
        {metric.metrics_id: metric.ban_threshold for metric in metrics},
    )
    active_users = users.filter(
        (F.col("is_active") == 1) & (F.col("is_test_user") == 0)
    )
    return (
        scores.filter((F.col("metrics_value") - threshold) * direction(metrics) <= 0)
        .join(
            active_users.select(F.col("user_id").alias("writer_id")),
            "writer_id",
            "left_semi",
        )
        .select(
            *SCORE_KEY,
            "metrics_value",
            "observation_count",
            is_reliable(min_obs_count).alias("reliable"),
            F.count("*")
            .over(Window.partitionBy("writer_id"))
            .cast("int")
            .alias("metrics_reached"),
        )
    )


def composite_ranking(
    scores: DataFrame,
    metrics: Sequence[Metric],
    min_metrics: int = 3,
    min_obs_count: int = MIN_OBS_COUNT,
) -> DataFrame:
    """Rank writers by the mean z-score of their reliable scores, signed so that higher is better.

    Metrics with zero variance are excluded. ``composite`` is rounded to nine decimals so that floating-point
    summation order cannot break a tie; tied writers share a ``place``.
    """
    value = F.col("metrics_value")
    signed = scores.filter(is_reliable(min_obs_count)).select(
        *SCORE_KEY, (value * direction(metrics)).alias("merit")
    )
    signed = materialize(signed.filter(F.col("merit").isNotNull()))
    metric_stats = signed.groupBy("metrics_id").agg(
        F.avg("merit").alias("centre"),
        F.stddev_samp("merit").alias("spread"),
        has_multiple_values("merit").alias("varies"),
    )
    z_score = F.try_divide(F.col("merit") - F.col("centre"), "spread")
    composites = (
        # Safe to broadcast: one row per metric.
        signed.join(F.broadcast(metric_stats.filter("varies")), "metrics_id")
        .groupBy("writer_id")
        .agg(
            F.count("*").cast("int").alias("metrics_used"),
            F.round(F.avg(z_score), 9).alias("composite"),
        )
        .filter(F.col("metrics_used") >= min_metrics)
    )
    count_above = F.col("population") - F.col("below") - F.col("ties")
    ranked = with_ranks(
        materialize(composites.withColumn("league", F.lit("all"))),
        ["league"],
        "composite",
    )
    return ranked.select(*composites.columns, (count_above + 1).alias("place"))


def shrink_scores(
    statistics: DataFrame, min_obs_count: int = MIN_OBS_COUNT
) -> DataFrame:
    """Shrink each mean towards the cohort's ``prior_mean``, with stronger shrinkage for smaller samples.

    The ``weight`` on a writer's own mean is the fraction of its variance attributable to signal.
    """
    value = F.col("metrics_value")
    prior = F.col("prior_mean")
    statistics = materialize(
        statistics.filter(value.isNotNull()).drop("std_error", "date_observation")
    )
    priors = statistics.groupBy("metrics_id").agg(
        F.avg(F.when(is_reliable(min_obs_count), value)).alias("prior_mean"),
        *signal_and_noise(min_obs_count),
    )
    variance_ratio = F.col("observation_count") * F.col("signal2noise_ratio") ** 2
    weight = variance_ratio / (variance_ratio + 1)
    shrunken = clamp(
        weight * value + (1 - weight) * prior,
        F.least(value, prior),
        F.greatest(value, prior),
    )
    # Safe to broadcast: one row per metric.
    return statistics.join(F.broadcast(priors), "metrics_id").select(
        *SCORE_KEY,
        value,
        "observation_count",
        prior,
        weight.alias("weight"),
        shrunken.alias("shrunken_value"),
    )
