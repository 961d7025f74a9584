"""Population-level summaries of each metric, computed from per-writer statistics.

Quantiles are computed over all writers' means. Signal and noise are computed over the cohort of writers with enough
observations: the signal ``std_mean`` is the standard deviation of their means, and the noise ``mean_std`` is the
mean of their individual standard deviations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import translate
from scorewright.functions.numeric import finite_or_null, safe_divide
from scorewright.metrics import Metric
from scorewright.operators.moments import moment_aggregates, pool_moments, sample_std
from scorewright.operators.quantiles import exact_quantiles
from scorewright.sources.schemas import SUMMARY

QUANTILES = {"median": 0.5, "q20": 0.2, "q80": 0.8}


def is_reliable(min_obs_count: int | Column) -> Column:
    """Return a predicate for writers with enough observations to be included in the cohort."""
    return F.col("observation_count") >= min_obs_count


def band(value: Column) -> Column:
    """Classify a value as 'low' (strictly below the ``q20`` column), 'high' (strictly above ``q80``) or 'middle'."""
    return (
        F.when(value < F.col("q20"), "low")
        .when(value > F.col("q80"), "high")
        .otherwise("middle")
    )


def signal_and_noise(min_obs_count: int | Column) -> list[Column]:
    """Return aggregate expressions for the cohort's ``mean_std``, ``std_mean`` and ``signal2noise_ratio``."""
    in_cohort = is_reliable(min_obs_count)
    noise = finite_or_null(F.avg(F.when(in_cohort, F.col("value_std"))))
    signal = finite_or_null(F.stddev_samp(F.when(in_cohort, F.col("metrics_value"))))
    return [
        noise.alias("mean_std"),
        signal.alias("std_mean"),
        safe_divide(signal, noise).alias("signal2noise_ratio"),
    ]


def partial_cohort_aggregates() -> list[Column]:
    """Return partial aggregates over a subset of a cohort, to be combined by ``merge_cohort_aggregates``."""
    return [
        *moment_aggregates("metrics_value"),
        F.count("value_std").alias("std_count"),
        F.sum("value_std").alias("std_sum"),
    ]


def merge_cohort_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial cohort aggregates by key, producing the same columns as ``signal_and_noise``."""
    pooled_df = pool_moments(
        partials_df,
        keys,
        safe_divide(F.sum("std_sum"), F.sum("std_count")).alias("mean_std"),
    )
    signal = sample_std()
    return pooled_df.select(
        *keys,
        "mean_std",
        signal.alias("std_mean"),
        safe_divide(signal, "mean_std").alias("signal2noise_ratio"),
    )


def population_quantiles(stats_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute exact ``QUANTILES`` and any extra aggregates per metric from a materialized table of writer means."""
    return exact_quantiles(
        stats_df, ["metrics_id"], "metrics_value", QUANTILES, aggregates
    )


def approximate_quantiles(stats_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the ``writers`` count and approximate ``QUANTILES`` of writer means per metric, in a single pass.

    Each estimate is an actual writer's mean, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("metrics_value", list(QUANTILES.values()), accuracy)
    return (
        stats_df.filter(F.col("metrics_value").isNotNull())
        .groupBy("metrics_id")
        .agg(
            F.count("*").alias("writers"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def summarise(
    stats_df: DataFrame, metrics: Sequence[Metric], min_obs_count: int | None = None
) -> DataFrame:
    """Build one ``SUMMARY`` row per metric from a materialized statistics table.

    ``min_obs_count`` defaults to each metric's own minimum.
    """

    def lookup_metric_attribute(name: str) -> Column:
        return translate(
            F.col("metrics_id"),
            {metric.metrics_id: getattr(metric, name) for metric in metrics},
        )

    min_count = (
        lookup_metric_attribute("min_obs_count")
        if min_obs_count is None
        else min_obs_count
    )
    return (
        population_quantiles(stats_df, *signal_and_noise(min_count))
        .withColumns(
            {
                "metrics_name": lookup_metric_attribute("name"),
                "ban_threshold": lookup_metric_attribute("ban_threshold").cast(
                    "double"
                ),
            }
        )
        .select(*SUMMARY.names)
    )
