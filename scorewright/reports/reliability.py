"""Statistical reliability and predictive validity of the writer metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import MIN_OBS_COUNT
from scorewright.functions.literals import (
    create_literal_df,
    explode_values,
    build_struct,
)
from scorewright.functions.numeric import correlation, zero_if_null, safe_divide
from scorewright.functions.times import timestamp_ntz_literal
from scorewright.metrics import Metric
from scorewright.operators.ranks import with_ranks
from scorewright.operators.scan import scan, total_before
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.scores import when_metric
from scorewright.scoring.summary import (
    band,
    is_reliable,
    population_quantiles,
    signal_and_noise,
)
from scorewright.storage import materialize


def sweep_minimum_counts(
    statistics: DataFrame, min_obs_counts: Sequence[int]
) -> DataFrame:
    """Compute each metric's cohort size, signal and noise for each candidate ``min_obs_count``."""
    min_obs_count = F.col("min_obs_count")
    return (
        statistics.withColumn("min_obs_count", explode_values(min_obs_counts))
        .groupBy("metrics_id", min_obs_count)
        .agg(
            F.count_if(is_reliable(min_obs_count)).alias("cohort_writers"),
            *signal_and_noise(min_obs_count),
        )
    )


def correlate_metrics(
    scores: DataFrame, metrics: Sequence[Metric], min_obs_count: int = MIN_OBS_COUNT
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of metrics, over writers reliably scored in both."""
    pair_key = ["metrics_id_a", "metrics_id_b"]
    pairs = list(combinations(sorted(metric.metrics_id for metric in metrics), 2))
    pivoted = (
        scores.filter(is_reliable(min_obs_count))
        .groupBy("writer_id")
        .agg(
            *(
                F.max(when_metric(metric, "metrics_value")).alias(
                    f"m{metric.metrics_id}"
                )
                for metric in metrics
            )
        )
    )
    pair_structs = [
        build_struct(metrics_id_a=a, metrics_id_b=b, a=F.col(f"m{a}"), b=F.col(f"m{b}"))
        for a, b in pairs
    ]
    pair_values = (
        pivoted.select("writer_id", F.inline(F.array(*pair_structs)))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .select(
            *pair_key,
            "writer_id",
            F.posexplode(F.array("a", "b")).alias("side", "value"),
        )
    )

    def pivot_side(side: int, column: Column) -> Column:
        return F.max(F.when(F.col("side") == side, column))

    value = F.col("value")
    average_rank = F.col("below") + (F.col("ties") + 1) / 2
    correlations = (
        with_ranks(materialize(pair_values), [*pair_key, "side"], "value")
        .groupBy(*pair_key, "writer_id")
        .agg(
            pivot_side(0, value).alias("a"),
            pivot_side(1, value).alias("b"),
            pivot_side(0, average_rank).alias("rank_a"),
            pivot_side(1, average_rank).alias("rank_b"),
        )
        .groupBy(*pair_key)
        .agg(
            F.count("*").alias("writers"),
            correlation("a", "b").alias("pearson"),
            correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    all_pairs = create_literal_df(
        scores.sparkSession, [dict(zip(pair_key, pair)) for pair in pairs]
    )
    return all_pairs.join(correlations, pair_key, "left").withColumn(
        "writers", zero_if_null("writers")
    )


def split_halves(
    observations: DataFrame, min_observations: int = MIN_OBS_COUNT
) -> DataFrame:
    """Compute each metric's split-half correlation between writers' means of odd and even observations in time order.

    ``reliability`` applies the Spearman-Brown correction to estimate the reliability of the full set of observations.
    """
    valid = observations.filter("writer_id IS NOT NULL AND metrics_value IS NOT NULL")
    # The order of duplicate rows does not matter, but a unique tiebreaker lets the scan split a run of them.
    valid = materialize(valid.withColumn("copy", F.monotonically_increasing_id()))
    sort_columns = ["date_observation", "order_id", "metrics_value", "copy"]
    value = F.col("metrics_value")
    is_odd = F.col("earlier") % 2 == 0
    half_means = (
        scan(valid, SCORE_KEY, sort_columns, earlier=total_before(F.lit(1)))
        .groupBy(*SCORE_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.avg(F.when(is_odd, value)).alias("odd_mean"),
            F.avg(F.when(~is_odd, value)).alias("even_mean"),
        )
    )
    half_correlation = F.col("half_correlation")
    return (
        half_means.filter(F.col("observations") >= min_observations)
        .groupBy("metrics_id")
        .agg(
            F.count("*").alias("writers"),
            correlation("odd_mean", "even_mean").alias("half_correlation"),
        )
        .withColumn(
            "reliability",
            F.when(half_correlation > 0, 2 * half_correlation / (1 + half_correlation)),
        )
    )


def backtest_bands(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Summarise later performance by quantile band at a past cutoff. Writers with no prior score are 'unscored'."""
    value = F.col("metrics_value")
    is_later = F.col("date_observation") >= timestamp_ntz_literal(cutoff)
    per_writer = materialize(
        observations.filter(
            "writer_id IS NOT NULL AND date_observation IS NOT NULL AND metrics_value IS NOT NULL"
        )
        .groupBy(*SCORE_KEY)
        .agg(
            F.avg(F.when(~is_later, value)).alias("metrics_value"),
            F.count_if(is_later).alias("later_count"),
            F.sum(F.when(is_later, value)).alias("later_sum"),
        )
        .drop("writer_id")
    )
    return (
        # Safe to broadcast: one row per metric.
        per_writer.join(F.broadcast(population_quantiles(per_writer)), "metrics_id")
        .groupBy(
            "metrics_id",
            F.when(value.isNull(), "unscored").otherwise(band(value)).alias("band"),
        )
        .agg(
            F.count("*").alias("writers"),
            F.count_if(F.col("later_count") > 0).alias("continuing_writers"),
            F.sum("later_count").alias("later_observations"),
            safe_divide(F.sum("later_sum"), F.sum("later_count")).alias("later_mean"),
        )
    )
