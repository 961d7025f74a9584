"""Aggregation of observations into one score per metric and writer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import DEFAULT_TOP_QUANTILE
from scorewright.functions.literals import translate
from scorewright.functions.times import timestamp_ntz_literal, month_start
from scorewright.metrics import Metric
from scorewright.operators.moments import (
    mean,
    moment_aggregates,
    pool_moments,
    sample_std,
)
from scorewright.operators.ranks import with_ranks
from scorewright.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SCORE,
    TIME,
    conform_to_schema,
    table,
)
from scorewright.storage import materialize

SCORE_KEY = ["metrics_id", "writer_id"]
MEASURES = ["metrics_value", "observation_count", "std_error", "date_observation"]

# Mergeable partial aggregates of a writer's observations, used for incremental updates.
PARTIAL_STATS = table(
    metrics_id=INT,
    writer_id=BIGINT,
    value_count=BIGINT,
    value_sum=DOUBLE,
    squared_deviations=DOUBLE,
    observation_count=BIGINT,
    date_observation=TIME,
)

# A score before ``top_quantile`` is added, with the standard deviation that the summary needs.
STATISTICS = table(
    metrics_id=INT,
    writer_id=BIGINT,
    metrics_value=DOUBLE,
    value_std=DOUBLE,
    observation_count=BIGINT,
    std_error=DOUBLE,
    date_observation=TIME,
)

# A constant, an expression on a writer's own statistics, or a function that adds the column to the whole DataFrame.
# The function also receives the population keys, and must compare writers only within the same population.
TopQuantileRule = float | Column | Callable[[DataFrame, Sequence[str]], DataFrame]


def compute_partial_stats(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate observations into one ``PARTIAL_STATS`` row per metric, writer and any extra grouping keys.

    Rows with a null writer are dropped. Rows with a null order count towards the mean but not ``observation_count``;
    rows with a null value count towards ``observation_count`` but not the mean.
    """
    return (
        observations.filter("writer_id IS NOT NULL")
        .groupBy(*SCORE_KEY, *extra_keys)
        .agg(*partial_stats_aggregates())
    )


def partial_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the non-key columns of ``PARTIAL_STATS`` from observations."""
    return [
        *moment_aggregates("metrics_value"),
        F.count("order_id").alias("observation_count"),
        F.max("date_observation").alias("date_observation"),
    ]


def merge_partial_stats(
    left: DataFrame, right: DataFrame, *extra_keys: str
) -> DataFrame:
    """Merge two sets of partial statistics, as if their observations had been aggregated together."""
    return pool_moments(
        left.unionByName(right),
        [*SCORE_KEY, *extra_keys],
        F.sum("observation_count").alias("observation_count"),
        F.max("date_observation").alias("date_observation"),
    )


def finalize_statistics(partial_stats: DataFrame) -> DataFrame:
    """Convert partial statistics to ``STATISTICS`` rows, keeping any extra columns at the end."""
    extra_columns = [
        name for name in partial_stats.columns if name not in PARTIAL_STATS.names
    ]
    return (
        partial_stats.withColumns({"metrics_value": mean(), "value_std": sample_std()})
        .withColumn("std_error", F.try_divide("value_std", F.sqrt("observation_count")))
        .select(*STATISTICS.names, *extra_columns)
    )


def writer_statistics(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each writer's mean, standard deviation, count, standard error and latest time (batch or streaming)."""
    return finalize_statistics(compute_partial_stats(observations, *extra_keys))


def requires_population(rule: TopQuantileRule) -> bool:
    """Check whether a rule needs the whole population, not just a writer's own statistics."""
    return callable(rule) and not isinstance(rule, Column)


def with_top_quantile(
    statistics: DataFrame,
    rule: TopQuantileRule = DEFAULT_TOP_QUANTILE,
    group_keys: Sequence[str] = ("metrics_id",),
) -> DataFrame:
    """Add ``top_quantile`` using the given rule."""
    if requires_population(rule):
        return rule(statistics, group_keys)
    return statistics.withColumn("top_quantile", F.lit(rule).cast("double"))


def score_writers(
    observations: DataFrame, top_quantile: TopQuantileRule = DEFAULT_TOP_QUANTILE
) -> DataFrame:
    """Compute one ``SCORE`` row per metric and writer."""
    return conform_to_schema(
        with_top_quantile(writer_statistics(observations), top_quantile),
        SCORE,
        "the scores",
    )


def when_metric(metric: Metric, column: Column | str) -> Column:
    """Return the column for this metric's rows and null otherwise, for pivoting metrics into columns."""
    return F.when(
        F.col("metrics_id") == metric.metrics_id,
        F.col(column) if isinstance(column, str) else column,
    )


def direction(metrics: Sequence[Metric]) -> Column:
    """Return 1 for metrics where higher is better, -1 where lower is better, and null for unlisted metrics."""
    signs = {
        metric.metrics_id: 1 if metric.higher_is_better else -1 for metric in metrics
    }
    return translate(F.col("metrics_id"), signs)


def ranked_standing(metrics: Sequence[Metric]) -> TopQuantileRule:
    """Build a ``top_quantile`` rule that gives the fraction of a metric's writers with an equal or worse score."""

    def with_percentile_rank(
        statistics: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        ranked = with_ranks(materialize(statistics), group_keys, "metrics_value")
        ties = F.col("ties")
        below = F.col("below")
        population = F.col("population")
        equal_or_worse_count = F.when(direction(metrics) > 0, below + ties).otherwise(
            population - below
        )
        return ranked.select(
            *statistics.columns,
            (equal_or_worse_count / population).alias("top_quantile"),
        )

    return with_percentile_rank


def as_of(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the observations with a timestamp strictly before the cutoff."""
    return observations.filter(
        F.col("date_observation") < timestamp_ntz_literal(cutoff)
    )


def trailing_statistics(observations: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute statistics at the start of every month (``cutoff``) over a trailing window of length ``lookback``.

    Each observation is exploded to the few cutoffs whose window contains it, so a plain aggregation is enough.
    """
    observed_at = F.col("date_observation")
    first_cutoff = F.add_months(month_start(observed_at), 1)
    last_cutoff = month_start(observed_at + F.lit(lookback))
    cutoffs = F.explode(
        F.sequence(first_cutoff, last_cutoff, F.expr("INTERVAL 1 MONTH"))
    )
    exploded = observations.filter(first_cutoff <= last_cutoff).withColumn(
        "cutoff", cutoffs
    )
    return writer_statistics(exploded, "cutoff").withColumn(
        "cutoff", F.col("cutoff").cast("timestamp_ntz")
    )
