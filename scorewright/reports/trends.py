"""Reports on metric trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import translate
from scorewright.functions.numeric import Z_95, safe_divide
from scorewright.functions.times import timestamp_ntz_literal, month_start
from scorewright.metrics import Metric
from scorewright.scoring import SCORE_KEY, as_of
from scorewright.scoring.scores import direction

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def recent_shifts(
    observations: DataFrame,
    metrics: Sequence[Metric],
    today: datetime,
    lookback: timedelta = timedelta(days=90),
    min_observations: int = 10,
) -> DataFrame:
    """Compare each writer's recent mean with their earlier mean, if both periods have enough observations.

    ``verdict`` is 'better' or 'worse' if the difference exceeds its 95 percent margin of error, otherwise 'steady'.
    """
    is_recent = F.col("date_observation") >= timestamp_ntz_literal(today - lookback)

    def aggregate_period(period: str, in_period: Column) -> list[Column]:
        value = F.when(in_period, F.col("metrics_value"))
        return [
            F.count(value).alias(f"{period}_count"),
            F.avg(value).alias(f"{period}_mean"),
            safe_divide(F.var_samp(value), F.count(value)).alias(
                f"{period}_uncertainty"
            ),
        ]

    improvement = (F.col("recent_mean") - F.col("earlier_mean")) * direction(metrics)
    margin = Z_95 * F.sqrt(F.col("earlier_uncertainty") + F.col("recent_uncertainty"))
    trend = (
        F.when(improvement > margin, "better")
        .when(improvement < -margin, "worse")
        .otherwise("steady")
    )
    return (
        as_of(observations, today)
        .filter(F.col("writer_id").isNotNull())
        .groupBy(*SCORE_KEY)
        .agg(
            *aggregate_period("earlier", ~is_recent),
            *aggregate_period("recent", is_recent),
        )
        .filter(F.least("earlier_count", "recent_count") >= min_observations)
        .select(
            *SCORE_KEY,
            "earlier_count",
            "recent_count",
            "earlier_mean",
            "recent_mean",
            trend.alias("verdict"),
        )
    )


def by_site_and_month(observations: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute observation count, distinct writers and mean at the 'site_month', 'site', 'month' and 'total' grains.

    Rows are pre-aggregated per writer before being expanded into the four grouping sets. Null sites and months form
    their own groups, which ``grain`` distinguishes from subtotals.
    """
    totals = [
        F.sum(name).alias(name) for name in ("observations", "value_count", "value_sum")
    ]
    pre_aggregated = (
        observations.filter(F.col("writer_id").isNotNull())
        .join(orders.select("order_id", "site_id"), "order_id", "left")
        .groupBy(
            *SCORE_KEY,
            "site_id",
            month_start(F.col("date_observation")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("observations"),
            F.count("metrics_value").alias("value_count"),
            F.sum("metrics_value").alias("value_sum"),
        )
    )
    # Ordered by Spark's grouping id, whose bits mark the rolled-up columns.
    grains = {
        "site_month": ["site_id", "month_start"],
        "site": ["site_id"],
        "month": ["month_start"],
        "total": [],
    }
    per_writer = pre_aggregated.groupingSets(
        [[*SCORE_KEY, *columns] for columns in grains.values()],
        *SCORE_KEY,
        "site_id",
        "month_start",
    ).agg(F.grouping_id().cast("int").alias("grain"), *totals)
    return (
        per_writer.groupBy("metrics_id", "grain", "site_id", "month_start")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("writers"),
            safe_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean_value"),
        )
        .withColumn("grain", translate(F.col("grain"), dict(enumerate(grains))))
    )


def active_writers(observations: DataFrame, days: int = 30) -> DataFrame:
    """Count observations and estimate distinct writers over the trailing ``days``, for each day with observations.

    Each day is aggregated into one HyperLogLog sketch, and the sketches are merged per window.
    """
    day = F.col("day")
    daily_sketches = (
        observations.filter("writer_id IS NOT NULL AND date_observation IS NOT NULL")
        .groupBy("metrics_id", F.col("date_observation").cast("date").alias("day"))
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg("writer_id", SKETCH_PRECISION).alias("writers"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("metrics_id", F.date_add(day, "age").alias("last_day"))
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("writers")).alias("active_writers"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )
