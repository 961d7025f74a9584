"""Reports and anomaly checks on the stored score history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import MIN_OBS_COUNT
from scorewright.metrics import Metric
from scorewright.operators.joins import union_all
from scorewright.operators.scan import first_after, last_before, scan, total_before
from scorewright.scoring import SCORE_KEY, current_versions
from scorewright.scoring.changes import compared_values, has_changed
from scorewright.scoring.scores import when_metric
from scorewright.scoring.summary import (
    QUANTILES,
    population_quantiles,
    signal_and_noise,
)
from scorewright.sources.schemas import SCORE, VERSION
from scorewright.storage import materialize


def preview_changes(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Compare scores with the current versions, setting ``status`` to 'new', 'changed', 'unchanged' or 'absent'."""

    def prepare(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        return df.select(
            *SCORE_KEY,
            *extra_columns,
            compared_values().alias(prefix),
            F.col("metrics_value").alias(f"{prefix}_value"),
            F.col("observation_count").alias(f"{prefix}_count"),
        )

    stored, fresh = F.col("stored"), F.col("fresh")
    status = (
        F.when(stored.isNull(), "new")
        .when(fresh.isNull(), "absent")
        .when(has_changed(stored, fresh), "changed")
        .otherwise("unchanged")
    )
    joined = prepare(scores, "fresh").join(
        current_versions(prepare(history, "stored", "id")), SCORE_KEY, "full"
    )
    return joined.select(
        *SCORE_KEY,
        status.alias("status"),
        F.col("id").alias("stored_id"),
        "stored_value",
        "stored_count",
        "fresh_value",
        "fresh_count",
    )


def summarise_history(
    history: DataFrame, min_obs_count: int = MIN_OBS_COUNT
) -> DataFrame:
    """Recompute each metric's summary statistics from its current versions, to validate or repair the summary table.

    A writer's standard deviation is derived from their standard error and count.
    """
    value_std = (F.col("std_error") * F.sqrt("observation_count")).alias("value_std")
    versions = history.select(
        *SCORE_KEY, "id", "metrics_value", "observation_count", value_std
    )
    current = materialize(current_versions(versions).drop("id", "writer_id"))
    summary = population_quantiles(
        current, F.count("*").alias("writers"), *signal_and_noise(min_obs_count)
    )
    return summary.select(
        "metrics_id",
        "writers",
        *QUANTILES,
        "mean_std",
        "std_mean",
        "signal2noise_ratio",
    )


def version_timeline(history: DataFrame) -> DataFrame:
    """Return every version with its number, its deltas from the previous version and the next version's timestamp."""
    with_adjacent = scan(
        history.select(
            "id", *SCORE_KEY, "metrics_value", "observation_count", "date_observation"
        ),
        SCORE_KEY,
        ["id"],
        older=total_before(F.lit(1)),
        previous=last_before(F.struct("metrics_value", "observation_count")),
        following=first_after(F.struct("date_observation")),
    )
    return with_adjacent.select(
        "id",
        *SCORE_KEY,
        (F.col("older") + 1).alias("version_no"),
        "metrics_value",
        (F.col("metrics_value") - F.col("previous.metrics_value")).alias(
            "value_change"
        ),
        F.try_subtract("observation_count", "previous.observation_count").alias(
            "count_change"
        ),
        "date_observation",
        F.col("following.date_observation").alias("superseded_at"),
        F.col("following").isNull().alias("is_current"),
    )


def find_history_anomalies(history: DataFrame) -> DataFrame:
    """Find writers whose history has duplicate versions, out-of-order timestamps or a stale current version."""
    observed_at = F.col("date_observation")
    lagged = scan(
        history.select(*VERSION.names),
        SCORE_KEY,
        ["id"],
        previous=last_before(F.struct(observed_at)),
    )
    distinct_versions = lagged.groupBy(*SCORE.names).agg(
        F.count("*").alias("copies"),
        F.count_if(observed_at < F.col("previous.date_observation")).alias("rewinds"),
        F.max("id").alias("id"),
    )
    audit_results = distinct_versions.groupBy(*SCORE_KEY).agg(
        F.sum("copies").alias("versions"),
        F.sum(F.col("copies") - 1).alias("repeated_versions"),
        F.sum("rewinds").alias("rewinds"),
        (F.max_by(observed_at, "id") < F.max(observed_at))
        .eqNullSafe(True)
        .alias("current_is_stale"),
    )
    return audit_results.filter(
        "repeated_versions > 0 OR rewinds > 0 OR current_is_stale"
    )


def scores_as_of_order(
    orders: DataFrame, history: DataFrame, metrics: Mapping[str, Metric]
) -> DataFrame:
    """For each order with a date and a writer, return each named metric's latest value before the order was placed.

    This as-of join is implemented as a union: orders and versions are sorted into one sequence per writer, and the
    latest version of each metric is forward-filled. Orders sort first on ties, so a version with the same timestamp
    is excluded.
    """
    is_version = F.col("is_version")
    order_events = orders.selectExpr(
        "writer_id", "order_date AS time", "false AS is_version", "order_id AS id"
    )
    versions = history.filter(
        F.col("metrics_id").isin([metric.metrics_id for metric in metrics.values()])
    ).selectExpr(
        "writer_id",
        "date_observation AS time",
        "true AS is_version",
        "id",
        "metrics_id",
        "metrics_value",
    )
    # Wrap the value in a struct so that nulls are forward-filled like any other value.
    latest = {
        name: last_before(when_metric(metric, F.struct("metrics_value")))
        for name, metric in metrics.items()
    }
    events = union_all([order_events, versions]).filter(
        "writer_id IS NOT NULL AND time IS NOT NULL"
    )
    return (
        scan(events, ["writer_id"], ["time", "is_version", "id"], **latest)
        .filter(~is_version)
        .select(
            F.col("id").alias("order_id"),
            "writer_id",
            F.col("time").alias("order_date"),
            *(F.col(name)["metrics_value"].alias(name) for name in metrics),
        )
    )
