"""Queries that fit a model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.metrics import CUSTOMER_RATING, METRICS
from scorewright.metrics.cancellations import extract_cancellations
from scorewright.models.bootstrap import bootstrap_signal_to_noise
from scorewright.models.forecasts import forecast_cancellations, forecast_values
from scorewright.models.rate_prior import smoothed_cancel_rates
from scorewright.models.segments import segment_writers
from scorewright.models.site_effects import site_adjusted_risk
from scorewright.plans.inputs import (
    Data,
    extract_all_observations,
    compute_all_statistics,
    read_stored_history,
    tables,
)
from scorewright.scoring import current_versions

TRAINING_END = datetime(2018, 10, 1)


def signal_to_noise_intervals(spark: SparkSession, data: Data) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each metric's signal-to-noise ratio."""
    return bootstrap_signal_to_noise(compute_all_statistics(spark, data))


def site_adjusted_cancel_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each writer's cancellation risk, controlling for site effects."""
    return site_adjusted_risk(extract_cancellations(tables(spark, data)))


def fit_cancel_rate_prior(spark: SparkSession, data: Data) -> DataFrame:
    """Smooth cancellation rates with a fitted prior to stabilise estimates for writers with few orders."""
    return smoothed_cancel_rates(extract_cancellations(tables(spark, data)))


def cancel_risk_model(
    spark: SparkSession, data: Data, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the cancellation probability of each order at or after the cutoff, training on earlier orders."""
    return forecast_cancellations(extract_cancellations(tables(spark, data)), cutoff)


def rating_forecast(
    spark: SparkSession, data: Data, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return each rating at or after the cutoff with its forecast from the writer's history in all five metrics."""
    forecasts_df = forecast_values(
        extract_all_observations(spark, data), CUSTOMER_RATING, METRICS, cutoff
    )
    return forecasts_df.selectExpr(
        "order_id",
        "writer_id",
        "metrics_value AS rating",
        "forecast AS predicted_rating",
    )


def writer_segments(spark: SparkSession, data: Data, segments: int = 4) -> DataFrame:
    """Cluster writers into segments by their current scores across the five metrics."""
    return segment_writers(
        current_versions(read_stored_history(spark, data)), METRICS, segments
    )
