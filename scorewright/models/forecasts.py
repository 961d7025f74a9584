"""Forecasts of what will happen on a writer's later orders, learnt from the record before a cutoff.

A writer's record enters as the distance of their mean from everyone's, pulled towards zero when it rests on few
observations. Each training row is left out of its own record, so the model learns how far a record predicts
rows that it has not seen. A writer without a record gets zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import clamp, indicator, zero_if_null
from scorewright.functions.times import timestamp_ntz_literal
from scorewright.metrics import Metric
from scorewright.scoring import SCORE_KEY, as_of
from scorewright.scoring.scores import when_metric
from scorewright.storage import materialize

# A record counts as much as the population's mean once it has this many observations.
PRIOR_OBSERVATIONS = 12
# A light ridge penalty. It keeps a feature that barely varies from getting a huge weight.
PENALTY = 1e-3
MIN_RISK = 1e-6


def forecast_cancellations(cancellations: DataFrame, cutoff: datetime) -> DataFrame:
    """The ``risk`` of each order placed from the cutoff on, by logistic regression, beside its real outcome.

    ``cancellations`` is the cancellation extract. Only orders that had closed before the cutoff are learnt from;
    the features are the records of the writer and the site, and the price.
    """
    cancelled = F.col("cancelled")
    placed = F.col("order_date")
    orders = cancellations.withColumns(
        {
            "cancelled": F.col("metrics_value").cast("int"),
            "log_price": F.log("order_total_usd"),
        }
    )
    known = orders.filter(
        (placed < timestamp_ntz_literal(cutoff))
        & (F.col("date_state_change") < timestamp_ntz_literal(cutoff))
    )
    known = materialize(known.select("writer_id", "site_id", "log_price", cancelled))
    later = orders.filter(placed >= timestamp_ntz_literal(cutoff))

    count, hits, usual_price = known.agg(
        F.count("*"), zero_if_null(F.sum(cancelled)), zero_if_null(F.avg("log_price"))
    ).first()
    rate = (hits + 0.5) / (count + 1)
    if hits in (0, count):
        return later.select(
            "order_id", "writer_id", cancelled, F.lit(rate).alias("risk")
        )

    records = {
        key: materialize(
            known.groupBy(key).agg(
                F.count("*").alias(f"{key}_n"), F.sum(cancelled).alias(f"{key}_sum")
            )
        )
        for key in ("site_id", "writer_id")
    }

    def with_features(rows: DataFrame, own: Column | None) -> DataFrame:
        features = [
            zero_if_null(F.col("log_price") - usual_price),
            indicator(F.col("log_price").isNull()),
        ]
        for key, record in records.items():
            rows = rows.join(record, key, "left")
            smoothed = rate + _smoothed_mean_deviation(
                f"{key}_sum", f"{key}_n", rate, own
            )
            features.append(
                F.log(smoothed / (1 - smoothed)) - math.log(rate / (1 - rate))
            )
        return rows.withColumn("inputs", F.array(*features))

    training = with_features(known, own=cancelled).select(
        cancelled, array_to_vector("inputs").alias("features")
    )
    learner = LogisticRegression(
        labelCol="cancelled", regParam=PENALTY, standardization=False, tol=1e-5
    )
    model = learner.fit(training)
    log_odds = clamp(
        _linear_predictor(model.intercept, model.coefficients),
        math.log(MIN_RISK),
        -math.log(MIN_RISK),
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return with_features(later, own=None).select(
        "order_id", "writer_id", cancelled, risk.alias("risk")
    )


def forecast_values(
    observations: DataFrame,
    target: Metric,
    predictors: Sequence[Metric],
    cutoff: datetime,
) -> DataFrame:
    """The target metric's observations from the cutoff on, each with a ``forecast`` by linear regression.

    The features are the writer's records in the predictor metrics before the cutoff. Forecasts stay within the
    values seen in training, and are null if there were none.
    """
    value = F.col("metrics_value")
    copies = F.col("copies")
    is_target = F.col("metrics_id") == target.metrics_id
    observations = materialize(
        observations.filter("writer_id IS NOT NULL AND metrics_value IS NOT NULL")
    )
    later = observations.filter(
        is_target & (F.col("date_observation") >= timestamp_ntz_literal(cutoff))
    )
    # A writer's equal values make equal training rows, so each is kept once with a weight.
    known = materialize(
        as_of(observations, cutoff)
        .groupBy(*SCORE_KEY, value)
        .agg(F.count("*").alias("copies"))
    )

    def total(metric: Metric, column: Column) -> Column:
        return F.sum(when_metric(metric, column))

    usual = [
        zero_if_null(F.try_divide(total(metric, value * copies), total(metric, copies)))
        for metric in predictors
    ]
    target_value = when_metric(target, value)
    lowest, highest, *means = known.agg(
        F.min(target_value), F.max(target_value), *usual
    ).first()
    if lowest == highest:
        return later.withColumn("forecast", F.lit(lowest).cast("double"))

    records = materialize(
        known.groupBy("writer_id").agg(
            *(
                total(metric, value * copies).alias(f"sum{metric.metrics_id}")
                for metric in predictors
            ),
            *(
                total(metric, copies).alias(f"n{metric.metrics_id}")
                for metric in predictors
            ),
        )
    )

    def with_features(rows: DataFrame, own: Column | None) -> DataFrame:
        ids = [metric.metrics_id for metric in predictors]
        features = [
            _smoothed_mean_deviation(
                f"sum{each}",
                f"n{each}",
                mean,
                own if each == target.metrics_id else None,
            )
            for each, mean in zip(ids, means)
        ]
        return rows.join(records, "writer_id", "left").withColumn(
            "inputs", F.array(*features)
        )

    training = with_features(known.filter(is_target), own=value).withColumn(
        "features", array_to_vector("inputs")
    )
    learner = LinearRegression(
        labelCol="metrics_value",
        weightCol="copies",
        regParam=PENALTY,
        standardization=False,
    )
    model = learner.fit(training.select(value, copies, "features"))
    forecast = clamp(
        _linear_predictor(model.intercept, model.coefficients), lowest, highest
    )
    return with_features(later, own=None).select(
        *later.columns, forecast.alias("forecast")
    )


def _smoothed_mean_deviation(
    total: str, count: str, mean: float, own: Column | None
) -> Column:
    """How far a record's smoothed mean lies from the population's, without the row's ``own`` value if given."""
    excess = zero_if_null(total) - zero_if_null(count) * mean
    weight = zero_if_null(count) + PRIOR_OBSERVATIONS
    return excess / weight if own is None else (excess - (own - mean)) / (weight - 1)


def _linear_predictor(intercept: float, coefficients: Sequence[float]) -> Column:
    """A fitted linear model as a plain expression on the ``inputs`` array, so scoring stays in generated code."""
    terms = (
        F.col("inputs")[index] * float(weight)
        for index, weight in enumerate(coefficients)
    )
    return sum(terms, F.lit(intercept))
