"""K-means segmentation of writers by their metric scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import zero_if_null, has_multiple_values
from scorewright.metrics import Metric
from scorewright.scoring.scores import when_metric
from scorewright.scoring.summary import is_reliable
from scorewright.storage import materialize

_MAX_FIT_ATTEMPTS = 20


def segment_writers(
    scores: DataFrame,
    metrics: Sequence[Metric],
    num_segments: int = 4,
    min_obs_count: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign a k-means ``segment`` to each writer with reliable scores for all metrics.

    Metrics are standardised first so that star ratings and rates have equal weight. ``distance`` is the Euclidean
    distance from the writer to their segment's centroid, in standardised units.
    """
    feature_cols = [f"m{metric.metrics_id}" for metric in metrics]
    profiles = materialize(
        scores.filter(is_reliable(min_obs_count))
        .groupBy("writer_id")
        .agg(
            *(
                F.max(when_metric(metric, "metrics_value")).alias(name)
                for metric, name in zip(metrics, feature_cols)
            )
        )
        .dropna()
    )
    clustered = _assign_segments(
        _standardise(profiles, feature_cols), feature_cols, num_segments, seed
    )
    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"centre_{name}") for name in feature_cols)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in feature_cols)
    )
    # Safe to broadcast: there is only one row per segment.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "writer_id", "segment", distance.alias("distance")
    )


def _standardise(profiles: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    stats = profiles.agg(
        *(
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_samp(name)))
            for name in feature_cols
        )
    ).first()
    return profiles.withColumns(
        {
            name: zero_if_null(
                F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev).cast("double"))
            )
            for name, (mean, stddev) in zip(feature_cols, stats)
        }
    )


def _assign_segments(
    profiles: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Fit k-means and add a ``segment`` column. Duplicate profiles are fitted as one weighted point, and the fit
    is retried with a new initialisation if any cluster is empty."""
    features = array_to_vector(F.array(*feature_cols))
    weighted_points = materialize(profiles.groupBy(*feature_cols).count()).withColumn(
        "features", features
    )
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))

    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=100
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(weighted_points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(profiles.withColumn("features", features))
    raise ArithmeticError(
        f"k-means left a segment empty from {_MAX_FIT_ATTEMPTS} different starts"
    )
