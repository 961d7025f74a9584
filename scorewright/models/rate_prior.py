"""Empirical Bayes smoothing for a binary metric, with a shared beta prior on writers' true rates."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.metrics.orders import has_writer
from scorewright.models.optimise import golden_section_search
from scorewright.storage import materialize

# Search bounds for alpha and beta.
MIN_SHAPE = 0.01
MAX_SHAPE = 1000.0


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive values using Stirling's series at x + 10 and the gamma recurrence."""
    shifted = values + 10.0
    series = (
        np.polyval([1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], shifted**-2)
        / shifted
    )
    shift_correction = np.log((values[:, None] + np.arange(10.0)).prod(axis=1))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(math.tau) / 2
        + series
        - shift_correction
    )


def smoothed_cancel_rates(cancellations: DataFrame) -> DataFrame:
    """Return each writer's counts and posterior mean cancellation rate, with the fitted ``alpha`` and ``beta``."""
    counts = materialize(
        cancellations.filter(has_writer())
        .groupBy("writer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("metrics_value") == 1).alias("cancellations"),
        )
    )
    alpha, beta = fit_beta_binomial(counts, "cancellations", "order_count")
    smoothed_rate = (F.col("cancellations") + alpha) / (
        F.col("order_count") + alpha + beta
    )
    return counts.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "smoothed_rate": smoothed_rate}
    )


def fit_beta_binomial(
    counts: DataFrame, successes_col: str, trials_col: str
) -> tuple[float, float]:
    """Return the maximum likelihood estimates of alpha and beta for a beta-binomial model.

    The histograms of successes, failures and trials are sufficient statistics, so Spark computes them and only
    they are collected. Counts that sum to N trials have at most sqrt(2N) + 1 distinct values, so the histograms
    stay within a few megabytes for a trillion trials.
    """
    count_array = F.array(
        F.col(successes_col),
        F.col(trials_col) - F.col(successes_col),
        F.col(trials_col),
    )
    histograms = (
        counts.select(F.posexplode(count_array).alias("kind", "size"))
        .groupBy("kind", "size")
        .count()
        .toArrow()
    )
    kind, size, frequencies = (
        histograms[name].to_numpy() for name in ("kind", "size", "count")
    )
    signed_frequencies = np.where(kind == 2, -frequencies, frequencies)

    def log_likelihood(alpha: float, beta: float) -> float:
        shapes = np.array([alpha, beta, alpha + beta])
        return float(
            signed_frequencies
            @ (log_gamma(size + shapes[kind]) - log_gamma(shapes)[kind])
        )

    def optimise_shapes(log_concentration: float) -> tuple[float, float]:
        """Find the best alpha and beta for a fixed alpha + beta, where the log-likelihood is concave in alpha."""
        concentration = math.exp(log_concentration)
        low = max(MIN_SHAPE, concentration - MAX_SHAPE)
        high = min(MAX_SHAPE, concentration - MIN_SHAPE)
        alpha = golden_section_search(
            lambda candidate: log_likelihood(candidate, concentration - candidate),
            low,
            high,
        )
        return alpha, concentration - alpha

    def profile_log_likelihood(log_concentration: float) -> float:
        return log_likelihood(*optimise_shapes(log_concentration))

    # The likelihood can have several local maxima in alpha + beta, so run a grid search before refining.
    grid = np.linspace(math.log(2 * MIN_SHAPE), math.log(2 * MAX_SHAPE), 48)
    best_idx = int(np.argmax([profile_log_likelihood(point) for point in grid]))
    log_concentration = golden_section_search(
        profile_log_likelihood,
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, len(grid) - 1)],
    )
    alpha, beta = np.clip(optimise_shapes(log_concentration), MIN_SHAPE, MAX_SHAPE)
    return float(alpha), float(beta)
