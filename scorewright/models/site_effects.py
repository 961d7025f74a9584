"""Multiplicative model of cancellation risk with writer and site effects.

An order's expected cancellation rate is the overall rate times its writer factor and its site factor. Each factor
is (cancellations + prior) / (cancellations expected given the other set of factors + prior). After substituting
the writer factors, solving the site equations is equivalent to maximising a strictly concave function of the log
site factors. The model therefore has one parameter per site, and neither sites nor writers are collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.models.optimise import maximise_concave
from scorewright.storage import materialize


def site_adjusted_risk(
    cancellations: DataFrame,
    prior: float = 2.0,
    tolerance: float = 1e-11,
    max_passes: int = 1_000,
) -> DataFrame:
    """Return each writer's observed cancellations, site-adjusted expected cancellations and ``risk_factor``.

    ``cancellations`` is the cancellation extract, including ``site_id``. The fit converges when every site's
    equation holds within the relative ``tolerance``, usually in 12 to 24 passes, and fails after ``max_passes``.
    """
    writer_site_counts = materialize(
        cancellations.groupBy("writer_id", "site_id").agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("metrics_value") == 1).alias("cancelled"),
        )
    )
    overall_rate = writer_site_counts.selectExpr(
        "try_divide(sum(cancelled), sum(orders))"
    ).first()[0]
    writer_site_counts = writer_site_counts.withColumn(
        "baseline", F.col("orders") * (overall_rate or 0.0)
    )

    # There is one row per writer and site. Caching them partitioned by writer means each pass shuffles only partial
    # sums per site, and a lost cache partition is recomputed from the materialized counts.
    by_writer = writer_site_counts.withColumn(
        "writer_cancelled", F.sum("cancelled").over(Window.partitionBy("writer_id"))
    )
    by_writer.persist()
    try:
        sites = writer_site_counts.select("site_id").distinct()
        optimum = maximise_concave(
            sites,
            lambda site_params: _compute_derivatives(
                by_writer, site_params, prior, tolerance
            ),
            max_passes,
        )
    finally:
        by_writer.unpersist()

    writer_totals = (
        writer_site_counts.join(optimum, "site_id")
        .groupBy("writer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("cancelled").alias("cancellations"),
            F.sum(F.col("baseline") * F.exp("point")).alias("expected_cancellations"),
        )
    )
    risk_factor = (F.col("cancellations") + prior) / (
        F.col("expected_cancellations") + prior
    )
    return writer_totals.withColumn("risk_factor", risk_factor)


def _compute_derivatives(
    writer_site_counts: DataFrame,
    site_params: DataFrame,
    prior: float,
    tolerance: float,
) -> DataFrame:
    """Compute each site's gradient and curvature at the log factors in ``point``.

    The gradient is observed minus fitted cancellations, including the prior.
    """
    expected = F.expr("baseline * factor")
    share = expected / (F.sum(expected).over(Window.partitionBy("writer_id")) + prior)
    observed = F.sum("cancelled") + prior
    prior_term = F.col("factor") * prior
    fitted = (F.col("writer_cancelled") + prior) * F.col("share")
    return (
        writer_site_counts.join(
            site_params.select("site_id", F.exp("point").alias("factor")), "site_id"
        )
        .withColumn("share", share)
        .groupBy("site_id", "factor")
        .agg(
            (observed - F.sum(fitted) - prior_term).alias("gradient"),
            (observed * tolerance).alias("tolerance"),
            (F.sum(fitted * (1 - F.col("share"))) + prior_term).alias("curvature"),
        )
    )
