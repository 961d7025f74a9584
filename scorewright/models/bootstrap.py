"""Bootstrap confidence intervals for each metric's signal-to-noise ratio."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import MIN_OBS_COUNT
from scorewright.functions.vectorised import resample_stratum
from scorewright.operators.scan import scan, total_before
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.summary import (
    is_reliable,
    merge_cohort_aggregates,
    signal_and_noise,
)
from scorewright.sources.schemas import BIGINT, DOUBLE, INT, table
from scorewright.storage import materialize

MIN_COHORT = 10
WRITERS_PER_STRATUM = 20_000

_RESAMPLE_SCHEMA = table(
    metrics_id=INT,
    resample=BIGINT,
    value_count=BIGINT,
    value_sum=DOUBLE,
    squared_deviations=DOUBLE,
    std_count=BIGINT,
    std_sum=DOUBLE,
)


def bootstrap_signal_to_noise(
    writer_stats: DataFrame,
    min_obs_count: int = MIN_OBS_COUNT,
    confidence: float = 0.9,
    num_resamples: int = 2_000,
    seed: int = 0,
    writers_per_stratum: int = WRITERS_PER_STRATUM,
) -> DataFrame:
    """Return each metric's signal-to-noise ratio and its percentile interval, ``ratio_low`` to ``ratio_high``.

    Each resample draws the cohort's writers uniformly with replacement. The work is parallelised across strata,
    with multinomial draw counts, so it equals the standard bootstrap for any stratum size. The draws depend only
    on the settings and the writers. Cohorts smaller than ``MIN_COHORT`` get null bounds.
    """
    in_cohort = is_reliable(min_obs_count)
    ratio = F.col("signal2noise_ratio")
    writer_stats = materialize(
        writer_stats.select(
            *SCORE_KEY, "metrics_value", "value_std", "observation_count"
        )
    )
    cohorts = writer_stats.groupBy("metrics_id").agg(
        F.count_if(in_cohort).alias("cohort_writers"), *signal_and_noise(min_obs_count)
    )
    cohorts = cohorts.select("metrics_id", "cohort_writers", ratio)

    def resample(writers: pd.DataFrame) -> pd.DataFrame:
        return resample_stratum(writers, writers_per_stratum, num_resamples, seed)

    # Safe to broadcast: there is at most one row per metric.
    eligible_cohorts = F.broadcast(
        cohorts.where((F.col("cohort_writers") >= MIN_COHORT) & ratio.isNotNull())
    )
    stratum = F.expr(f"place div {writers_per_stratum:d}")
    partial_aggregates = (
        scan(
            writer_stats.where(in_cohort),
            ["metrics_id"],
            ["writer_id"],
            place=total_before(F.lit(1)),
        )
        .join(eligible_cohorts, "metrics_id")
        .select(
            *SCORE_KEY,
            "metrics_value",
            "value_std",
            "cohort_writers",
            stratum.alias("stratum"),
        )
        .groupBy("metrics_id", "stratum")
        .applyInPandas(resample, _RESAMPLE_SCHEMA)
    )
    tail_prob = (1 - confidence) / 2
    # These exact percentiles buffer only one value per resample.
    intervals = (
        merge_cohort_aggregates(partial_aggregates, ["metrics_id", "resample"])
        .groupBy("metrics_id")
        .agg(
            F.percentile(ratio, tail_prob).alias("ratio_low"),
            F.percentile(ratio, 1 - tail_prob).alias("ratio_high"),
        )
    )
    return cohorts.join(intervals, "metrics_id", "left")
