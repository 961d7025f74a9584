"""Per-writer running totals that support exact retraction of observations.

Every double is a rational number, so the sum and the sum of squares are stored as exact, arbitrary-precision
fractions, and are rounded only to compute the moments. A maximum cannot be retracted, so the totals also track
each writer's most recent observation timestamps.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scorewright.functions.numeric import zero_if_null
from scorewright.functions.vectorised import LOW_BITS, update_exact_sums
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.scores import PARTIAL_STATS
from scorewright.sources.schemas import BIGINT, STRING, TIME, extend_schema, table

MAX_LATEST_TIMES = 32

TOTALS = extend_schema(
    PARTIAL_STATS,
    row_count=BIGINT,
    timed_count=BIGINT,
    exact_sums=ArrayType(STRING),
    latest_times=ArrayType(table(date_observation=TIME, copies=BIGINT)),
)

# Maps each count column to the input column whose non-null values it counts.
_COUNTS = {
    "row_count": "writer_id",
    "timed_count": "date_observation",
    "observation_count": "order_id",
    "value_count": "metrics_value",
}


def update_totals(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the updated ``TOTALS`` of the writers in ``changes_df``. Rows with negative ``copies`` are retractions.

    ``latest_times`` is empty if all of a writer's tracked timestamps were retracted, even if earlier ones exist.
    """

    @F.arrow_udf(
        "struct<exact_sums: array<string>, value_sum: double, squared_deviations: double>"
    )
    def compute_moments(
        previous_sums: pa.Array, terms: pa.Array, counts: pa.Array
    ) -> pa.Array:
        return update_exact_sums(previous_sums, terms, counts)

    tracked_df = stored_df.select(*SCORE_KEY, F.inline("latest_times"))
    times_df = latest_times(
        _latest_time_candidates(
            tracked_df.unionByName(changes_df.select(*tracked_df.columns))
        )
    )
    totals_df = (
        _net_changes(changes_df)
        .join(
            stored_df.select(*SCORE_KEY, F.struct("*").alias("before")),
            SCORE_KEY,
            "left",
        )
        .join(times_df, SCORE_KEY, "left")
        .withColumns(
            {name: F.col(name) + zero_if_null(f"before.{name}") for name in _COUNTS}
        )
    )
    # If the stored list was truncated, timestamps older than its last entry may be missing.
    previous_times = F.col("before.latest_times")
    was_truncated = F.aggregate(
        previous_times["copies"], F.lit(0).cast("long"), lambda acc, x: acc + x
    ) < F.col("before.timed_count")
    cutoff = F.array_min(previous_times["date_observation"])
    times_since_cutoff = F.filter(
        "latest_times", lambda entry: entry["date_observation"] >= cutoff
    )
    return totals_df.select(
        *SCORE_KEY,
        *_COUNTS,
        F.when(was_truncated, times_since_cutoff)
        .otherwise(F.col("latest_times"))
        .alias("latest_times"),
        compute_moments("before.exact_sums", "terms", "value_count").alias("moments"),
    ).select(*SCORE_KEY, *_COUNTS, "latest_times", "moments.*")


def latest_times(observations_df: DataFrame) -> DataFrame:
    """Return each writer's latest timestamps that still have observations, newest first, with their net ``copies``."""
    recency_window = Window.partitionBy(*SCORE_KEY).orderBy(F.desc("date_observation"))
    return (
        observations_df.filter("date_observation IS NOT NULL")
        .groupBy(*SCORE_KEY, "date_observation")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
        # Spark applies this window group limit in every task before the shuffle.
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= MAX_LATEST_TIMES)
        .groupBy(*SCORE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date_observation", "copies")), asc=False
            ).alias("latest_times")
        )
    )


def newest_time() -> Column:
    """Return the most recent timestamp in ``latest_times``, or null if there is none."""
    return F.get("latest_times", 0)["date_observation"]


def _latest_time_candidates(times_df: DataFrame) -> DataFrame:
    """Keep the rows whose timestamps can end up in ``latest_times``. Each task drops the rest before the shuffle.

    Within the range that the list covers, only tracked timestamps can be retracted, so twice the list size is enough.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*SCORE_KEY).orderBy(F.desc("date_observation"))
    )
    timestamped_df = times_df.filter("date_observation IS NOT NULL")
    return (
        timestamped_df.withColumn("place", rank)
        .filter(F.col("place") <= 2 * MAX_LATEST_TIMES)
        .drop("place")
    )


def _net_changes(changes_df: DataFrame) -> DataFrame:
    """Aggregate each writer's changes into count deltas and one ``terms`` entry per binary exponent of the values."""
    value = zero_if_null("metrics_value")
    copies = F.col("copies")
    # A double has 53 significant bits and none below 2 ** -1074. Allow one extra bit because log2 may round up.
    exponent = F.greatest(F.floor(F.log2(F.abs(value))) - 53, F.lit(-1074))
    mantissa = (value / F.pow(F.lit(2.0), exponent)).cast("long")
    high = F.shiftright(mantissa, LOW_BITS)
    low = mantissa.bitwiseAND((1 << LOW_BITS) - 1)
    sums = (
        F.sum(part.cast("decimal(18)") * copies)
        for part in (high, low, high * high, high * low, low * low)
    )
    counts = (
        F.sum(F.nvl2(column, copies, F.lit(0))).alias(name)
        for name, column in _COUNTS.items()
    )
    return (
        changes_df.groupBy(*SCORE_KEY, exponent.alias("exponent"))
        .agg(F.array(*sums).alias("sums"), *counts)
        .groupBy(*SCORE_KEY)
        .agg(
            F.collect_list(F.struct("exponent", "sums")).alias("terms"),
            *(F.sum(name).alias(name) for name in _COUNTS),
        )
    )
