"""Change detection that determines which scores are appended to the history."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.operators.latest import keep_latest
from scorewright.scoring.scores import SCORE_KEY

# A score has changed if its count differs, or if any of these columns differs by more than the combined tolerance.
APPROX_COMPARE_COLUMNS = ("metrics_value", "std_error", "top_quantile")
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def compared_values() -> Column:
    """Build a struct of the change detection columns, with nulls replaced by 0. The timestamp is not compared."""
    fields = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("observation_count", *APPROX_COMPARE_COLUMNS)
    )
    return F.expr(f"struct({', '.join(fields)})")


def has_changed(old: Column, new: Column, tolerance_factor: float = 1.0) -> Column:
    """Check whether ``new`` differs from ``old``, or ``old`` is null. Both are ``compared_values`` structs."""
    exceeds_tol = [
        F.abs(old[name] - new[name])
        > tolerance_factor
        * (ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(new[name]))
        for name in APPROX_COMPARE_COLUMNS
    ]
    return reduce(
        operator.or_,
        exceeds_tol,
        old.isNull() | (old["observation_count"] != new["observation_count"]),
    )


def current_versions(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last written row per metric and writer, regardless of timestamp. Supports batch and streaming."""
    return keep_latest(history, SCORE_KEY, ["id"], **aggregates)


def stored_values(history: DataFrame) -> DataFrame:
    """Return the current version's ``compared_values`` per metric and writer, in column ``stored``."""
    return current_versions(
        history.select(*SCORE_KEY, "id", compared_values().alias("stored"))
    ).drop("id")


def mark_changes(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``appended``: whether the score is the writer's first or differs from their current version."""
    joined = scores.join(stored_values(history), SCORE_KEY, "left")
    return joined.withColumn(
        "appended", has_changed(F.col("stored"), compared_values())
    ).drop("stored")
