"""Exact ranks in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.scan import scan, total, total_before
from scorewright.storage import materialize


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the counts needed to derive any type of rank, with one row per key and distinct non-null value.

    ``ties`` counts rows with that value, ``below`` rows with a smaller value, and ``population`` rows with any
    non-null value. Ties are counted before the shuffle, so even a very frequent value reduces to one row.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
    )
    ties = F.col("ties")
    return scan(
        materialize(counts),
        keys,
        [value_col],
        below=total_before(ties),
        population=total(ties),
    )


def with_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``ties``, ``below`` and ``population`` columns, which are null for null values. Reads ``df`` twice."""
    return df.join(compute_value_ranks(df, keys, value_col), [*keys, value_col], "left")
