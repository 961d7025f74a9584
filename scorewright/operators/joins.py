"""Skew-resistant joins that distribute hot keys across tasks."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.storage import materialize

MAX_BROADCAST_ROWS = 100_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was just aggregated or joined on the same keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. A table already partitioned by the join keys skips that shuffle, leaving each hot key in one task,
    so it is rebalanced first. This also provides size statistics, so Spark can broadcast it if it is small enough.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def fan_out(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join. The key must be unique and non-null on the left and may be skewed on the right.

    AQE cannot split the right side of a left join, but it can split either side of an inner join. Matched rows
    therefore come from an inner join, and unmatched rows from an anti-join on the distinct keys.
    """
    # Using the same filter and column order in both branches lets Spark reuse the left side's shuffle.
    left = left.filter(f"{key} IS NOT NULL").selectExpr(key, f"* EXCEPT ({key})")
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return left.join(right, key).unionByName(unmatched, allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most ``max_rows`` rows. Assumes narrow rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
