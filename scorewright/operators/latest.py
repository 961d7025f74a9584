"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Collection[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with any named aggregates as extra columns.

    Nulls sort lowest and null keys form a group. Because this is an aggregation, it reduces a hot key to one row
    per task before the shuffle and also works on streaming DataFrames.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join([*order_cols, *other_cols])})) AS _latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns),
        *aggregates,
    )
