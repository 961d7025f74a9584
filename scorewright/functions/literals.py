"""Helpers that inline small config lists and mappings as literal expressions to avoid joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def explode_values(values: Iterable[Any]) -> Column:
    """Explode the given literals or columns into one row each."""
    return F.explode(F.array(*map(F.lit, values)))


def build_struct(**fields: Any) -> Column:
    """Build a struct from literals and columns, preserving field order."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(build_struct(**row) for row in rows)))
    )
