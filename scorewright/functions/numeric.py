"""Numeric expressions that return null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_null_sql(expression: str) -> str:
    """Return the equivalent of ``finite_or_null`` for a SQL expression string."""
    return f"IF(abs({expression}) < double('infinity'), {expression}, NULL)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the result is undefined or infinite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``. Null bounds are ignored, and null values stay null."""
    return F.when(
        value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null, so the mean is a rate."""
    return F.when(condition, 1.0).otherwise(0.0)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null, i.e. for the rows that a filter on it would drop."""
    return ~condition.eqNullSafe(True)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns within a group, or null if either is constant."""
    pearson = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), clamp(pearson, -1.0, 1.0)
    )
