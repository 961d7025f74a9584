"""Mergeable partial aggregates for means and variances.

The moments of a set of values are its ``value_count``, ``value_sum`` and ``squared_deviations`` from its own
mean. Partial aggregates are merged with the pairwise update of Chan, Golub and LeVeque, which adds only
non-negative terms and so avoids the catastrophic cancellation of the naive sum-of-squares formula.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorewright.functions.numeric import finite_or_null_sql, zero_if_null

_MOMENT_COLUMNS = ("value_count", "value_sum", "squared_deviations")


def moment_aggregates(value_col: str) -> list[Column]:
    """Return aggregate expressions for the moments of a column's non-null values."""
    return [
        F.expr(f"count({value_col}) AS value_count"),
        F.expr(f"coalesce(sum({value_col}), 0) AS value_sum"),
        F.expr(
            f"coalesce(var_pop({value_col}) * count({value_col}), 0) AS squared_deviations"
        ),
    ]


def mean() -> Column:
    """Return the mean. For integers this is one division of exact operands, so equal fractions give equal results."""
    return F.expr(finite_or_null_sql("try_divide(value_sum, value_count)"))


def sample_std() -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.expr(
        finite_or_null_sql(
            "IF(value_count > 1, sqrt(try_divide(squared_deviations, value_count - 1)), NULL)"
        )
    )


def pool_moments(
    partials: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial moments per key and compute any extra aggregates. Each key should have few partials."""
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.try_divide(
        F.sum("value_sum").over(key_window), F.sum("value_count").over(key_window)
    )
    between_group_term = zero_if_null(
        F.col("value_count") * (mean() - pooled_mean) ** 2
    )
    return (
        partials.withColumn(
            "squared_deviations", F.col("squared_deviations") + between_group_term
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in _MOMENT_COLUMNS), *aggregates)
    )


def combine_moments(left: Column, right: Column) -> dict[str, Column]:
    """Merge two structs of partial moments and return the resulting expressions by column name."""
    counts = left["value_count"], right["value_count"]
    delta = F.try_divide(left["value_sum"], counts[0]) - F.try_divide(
        right["value_sum"], counts[1]
    )
    combined = {name: left[name] + right[name] for name in _MOMENT_COLUMNS}
    combined["squared_deviations"] += zero_if_null(
        delta**2 * counts[0] * F.try_divide(counts[1], combined["value_count"])
    )
    return combined


def accumulate_moments(
    partials: DataFrame, window: WindowSpec, **extra_cols: Column
) -> DataFrame:
    """Replace each row's partial moments with the cumulative moments over ``window``, including that row.

    ``extra_cols`` are additional expressions over the same window, evaluated in the same pass.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delta = (
        "try_divide(value_sum, value_count) - try_divide(_earlier_sum, _earlier_count)"
    )
    weight = "value_count * try_divide(_earlier_count, _earlier_count + value_count)"
    added_deviations = F.expr(
        f"squared_deviations + coalesce(power({delta}, 2) * {weight}, 0)"
    )
    with_preceding_totals = partials.withColumns(
        {
            "_earlier_count": F.sum("value_count").over(preceding_window),
            "_earlier_sum": F.sum("value_sum").over(preceding_window),
            **extra_cols,
        }
    )
    return with_preceding_totals.withColumns(
        {
            "value_count": F.expr("value_count + coalesce(_earlier_count, 0)"),
            "value_sum": F.expr("value_sum + coalesce(_earlier_sum, 0)"),
            "squared_deviations": F.sum(added_deviations).over(cumulative_window),
        }
    ).drop("_earlier_count", "_earlier_sum")
