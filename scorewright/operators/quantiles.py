"""Exact quantiles of a few very large groups, without sorting or shuffling their rows.

Spark's ``percentile`` collects every distinct value of a group in one task. Clamping the values to a bracket
around the quantile leaves the quantile unchanged, and only the values inside the bracket remain distinct. Each
narrowing pass scans the column once and uses a quantile sketch to shrink the brackets. The number of passes is
chosen to bound the values collected by the final aggregation: none for small tables, three for a trillion rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import build_struct
from scorewright.functions.numeric import clamp
from scorewright.operators.joins import broadcast_if_small

MAX_COLLECTED_VALUES = 100_000

# Each pass splits a bracket into this many equal-frequency bins, with boundaries accurate to a fifth of a bin.
_SKETCH_STEPS = 2_000
_SKETCH_ACCURACY = 5 * _SKETCH_STEPS
# The new bracket spans the two bins that can hold the quantile, a one-bin margin on each side, and the sketch error.
_BRACKET_SHRINK_FACTOR = _SKETCH_STEPS / 5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return one row per key with the named, linearly interpolated quantiles of its non-null, finite values.

    ``aggregates`` are computed over the same rows in the final aggregation. ``df`` is read several times, so it
    should be materialized.
    """
    required_reduction = max(df.count() / max_collected_values, 1)
    unbounded = build_struct(low=-math.inf, high=math.inf)
    bracketed = df.withColumns(
        {_bracket_column_name(name): unbounded for name in probabilities}
    )
    for _ in range(math.ceil(math.log(required_reduction, _BRACKET_SHRINK_FACTOR))):
        brackets = _narrow_brackets(bracketed, keys, F.col(value_col), probabilities)
        bracketed = df.join(broadcast_if_small(brackets), list(keys))

    def compute_quantile(name: str, probability: float) -> Column:
        bracket = F.col(_bracket_column_name(name))
        return F.percentile(
            clamp(F.col(value_col), bracket["low"], bracket["high"]), probability
        ).alias(name)

    return bracketed.groupBy(*keys).agg(
        *(compute_quantile(*item) for item in probabilities.items()), *aggregates
    )


def _bracket_column_name(name: str) -> str:
    return f"_bracket_{name}"


def _narrow_brackets(
    bracketed: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    sketch_probabilities = F.expr(
        f"array({', '.join(f'{step / _SKETCH_STEPS}D' for step in range(_SKETCH_STEPS + 1))})"
    )

    def summarise_bracket(name: str) -> Column:
        low = F.col(_bracket_column_name(name))["low"]
        high = F.col(_bracket_column_name(name))["high"]
        value_in_bracket = F.when((value > low) & (value < high), value)
        return build_struct(
            low=F.min(low),
            high=F.max(high),
            count=F.count(value),
            below=F.count_if(value <= low),
            inside=F.count(value_in_bracket),
            boundaries=F.percentile_approx(
                value_in_bracket, sketch_probabilities, _SKETCH_ACCURACY
            ),
        ).alias(name)

    def narrow_bracket(name: str, probability: float) -> Column:
        stats = F.col(name)
        position = (stats["count"] - 1) * probability - stats["below"]
        bins_per_value = F.try_divide(F.lit(_SKETCH_STEPS), stats["inside"])
        low_idx = F.least(
            F.floor(F.floor(position) * bins_per_value) - 1, F.lit(_SKETCH_STEPS)
        )
        high_idx = F.greatest(
            F.ceil((F.ceil(position) + 1) * bins_per_value) + 1, F.lit(0)
        )
        # Keep the previous bound if the index falls outside the sketch.
        low = F.when(low_idx >= 0, F.get(stats["boundaries"], low_idx.cast("int")))
        high = F.when(
            high_idx <= _SKETCH_STEPS, F.get(stats["boundaries"], high_idx.cast("int"))
        )
        return build_struct(
            low=F.coalesce(low, stats["low"]), high=F.coalesce(high, stats["high"])
        ).alias(_bracket_column_name(name))

    bracket_stats = bracketed.groupBy(*keys).agg(*map(summarise_bracket, probabilities))
    return bracket_stats.select(
        *keys, *(narrow_bracket(*item) for item in probabilities.items())
    )
