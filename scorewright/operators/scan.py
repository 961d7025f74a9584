"""Skew-resistant ordered window functions.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. This module first range-partitions each
large key into slices by the ordering columns. The window runs within each slice, and the contribution of the
key's other slices is merged in from one summary row per slice. The rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorewright.functions.numeric import zero_if_null
from scorewright.operators.joins import join_null_safe
from scorewright.session import shuffle_partitions
from scorewright.storage import materialize

MIN_SLICE_ROWS = 50_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated per slice and then merged."""

    value: Column
    # The window function, applied to the rows of each slice and again to a key's slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates (value, sort key) into a summary of one slice.
    summarise: Callable[[Column, Column], Column]
    # Merges the within-slice and cross-slice results. The latter is null if the key was not split.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def total(value: Column) -> Scan:
    """Build a scan that sums all rows of the key."""
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda within_slice, cross_slice: zero_if_null(
            F.coalesce(cross_slice, within_slice)
        ),
    )


def total_before(value: Column) -> Scan:
    """Build a scan that sums the key's preceding rows, returning 0 for the first row."""
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda within_slice, cross_slice: zero_if_null(within_slice)
        + zero_if_null(cross_slice),
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows. Acts as ``lag`` on a non-null struct."""
    return Scan(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the value in the key's next row. It must be non-null, so wrap nullable values in a struct."""
    return Scan(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_rows: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per named scan, evaluated per key and sorted by ``order_cols`` ascending with nulls first.

    ``order_cols`` must uniquely identify rows within a key. ``df`` is read several times, so it should be materialized.
    Slices hold roughly ``slice_rows`` rows, by default a fraction of an average shuffle partition.
    """
    boundaries = _sample_slice_boundaries(df, keys, order_cols, slice_rows)
    if boundaries is None:
        key_window = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.withColumns(
            {
                name: spec.combine(spec.over(spec.value, key_window), F.lit(None))
                for name, spec in scans.items()
            }
        )

    sliced = _with_slice_id(df, boundaries, keys, order_cols)
    slice_keys = [*keys, "_slice"]
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_results = (
        sliced.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *(
                spec.summarise(spec.value, F.struct(*order_cols)).alias(name)
                for name, spec in scans.items()
            )
        )
        .select(
            *slice_keys,
            *(
                spec.over(F.col(name), cross_slice_window).alias(f"_across_{name}")
                for name, spec in scans.items()
            ),
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    slice_results = sliced.withColumns(
        {
            f"_within_{name}": spec.over(spec.value, slice_window)
            for name, spec in scans.items()
        }
    )
    result_cols = [
        spec.combine(F.col(f"_within_{name}"), F.col(f"_across_{name}")).alias(name)
        for name, spec in scans.items()
    ]
    # Safe to broadcast: there is only one row per slice.
    return join_null_safe(
        slice_results, F.broadcast(cross_slice_results), slice_keys, "left"
    ).select(*df.columns, *result_cols)


def _sample_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_rows: int | None,
) -> DataFrame | None:
    """Return sorted slice boundaries for each large key, or None if the whole table fits in one slice.

    As in Spark's range partitioning, the boundaries come from a sample. They affect load balancing but never the
    result, and are materialized so that every consumer sees the same boundaries.
    """
    row_count = df.count()
    if slice_rows is None:
        slice_rows = max(
            MIN_SLICE_ROWS,
            row_count // (_SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)),
        )
    if row_count <= slice_rows:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return materialize(
        df.select(*keys, F.struct(*order_cols).alias("_cut"))
        .sample(samples_per_slice / slice_rows, seed=0)
        .withColumn(
            "_probe", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(F.col("_probe") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )


def _with_slice_id(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign each row's ``_slice`` by binary search over its key's boundaries. Keys without boundaries use slice 0."""
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0
    # Safe to broadcast: there is about one boundary per slice, a small multiple of the shuffle partition count.
    sliced = join_null_safe(df, F.broadcast(boundaries), keys, "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.try_element_at("_cuts", candidate_slice) <= F.struct(
            *order_cols
        )
        sliced = sliced.withColumn(
            "_slice",
            F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced.select(
        *df.columns, "_slice", F.col("_cuts").isNotNull().alias("_is_cut")
    )
