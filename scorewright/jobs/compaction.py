"""Compact a score history by copying it without the unchanged versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.scan import last_before, scan, total_before
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.changes import compared_values
from scorewright.scoring.sequences import VERSIONS_PER_BLOCK, drop_unchanged
from scorewright.sinks import ParquetStore
from scorewright.storage import scratch_scope


def filter_changed_versions(
    history: DataFrame, block_size: int = VERSIONS_PER_BLOCK
) -> DataFrame:
    """Return the versions that differ from the last retained version, compared in id order.

    Duplicate inserts and negligible differences are dropped, but cumulative drift is still detected as a change.
    """
    lagged = scan(
        history,
        SCORE_KEY,
        ["id"],
        position=total_before(F.lit(1)),
        previous=last_before(compared_values()),
    )
    return drop_unchanged(
        lagged.withColumn("position", F.col("position") + 1), block_size
    )


def compact_history(history: DataFrame, target: ParquetStore) -> None:
    """Import the changed versions into an empty store, preserving their ids. The input is not modified."""
    with scratch_scope():
        target.import_history(filter_changed_versions(history))
