"""Table exports for downstream teams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorewright.config import DateRange
from scorewright.metrics import (
    METRICS,
    METRICS_BY_NAME,
    DateRanges,
    Metric,
    observe_all,
)
from scorewright.reports.standings import scorecards
from scorewright.scoring import writer_statistics
from scorewright.sinks import Commits
from scorewright.sources import Sources


def publish(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next ``edition=N`` snapshot, superseding the previous one, and return the stored rows.

    The commit is atomic: readers of the previous snapshot are unaffected, and partial writes are never visible.
    """
    snapshots = Commits(df.sparkSession, output_dir, df.schema, "edition", partition_by)
    snapshots.write(df)
    return snapshots.newest()


def export_observations(
    sources: Sources,
    output_dir: str,
    metrics: Sequence[Metric] = METRICS,
    dates: DateRanges = DateRange(),
) -> DataFrame:
    """Publish the observations of several metrics as one table, partitioned by metric."""
    return publish(observe_all(sources, metrics, dates), output_dir, ["metrics_id"])


def export_scorecards(
    sources: Sources,
    output_dir: str,
    metrics: Mapping[str, Metric] = METRICS_BY_NAME,
    dates: DateRanges = DateRange(),
) -> DataFrame:
    """Publish one wide row per writer with all their scores."""
    statistics = writer_statistics(observe_all(sources, list(metrics.values()), dates))
    return publish(scorecards(statistics, sources["site_users"], metrics), output_dir)
