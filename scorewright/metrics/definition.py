"""The metric definition and a helper that unions metric extracts into one observations table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from scorewright.config import MIN_OBS_COUNT, SCORING_START, DateRange
from scorewright.functions.numeric import finite_or_null_sql
from scorewright.operators.joins import union_all
from scorewright.sources import Sources
from scorewright.sources.schemas import OBSERVATION, conform_to_schema, extend_schema

# One date range for all metrics, one for each ``metrics_id``, or None for each metric's default.
DateRanges = DateRange | Mapping[int, DateRange] | None


@dataclass(frozen=True)
class Metric:
    """A metric for scoring writers. All metrics share the same validation, scoring, replay and result tables.

    ``extract`` returns one row per scored event, with ``order_id``, ``writer_id``, ``date_observation`` and
    ``metrics_value``; other columns are ignored. ``min_obs_count`` is the number of observations a writer needs
    to be included in the signal-to-noise ratio of a refresh. ``default_start`` overrides a job's default start date.
    """

    metrics_id: int
    name: str
    extract: Callable[[Sources, DateRange], DataFrame]
    ban_threshold: float = 1.0
    min_obs_count: int = MIN_OBS_COUNT
    higher_is_better: bool = False
    default_start: datetime | None = None

    def default_dates(self, fallback_start: datetime = SCORING_START) -> DateRange:
        """Return the date range to use when the caller does not specify one."""
        return DateRange(self.default_start or fallback_start)

    def observe(self, sources: Sources, dates: DateRange | None = None) -> DataFrame:
        """Return the metric's observations in the date range."""
        return self.label(self.extract(sources, dates or self.default_dates()))

    def label(self, extracted: DataFrame, *extra_columns: str) -> DataFrame:
        """Validate an extract, conform it to the observation schema plus ``extra_columns``, and add ``metrics_id``.

        NaN and infinite values become null.
        """
        schema = extend_schema(
            OBSERVATION,
            **{name: extracted.schema[name].dataType for name in extra_columns},
        )
        return conform_to_schema(
            extracted, schema, f"the extract of {self.name!r}"
        ).selectExpr(
            f"{self.metrics_id:d} AS metrics_id",
            "order_id",
            "writer_id",
            "date_observation",
            f"{finite_or_null_sql('metrics_value')} AS metrics_value",
            *(name for name in extra_columns if name not in OBSERVATION.names),
        )


def observe_all(
    sources: Sources,
    metrics: Sequence[Metric],
    dates: DateRanges = None,
    fallback_start: datetime = SCORING_START,
) -> DataFrame:
    """Union the observations of several metrics so that a single query plan scores them all."""
    metric_ids = [metric.metrics_id for metric in metrics]
    if not metric_ids or len(set(metric_ids)) < len(metric_ids):
        raise ValueError(
            f"expected one or more metrics with different ids, got {metric_ids}"
        )
    if dates is None:
        dates = {
            metric.metrics_id: metric.default_dates(fallback_start)
            for metric in metrics
        }
    elif isinstance(dates, DateRange):
        dates = dict.fromkeys(metric_ids, dates)
    return union_all(
        metric.observe(sources, dates[metric.metrics_id]) for metric in metrics
    )
