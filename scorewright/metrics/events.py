"""Two activity log metrics, built the same way as user-defined metrics.

By default both read the whole log, including rows with a null timestamp. Setting a start timestamp (inclusive) or
an end day (exclusive) keeps only the events with a timestamp in that range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange
from scorewright.functions.numeric import indicator
from scorewright.functions.times import is_before_day, timestamp_ntz_literal
from scorewright.metrics.definition import Metric
from scorewright.sources import Sources


def _extract_event_observations(
    sources: Sources, dates: DateRange, value: Column
) -> DataFrame:
    events = sources["events"].filter(is_before_day(F.col("ts"), dates.end))
    if dates.start > datetime.min:
        events = events.filter(F.col("ts") >= timestamp_ntz_literal(dates.start))
    return events.select(
        F.col("event_id").alias("order_id"),
        F.col("user_id").alias("writer_id"),
        F.col("ts").alias("date_observation"),
        value.alias("metrics_value"),
    )


def extract_event_values(sources: Sources, dates: DateRange) -> DataFrame:
    """Return one observation per event, using its ``value`` as the metric value."""
    return _extract_event_observations(sources, dates, F.col("value"))


def extract_errors(sources: Sources, dates: DateRange) -> DataFrame:
    """Return one observation per event: 1 if it is an error, else 0."""
    return _extract_event_observations(
        sources, dates, indicator(F.col("event_type") == "error")
    )


EVENT_VALUE = Metric(
    6,
    "event value metric",
    extract_event_values,
    ban_threshold=1.0,
    default_start=datetime.min,
)
ERROR_RATE = Metric(
    7,
    "error rate metric",
    extract_errors,
    ban_threshold=1.0,
    default_start=datetime.min,
)
