"""Expressions for ``timestamp_ntz`` columns, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_start_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for the start of the given day."""
    return timestamp_ntz_literal(datetime.combine(value.date(), time.min))


def is_before_day(timestamp: Column, end: datetime | None) -> Column:
    """Return whether the timestamp is before the day of ``end``. Always true if ``end`` is None."""
    return F.lit(True) if end is None else timestamp < day_start_literal(end)


def count_whole_periods(elapsed: Column, period: timedelta) -> Column:
    """Count the whole periods in an interval with microsecond precision, truncating towards zero."""
    return F.call_function("div", elapsed, F.lit(period))


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour. ``date_trunc`` would convert it to a timezone-aware timestamp."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
