"""Queries that extract each metric's observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import DateRange
from scorewright.jobs import export_observations
from scorewright.metrics import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
)
from scorewright.metrics.fines import extract_fines, extract_fines_by_writer
from scorewright.metrics.reassignments import (
    extract_closed_orders,
    removals,
    with_reason_name,
)
from scorewright.operators.joins import union_all
from scorewright.plans import sql
from scorewright.plans.inputs import Data, tables
from scorewright.storage import scratch_folder

_AMOUNTS = ("writer_total", "total_fine_usd")


def rating_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest customer rating per order and rated writer, for active writers only."""
    return CUSTOMER_RATING.observe(tables(spark, data))


RATING_OBSERVATIONS_SQL = sql.ratings()


def reassign_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Return one observation per reassignment (value 1, with the reason name) and per closed order (value 0)."""
    sources = tables(spark, data)
    return REASSIGN_RATE.label(
        union_all(
            [
                with_reason_name(removals(sources), sources),
                extract_closed_orders(sources),
            ]
        ),
        "reason",
    )


REASSIGN_OBSERVATIONS_SQL = sql.reassignments()


def cancel_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Return a cancellation flag for each real, paid, closed order."""
    return CANCEL_RATE.observe(tables(spark, data))


CANCEL_OBSERVATIONS_SQL = sql.cancellations()


def plagiarism_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Return a plagiarism flag per order and uploader, based on the latest check of their complete drafts."""
    return PLAGIARISM_RATE.observe(tables(spark, data))


PLAGIARISM_OBSERVATIONS_SQL = sql.plagiarism()


def fine_observations(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and total amount of settled fines for each real, paid, closed order."""
    return FINE_RATE.label(extract_fines(tables(spark, data)), *_AMOUNTS)


FINE_OBSERVATIONS_SQL = sql.fines()


def fine_observations_by_writer(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and total amount of settled fines per order and fined user."""
    return FINE_RATE.label(extract_fines_by_writer(tables(spark, data)), *_AMOUNTS)


FINE_OBSERVATIONS_BY_WRITER_SQL = sql.fines(grain="order_id, charged")


def date_bounded_observations(
    spark: SparkSession,
    data: Data,
    start: datetime = datetime(2018, 3, 1, 15, 30),
    end: datetime = datetime(2018, 10, 1, 9),
) -> DataFrame:
    """Export all five metrics' observations for a date range as one table, using each metric's boundary rules."""
    return export_observations(
        tables(spark, data), scratch_folder(spark), dates=DateRange(start, end)
    )


DATE_BOUNDED_OBSERVATIONS_SQL = sql.observations(
    "2018-03-01 15:30:00", "2018-10-01 09:00:00"
)
