"""Metric definitions and the extracts that turn source tables into observations."""

from scorewright.metrics.builtin import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    METRICS,
    METRICS_BY_NAME,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
    builtin_metrics,
)
from scorewright.metrics.definition import DateRanges, Metric, observe_all

__all__ = [
    "CANCEL_RATE",
    "CUSTOMER_RATING",
    "FINE_RATE",
    "METRICS",
    "METRICS_BY_NAME",
    "PLAGIARISM_RATE",
    "REASSIGN_RATE",
    "DateRanges",
    "Metric",
    "builtin_metrics",
    "observe_all",
]
