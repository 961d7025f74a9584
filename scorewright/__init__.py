"""Quality scores for the writers of an order marketplace, computed with Apache Spark."""

from scorewright.config import DateRange, Rules
from scorewright.metrics import (
    METRICS,
    METRICS_BY_NAME,
    Metric,
    builtin_metrics,
    observe_all,
)
from scorewright.scoring import score_writers, summarise, writer_statistics
from scorewright.session import build_session
from scorewright.sinks import DatabaseStore, ParquetStore
from scorewright.sources import catalog_sources, database_sources, parquet_sources

__all__ = [
    "METRICS",
    "METRICS_BY_NAME",
    "DatabaseStore",
    "DateRange",
    "Metric",
    "ParquetStore",
    "Rules",
    "build_session",
    "builtin_metrics",
    "catalog_sources",
    "database_sources",
    "observe_all",
    "parquet_sources",
    "score_writers",
    "summarise",
    "writer_statistics",
]
