"""Parquet and SQL database sinks for the result tables, with writes that are safe to retry after a failure."""

from scorewright.sinks.commits import Commits
from scorewright.sinks.keyed import GroupedTable, KeyedTable, KeyRanges
from scorewright.sinks.store import DatabaseStore, ParquetStore, ResultStore

__all__ = [
    "Commits",
    "DatabaseStore",
    "KeyRanges",
    "GroupedTable",
    "KeyedTable",
    "ParquetStore",
    "ResultStore",
]
