"""Readers for the input tables: Parquet directories, catalogs, SQL databases and streaming file sources."""

from scorewright.sources.schemas import MissingColumnError
from scorewright.sources.tables import (
    Sources,
    catalog_sources,
    database_sources,
    parquet_sources,
    read_feed,
)

__all__ = [
    "MissingColumnError",
    "Sources",
    "catalog_sources",
    "database_sources",
    "parquet_sources",
    "read_feed",
]
