"""Load deployment settings and open the configured sources and result store."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from scorewright.config import Rules
from scorewright.sinks import DatabaseStore, ParquetStore, ResultStore
from scorewright.sources import (
    Database,
    Sources,
    catalog_sources,
    database_sources,
    parquet_sources,
)


@dataclass(frozen=True)
class SourceSettings:
    """Settings for reading the input tables. ``options`` and ``connections`` apply only to JDBC sources."""

    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    # Table name overrides for database and catalog sources.
    tables: Mapping[str, str] = field(default_factory=dict)
    # Whether uploaders and page counts are stored in the ``files`` and ``essays`` tables.
    side_tables: bool = False

    def open(self, spark: SparkSession, location: str) -> Sources:
        """Open the sources at a ``jdbc:`` URL, a ``catalog:<namespace>`` location or a directory path."""
        if location.startswith("jdbc:"):
            sources = database_sources(
                spark, Database(location, self.options, self.connections), self.tables
            )
        elif location.startswith("catalog:"):
            sources = catalog_sources(
                spark, location.removeprefix("catalog:"), self.tables
            )
        else:
            sources = parquet_sources(spark, location)
        return sources.with_side_tables() if self.side_tables else sources


@dataclass(frozen=True)
class StoreSettings:
    """Connection settings and table names for a database result store."""

    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    history_table: str = "score_history"
    summary_table: str = "metric_summary"

    def open(self, spark: SparkSession, location: str) -> ResultStore:
        """Open the store at a ``jdbc:`` URL or a directory path. Missing database tables are created."""
        if not location.startswith("jdbc:"):
            return ParquetStore(spark, location)
        database = Database(location, self.options, self.connections)
        store = DatabaseStore(spark, database, self.history_table, self.summary_table)
        store.create_tables()
        return store


@dataclass(frozen=True)
class Settings:
    rules: Rules = Rules()
    source: SourceSettings = field(default_factory=SourceSettings)
    store: StoreSettings = field(default_factory=StoreSettings)


def load_settings(path: str) -> Settings:
    """Read a TOML file with the optional sections ``[rules]``, ``[source]`` and ``[store]``.

    An unknown section or key raises ``ValueError``, so a misspelt rule is not silently ignored.
    """
    section_classes = {"rules": Rules, "source": SourceSettings, "store": StoreSettings}
    with open(path, "rb") as file:
        sections = tomllib.load(file)
    try:
        return Settings(
            **{
                name: section_classes[name](**values)
                for name, values in sections.items()
            }
        )
    except (KeyError, TypeError) as error:
        raise ValueError(f"{path} holds an unknown setting: {error}") from error
