"""Named access to input tables, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewright.sources.database import Database
from scorewright.sources.schemas import (
    FEEDS,
    SIDE_TABLES,
    TABLES,
    conform_to_schema,
    require_columns,
)


@dataclass(frozen=True)
class Sources:
    """Input tables by name. ``sources["work_orders"]`` returns that table's current data with its declared schema."""

    read: Callable[[str, StructType], DataFrame]
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.supplied:
            return self.supplied[name]
        if name not in TABLES:
            raise KeyError(
                f"no schema is declared for table {name!r}; supply it through with_tables()"
            )
        return self.read(name, TABLES[name])

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables added or overridden, for example for a stream or a single load."""
        return replace(self, supplied={**self.supplied, **tables})

    def with_side_tables(self) -> Sources:
        """Return sources that join in uploaders from the ``files`` table and page counts from the ``essays`` table.

        Drafts without a file record get a null uploader, and non-essay products get a null page count.
        """

        def read_table(name: str, schema: StructType) -> DataFrame:
            return (
                conform_to_schema(self.supplied[name], schema, name)
                if name in self.supplied
                else self.read(name, schema)
            )

        def read(name: str, schema: StructType) -> DataFrame:
            if name not in SIDE_TABLES:
                return self.read(name, schema)
            side_table_name, side_column = SIDE_TABLES[name]
            join_key = schema.fields[0]
            main_df = read_table(
                name, StructType([f for f in schema if f.name != side_column])
            )
            side_df = read_table(
                side_table_name, StructType([join_key, schema[side_column]])
            )
            return main_df.join(side_df, join_key.name, "left").select(*schema.names)

        return Sources(
            read,
            {name: df for name, df in self.supplied.items() if name not in SIDE_TABLES},
        )


def parquet_sources(spark: SparkSession, folder: str) -> Sources:
    """Return sources that read each table from ``<folder>/<name>.parquet``, which may be a file or a directory.

    Reading raises ``MissingColumnError`` if the files lack a declared column, which Spark would fill with nulls.
    """

    def read(name: str, schema: StructType) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        df = spark.read.schema(schema).parquet(path)
        if not _columns_of_first_file(df).issuperset(schema.names):
            # The missing columns may be partition columns or differ only in case. Checking triggers a Spark job.
            require_columns(spark.read.parquet(path), schema.names, path)
        return df

    return Sources(read)


def _columns_of_first_file(df: DataFrame) -> set[str]:
    """Return the column names in the first file's Parquet footer. Spark's schema inference also reads only one."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return set()
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(input_files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsparkSession.sessionState().newHadoopConf(), path)
        .getFileMetaData()
        .getSchema()
    )
    return {schema.getFieldName(index) for index in range(schema.getFieldCount())}


def catalog_sources(
    spark: SparkSession, namespace: str, table_names: Mapping[str, str] | None = None
) -> Sources:
    """Return sources that read tables or views from a catalog namespace, with name overrides in ``table_names``."""
    table_names = table_names or {}

    def read(name: str, schema: StructType) -> DataFrame:
        qualified_name = f"{namespace}.{table_names.get(name, name)}"
        return conform_to_schema(
            spark.table(qualified_name), schema, f"table {qualified_name}"
        )

    return Sources(read)


def database_sources(
    spark: SparkSession,
    database: Database,
    table_names: Mapping[str, str] | None = None,
) -> Sources:
    """Return sources that read tables from a SQL database, with name overrides in ``table_names``."""
    table_names = table_names or {}
    return Sources(
        lambda name, schema: database.read(spark, table_names.get(name, name), schema)
    )


def read_feed(
    spark: SparkSession,
    name: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read feed ``name`` as a stream of the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
