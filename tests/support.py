"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright.sources import Sources
from scorewright.sources.schemas import TABLES

# Each row is either a sequence in schema order or a mapping by column name, where omitted columns are null.
Rows = Iterable[Sequence[Any] | Mapping[str, Any]]


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def small_sources(spark: SparkSession, **tables: Rows) -> Sources:
    """Build Sources from the given rows, leaving all other tables empty."""
    return Sources(lambda name, schema: make_df(spark, schema, tables.get(name, [])))


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write every source table as Parquet. Tables with no rows supplied are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(query: str, source_dir: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Same columns, types and rows in any order. Only doubles may differ, within the relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=tolerance, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def assert_rows(actual: DataFrame, expected: Rows, tolerance: float = 1e-9) -> None:
    nullable_schema = StructType(
        [type(field)(field.name, field.dataType) for field in actual.schema]
    )
    assert_same_rows(actual, arrow_table(nullable_schema, expected), tolerance)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
