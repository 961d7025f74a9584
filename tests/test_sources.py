"""Tests for reading source tables from Parquet directories and catalogs."""

from __future__ import annotations

import pytest

from scorewright import catalog_sources, parquet_sources
from scorewright.sources import MissingColumnError
from scorewright.sources.schemas import TABLES
from tests.examples import order
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    small_sources,
    sorted_tuples,
)


def test_sample_tables_contain_all_declared_columns(spark):
    source_dir = data_dir("sf0.001")
    for name in TABLES:
        source_df = parquet_sources(spark, source_dir)[name]
        raw_df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        assert set(source_df.dtypes) <= set(raw_df.dtypes)


def test_parquet_source_with_missing_column_is_rejected(spark, tmp_path):
    make_df(spark, TABLES["reasons"], [(1, "Late")]).drop("name").write.parquet(
        f"{tmp_path}/reasons.parquet"
    )
    with pytest.raises(MissingColumnError, match="name"):
        parquet_sources(spark, str(tmp_path))["reasons"]


def test_undeclared_table_raises_key_error(spark):
    with pytest.raises(KeyError, match="with_tables"):
        small_sources(spark)["invoices"]


def test_catalog_sources_map_names_and_cast_types(spark):
    spark.sql(
        "SELECT 'Late' AS NAME, 4 AS id, 'ignored' AS note"
    ).createOrReplaceGlobalTempView("causes")
    sources = catalog_sources(
        spark, "global_temp", {"reasons": "causes", "ratings": "causes"}
    )
    assert_same_rows(
        sources["reasons"], make_df(spark, TABLES["reasons"], [(4, "Late")])
    )
    with pytest.raises(MissingColumnError, match="rating_id"):
        sources["ratings"]


def test_joins_uploaders_and_pages_from_side_tables(spark):
    sources = small_sources(
        spark,
        revisions=[(1, 7, 300), (2, 7, 400)],
        files=[(1, 55)],
        products=[(8, 7), (9, 7)],
        essays=[(9, 2)],
    ).with_side_tables()
    assert sorted_tuples(sources["revisions"]) == [(1, 7, 300, 55), (2, 7, 400, None)]
    assert sorted_tuples(sources["products"]) == [(8, 7, None), (9, 7, 2)]
