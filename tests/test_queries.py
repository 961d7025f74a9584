"""Test each built-in query against its reference SQL, on both sample data and edge-case tables."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from scorewright.plans import QUERIES
from scorewright.storage import scratch_scope
from tests.odd_tables import edge_case_tables
from tests.support import assert_same_rows, data_dir, run_sql, write_tables

SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module", params=["supplied", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "supplied":
        return data_dir("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single small query leaves most cores idle.

    The session uses a time zone with daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def run_query(name: str) -> pa.Table:
        with scratch_scope():
            return QUERIES[name](session, folder).toArrow()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in QUERIES if name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(folder, results, name):
    expected = run_sql(SQL[name], folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
