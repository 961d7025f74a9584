"""Tests for the CLI commands, run in-process on small tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from scorewright import ParquetStore
from scorewright.cli import main
from scorewright.sources.schemas import FEEDS, TABLES, VERSION
from tests.examples import minute, order
from tests.support import arrow_table, make_df, sorted_tuples, write_tables

ORDERS = [
    order(1),
    order(2, state_id=4, date_state_change=minute(50)),
    order(3, writer_id=2, site_id=31),
]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    version = (3, 1, 0.5, 0.8, 2, 0.5, minute(50))
    history = [(1, *version), (2, *version)]
    return write_tables(
        tmp_path,
        work_orders=ORDERS,
        events=[(1, minute(0), 9, "error", 1.0)],
        score_history=history,
    )


@pytest.fixture
def results(tmp_path) -> str:
    return f"{tmp_path}/results"


def test_refresh_with_built_in_and_custom_metrics(spark, tables, results, capsys):
    metric_args = [
        "--metric",
        "cancel_rate=2018-04-01",
        "--metric",
        "scorewright.metrics.events:ERROR_RATE",
    ]
    main(["refresh", "--source", tables, "--store", results, "--ranked", *metric_args])
    history_rows = sorted_tuples(
        ParquetStore(spark, results).history(),
        "metrics_id",
        "writer_id",
        "metrics_value",
        "top_quantile",
    )
    assert history_rows == [(3, 1, 0.5, 1.0), (7, 9, 1.0, 1.0)]
    assert "error rate metric" in capsys.readouterr().out


def test_import_and_compact(spark, tables, results):
    main(["import-history", "--source", tables, "--into", results])
    main(["compact", "--store", results, "--into", f"{results}-compact"])
    assert sorted_tuples(ParquetStore(spark, results).history(), "id") == [(1,), (2,)]
    assert sorted_tuples(ParquetStore(spark, f"{results}-compact").history(), "id") == [
        (1,)
    ]


def test_stream(spark, tables, results, tmp_path):
    (tmp_path / "feeds/work_orders").mkdir(parents=True)
    pq.write_table(
        arrow_table(TABLES["work_orders"], ORDERS),
        tmp_path / "feeds/work_orders/first.parquet",
    )
    path_args = [
        "--feeds",
        f"{tmp_path}/feeds",
        "--state",
        f"{tmp_path}/state",
        "--alerts",
        f"{tmp_path}/alerts",
    ]
    main(
        [
            "stream",
            "--metric",
            "cancel_rate",
            "--source",
            tables,
            "--store",
            results,
            *path_args,
        ]
    )
    assert sorted_tuples(
        ParquetStore(spark, results).summaries(), "metrics_id", "median"
    ) == [(3, 0.5)]


def test_query_reads_history_from_source_or_store(spark, tables, results, tmp_path):
    command = ["query", "current_scores", "--source", tables, "--output", results]
    main(command)
    store_dir = f"{tmp_path}/store"
    ParquetStore(spark, store_dir).import_history(
        make_df(spark, VERSION, [(7, 1, 1, 5.0, 0.8, 1, None, None)])
    )
    main([*command, "--store", store_dir])
    assert sorted_tuples(spark.read.parquet(results), "id", "versions", "edition") == [
        (2, 2, 1),
        (7, 1, 2),
    ]


def test_invalid_arguments_and_settings_raise_errors(tables, results, tmp_path):
    path_args = ["--source", tables, "--store", results]
    with pytest.raises(ValueError, match="'typo' is neither"):
        main(["refresh", *path_args, "--metric", "typo"])
    with pytest.raises(SystemExit):
        main(["backfill", *path_args, "--period", "0h"])
    (tmp_path / "settings.toml").write_text("rules.fine_typo = 9\n")
    with pytest.raises(ValueError, match="fine_typo"):
        main(["refresh", *path_args, "--settings", f"{tmp_path}/settings.toml"])


def test_rebuild_numbers_snapshots_from_start_date(spark, tables, results):
    main(["rebuild", "--source", tables, "--store", results, "--start", "2018-05-01"])
    cancel_rate_df = ParquetStore(spark, results).history().filter("metrics_id = 3")
    assert sorted_tuples(cancel_rate_df, "snapshot_no", "metrics_value") == [
        (10, 0.0),
        (11, 0.5),
    ]


def test_order_change_feed_updates_three_metrics(spark, tables, results, tmp_path):
    (feed_dir := tmp_path / "feeds" / "order_versions").mkdir(parents=True)
    versions = [order(1, version=2, state_id=4), order(1, version=1)]
    pq.write_table(
        arrow_table(FEEDS["order_versions"], versions), feed_dir / "0.parquet"
    )
    path_args = [
        "--source",
        tables,
        "--store",
        results,
        "--feeds",
        str(feed_dir.parent),
        "--state",
        f"{tmp_path}/state",
    ]
    main(["stream", "--metric", "order_changes", *path_args])
    history_df = ParquetStore(spark, results).history()
    assert sorted_tuples(history_df, "metrics_id", "metrics_value") == [
        (2, 0.0),
        (3, 1.0),
        (5, 0.0),
    ]
