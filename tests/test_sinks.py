"""Tests for keyed tables and result stores."""

from __future__ import annotations

import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from scorewright import ParquetStore
from scorewright.metrics import CANCEL_RATE
from scorewright.scoring import current_versions
from scorewright.sinks import GroupedTable, KeyedTable, KeyRanges
from scorewright.sources.schemas import BIGINT, SCORE, STRING, VERSION, table
from tests.examples import minute
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    settings,
    sorted_tuples,
)

PAIRS = table(key=BIGINT, value=BIGINT)


def score(writer_id, count, metrics_id=3, value=0.5):
    return metrics_id, writer_id, value, 0.8, count, None, minute(count)


def summary(metrics_id, median):
    return {
        "metrics_id": metrics_id,
        "metrics_name": f"metric {metrics_id}",
        "median": median,
    }


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    rng, keys = random.Random(4), [None, *range(7)]
    keyed_table = KeyedTable(spark, str(tmp_path), PAIRS, ["key"], compact_after=3)
    snapshots = [{}]
    for commit in range(1, 9):
        changes = {key: rng.choice([None, commit, -1]) for key in rng.sample(keys, 4)}
        keyed_table.upsert(
            make_df(spark, PAIRS, changes.items()), delete=F.col("value") < 0
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value != -1
            }
        )
        active_files = " ".join(
            [
                *keyed_table.read().inputFiles(),
                *keyed_table.read(as_of=commit - 1).inputFiles(),
            ]
        )
        assert not any(folder in active_files for folder in keyed_table.superseded())

    for commit in (0, 1, 2, 3, 5):
        assert dict(sorted_tuples(keyed_table.read(as_of=commit))) == snapshots[commit]
    assert sorted(sorted_tuples(keyed_table.read()), key=str) == sorted(
        snapshots[-1].items(), key=str
    )
    keys_df = make_df(spark, PAIRS, [(None, 0), (1, 0), (1, 0), (2, 0), (99, 0)])
    assert dict(sorted_tuples(keyed_table.lookup(keys_df))) == {
        key: snapshots[-1][key] for key in (None, 1, 2) if key in snapshots[-1]
    }
    assert len(keyed_table.superseded()) == 6
    with pytest.raises(ValueError, match="cannot take commit 4"):
        keyed_table.upsert(keys_df, commit=4)


def test_upsert_reads_and_rewrites_only_affected_key_range(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        PAIRS,
        ["key"],
        KeyRanges("key", width=100, count=30),
        compact_after=1,
    )
    keyed_table.upsert(spark.range(6_000).selectExpr("id AS key", "0 AS value"))
    update_df = make_df(spark, PAIRS, [(3_250, 7)])
    assert (
        len(keyed_table.read().inputFiles()) == 30
        and len(keyed_table.lookup(update_df).inputFiles()) == 1
    )

    commit = keyed_table.upsert(keyed_table.newer(update_df, ["value"]))
    assert sorted_tuples(keyed_table.replaced(commit)) == [(3_250, 0)]
    assert [
        folder.name for folder in tmp_path.glob("copies/commit_no=2/key_range=*")
    ] == ["key_range=2"]
    keyed_table.upsert(keyed_table.read().filter("key % 3000 < 100"), delete=True)
    assert sorted_tuples(keyed_table.read().agg(F.count("*"), F.sum("value"))) == [
        (5_800, 7)
    ]
    assert keyed_table.superseded() == [
        f"{tmp_path}/changes/commit_no=1",
        f"{tmp_path}/copies/commit_no=1/key_range=2",
    ]


def test_grouped_table_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    grouped_table = GroupedTable(
        spark,
        str(tmp_path),
        PAIRS,
        ["key"],
        KeyRanges("key", width=10),
        compact_after=2,
    )
    for rows in (
        [(1, 1), (1, 2), (2, 3), (2, 3), (None, 4), (50, 5)],
        [(1, 6), (None, 7), (None, 8)],
        [(1, 9)],
    ):
        grouped_table.upsert(make_df(spark, PAIRS, rows))
    assert sorted_tuples(grouped_table.read()) == [
        (None, 7),
        (None, 8),
        (1, 9),
        (2, 3),
        (2, 3),
        (50, 5),
    ]
    previous_df = grouped_table.versions(near=make_df(spark, PAIRS, [(1, 0)]), as_of=2)
    assert sorted_tuples(previous_df) == [(None, 7), (None, 8), (1, 6), (2, 3), (2, 3)]


def test_key_without_integer_column_uses_single_range(spark, tmp_path):
    schema = table(name=STRING, value=BIGINT)
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["name"], compact_after=1)
    df = make_df(spark, schema, [("a", 1)])
    keyed_table.upsert(df)
    assert sorted_tuples(keyed_table.lookup(df)) == [("a", 1)]


def test_empty_append_does_not_publish_run(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    for scores in ([], [score(1, 1)], [], [score(1, 2)], []):
        store.append_scores(make_df(spark, SCORE, scores))
    store.append_scores(make_df(spark, SCORE, []), run_seq=2)
    assert sorted(folder.name for folder in (tmp_path / "history").iterdir()) == [
        "run_seq=1",
        "run_seq=2",
    ]


def test_partially_published_run_is_ignored_and_rewritten(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.append_scores(make_df(spark, SCORE, [score(1, 1)]))
    # Simulate an interrupted rename on an object store: some files at the final path, but no commit marker.
    partial_df = make_df(spark, VERSION, [(99, *score(1, 2))])
    partial_df.write.partitionBy("metrics_id").parquet(f"{tmp_path}/history/run_seq=2")
    assert store.history().count() == 1

    store.append_scores(make_df(spark, SCORE, [score(1, 2), score(2, 2)]))
    for history_df in (store.history(), spark.read.parquet(f"{tmp_path}/history")):
        assert sorted_tuples(history_df, "run_seq", "writer_id") == [
            (1, 1),
            (2, 1),
            (2, 2),
        ]


def test_imported_history_preserves_ids_and_supports_appends(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    imported_df = make_df(
        spark,
        VERSION,
        [(900, *score(1, 7)), (5, *score(1, 8)), (70, *score(1, 9, metrics_id=1))],
    )
    store.import_history(imported_df)
    store.append_scores(make_df(spark, SCORE, [score(1, 2)]))

    assert sorted_tuples(
        current_versions(store.history()), "metrics_id", "observation_count"
    ) == [(1, 9), (3, 2)]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/history").groupBy("run_seq").count()
    ) == [(0, 3), (1, 1)]
    assert "PartitionFilters: [isnotnull(metrics_id" in physical_plan(
        store.history_of([CANCEL_RATE])
    )
    with pytest.raises(ValueError, match="already holds"):
        store.import_history(imported_df)


def test_current_versions_skips_runs_covered_by_digest(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), digest_after=2)
    for run in range(1, 6):
        store.append_scores(
            make_df(
                spark,
                SCORE,
                [score(0, run), score(run, run), score(0, run, metrics_id=1)],
            )
        )
    recent_df = store.recent_history_of([CANCEL_RATE])
    assert_same_rows(
        current_versions(recent_df),
        current_versions(store.history_of([CANCEL_RATE]).select(*VERSION.names)),
    )
    scanned_partitions = {
        "/".join(file.split("/")[-4:-2]) for file in recent_df.inputFiles()
    }
    assert scanned_partitions == {"digest/run_seq=4", "history/run_seq=5"}
