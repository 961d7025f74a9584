"""End-to-end tests for the batch jobs, including interrupted runs and reruns."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from scorewright import DateRange, Metric, ParquetStore, writer_statistics
from scorewright.jobs import IncrementalScores, RatingTable, export_scorecards
from scorewright.jobs.loads import STORED_RATING
from scorewright.metrics import CANCEL_RATE
from scorewright.metrics.events import EVENT_VALUE
from scorewright.plans import QUERIES
from scorewright.sources import MissingColumnError
from tests.examples import LABELLED, minute, order, random_observations
from tests.support import (
    assert_same_rows,
    make_df,
    small_sources,
    sorted_tuples,
    write_tables,
)

EXAMPLE = Metric(
    1,
    "example",
    lambda sources, dates: sources["log"],
    ban_threshold=2,
    min_obs_count=2,
)


def sources_with_log(spark, rows):
    return small_sources(spark).with_tables(log=make_df(spark, LABELLED, rows))


@pytest.fixture
def folder_store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


def test_run_seq_is_preserved_when_first_run_appends_no_rows(spark):
    late_order = order(1, order_date=datetime(2018, 11, 1), order_total_usd=None)
    history_df = QUERIES["refresh_successive_runs"](
        spark, small_sources(spark, work_orders=[late_order])
    )
    assert sorted_tuples(history_df, "metrics_id", "run_seq") == [(3, 2), (5, 2)]


@pytest.mark.parametrize(
    ("query", "name", "column"),
    [
        ("refresh_cancel_rate", "score_history", "std_error"),
        ("refresh_cancel_rate", "score_history", "id"),
        ("refresh_cancel_rate", "work_orders", "test_order"),
        ("backfill_resume", "score_history", "id"),
        ("backfill_resume", "work_orders", "test_order"),
        ("history_compaction", "score_history", "std_error"),
        ("writer_scores", "work_orders", "test_order"),
        ("backfill_metric_summaries", "work_orders", "test_order"),
    ],
)
def test_missing_column_is_reported_before_any_write(
    spark, tmp_path, query, name, column
):
    source_dir = write_tables(tmp_path, work_orders=[order(1)])
    path = tmp_path / f"{name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with patch("pyspark.sql.DataFrameWriter.parquet") as mock_write, pytest.raises(
        MissingColumnError, match=f": {column}$"
    ):
        QUERIES[query](spark, source_dir)
    mock_write.assert_not_called()


def test_activity_metrics_read_all_events_unless_date_range_is_given(spark):
    timestamps = [None, datetime(1999, 1, 1), minute(0), datetime(2019, 1, 1)]
    sources = small_sources(
        spark,
        events=[
            (event_id, ts, 1, "click", 1.0) for event_id, ts in enumerate(timestamps)
        ],
    )
    assert EVENT_VALUE.observe(sources).count() == 4
    assert sorted_tuples(
        EVENT_VALUE.observe(sources, DateRange(minute(0), datetime(2019, 1, 1))),
        "order_id",
    ) == [(2,)]


def test_incremental_loads_match_full_recompute_and_are_idempotent(spark, tmp_path):
    rows = random_observations(6, orderless=0.2)
    loads = {2: rows[:30], 5: [], 7: rows[30:]}
    merge_results = [
        IncrementalScores(spark, str(tmp_path)).merge(
            n, make_df(spark, LABELLED, loads[n])
        )
        for n in (2, 5, 2, 7)
    ]
    assert merge_results == [True, True, False, True]

    scores = IncrementalScores(spark, str(tmp_path))
    assert_same_rows(
        scores.statistics(), writer_statistics(make_df(spark, LABELLED, rows))
    )
    assert_same_rows(
        scores.statistics(after_load=5),
        writer_statistics(make_df(spark, LABELLED, loads[2])),
    )
    with pytest.raises(ValueError, match="cannot take commit 6"):
        scores.merge(6, make_df(spark, LABELLED, rows))


def test_late_or_duplicate_upsert_does_not_overwrite_newer_rating(spark, tmp_path):
    def make_batch(*ratings):
        rows = [
            (order_id, 1, rating_id, minute(offset), stars, None)
            for order_id, rating_id, offset, stars in ratings
        ]
        return make_df(spark, STORED_RATING, rows).drop("times_written")

    rating_table = RatingTable(spark, str(tmp_path))
    latest_df = make_batch((None, 5, 30, None))
    for batch_df in (
        make_batch((None, 1, 10, 1.0), (7, 2, 10, 2.0)),
        latest_df,
        make_batch((None, 3, 20, 3.0), (7, 4, 10, 4.0)),
        latest_df,
    ):
        rating_table.upsert(batch_df)
    assert sorted_tuples(rating_table.read()) == [
        (None, 1, 5, minute(30), None, 2),
        (7, 1, 4, minute(10), 4.0, 2),
    ]


def test_scorecard_export_replaces_previous_without_affecting_existing_readers(
    spark, tmp_path
):
    def export(writer_id):
        sources = small_sources(spark, work_orders=[order(1, writer_id=writer_id)])
        return export_scorecards(sources, str(tmp_path), {"c": CANCEL_RATE})

    old_df, new_df = export(1), export(2)
    assert (
        sorted_tuples(old_df, "writer_id", "c_count"),
        sorted_tuples(new_df, "writer_id", "c_count"),
    ) == ([(1, 1)], [(2, 1)])
