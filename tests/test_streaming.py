"""Tests for the streaming jobs. Queries restart from their checkpoint after each input batch is written."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorewright import ParquetStore, parquet_sources, streaming, writer_statistics
from scorewright.metrics import CANCEL_RATE, FINE_RATE, REASSIGN_RATE
from scorewright.metrics.cancellations import extract_cancellations
from scorewright.metrics.events import EVENT_VALUE
from scorewright.metrics.plagiarism import extract_plagiarism
from scorewright.metrics.ratings import extract_ratings
from scorewright.metrics.reassignments import removals
from scorewright.sinks import KeyedTable, KeyRanges
from scorewright.sources import read_feed
from scorewright.sources.schemas import FEEDS, SCORE, TABLES, VERSION
from scorewright.streaming.batches import with_batch
from scorewright.streaming.totals import MAX_LATEST_TIMES
from tests.examples import minute, order
from tests.odd_tables import edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    make_df,
    physical_plan,
    settings,
    small_sources,
    sorted_tuples,
)

CANCELLED = 4


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


class Feed:
    def __init__(self, spark, base_dir, name):
        self._folder = base_dir / name
        self._schema = FEEDS[name]
        self._folder.mkdir()
        self.stream = read_feed(spark, name, str(self._folder))

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            arrow_table(self._schema, rows), self._folder / f"{file_index}.parquet"
        )


def await_statistics(job, *listeners):
    job.start(listeners).awaitTermination()
    return sorted_tuples(
        job.statistics(),
        "writer_id",
        "metrics_value",
        "observation_count",
        "date_observation",
    )


def stop(*_):
    raise OSError("stopped")


def test_replayed_batch_is_counted_and_recorded_exactly_once(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    store = ParquetStore(spark, f"{tmp_path}/store")
    job = streaming.live_cancel_rate(small_sources(spark), state, orders.stream)
    history_listener = streaming.record_history(store, [CANCEL_RATE])
    summary_listener = streaming.keep_summary(store, [CANCEL_RATE])

    orders.deliver(order(1), order(2, writer_id=2))
    await_statistics(job, history_listener, summary_listener)
    orders.deliver(order(3, state_id=CANCELLED, date_state_change=datetime(2001, 1, 1)))
    with pytest.raises(StreamingQueryException, match="stopped"):
        await_statistics(job, history_listener, stop)

    assert await_statistics(job, history_listener, summary_listener) == [
        (1, 0.5, 2, minute(5)),
        (2, 0.0, 1, minute(5)),
    ]
    assert sorted_tuples(store.history(), "writer_id", "observation_count") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert store.summary_of(CANCEL_RATE).median == 0.25
    orders.deliver(order(4), order(5))
    assert await_statistics(job)[0] == (1, 0.25, 4, minute(5))


def test_query_stays_active_with_trigger_interval(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    job = streaming.live_cancel_rate(small_sources(spark), state, orders.stream)
    orders.deliver(order(1))
    query = job.start(interval=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        assert query.isActive and job.statistics().count() == 1
    finally:
        query.stop()


def test_keeps_latest_rating_regardless_of_arrival_order(spark, tmp_path, state):
    ratings = Feed(spark, tmp_path, "ratings")
    sources = small_sources(
        spark, site_users=[(1, 2, 0, 1)], rating_orders=[(1, 7), (2, 7), (3, 7)]
    )
    job = streaming.live_customer_rating(sources, state, ratings.stream)

    ratings.deliver((1, 1, 2_000_000_000, minute(10)), (4, 1, 4, minute(11)))
    assert await_statistics(job) == [(1, 1_000_000_002.0, 1, minute(11))]
    ratings.deliver((3, 1, 4, minute(30)))
    assert await_statistics(job) == [(1, 4.0, 1, minute(30))]
    ratings.deliver((2, 1, 1, minute(20)), (5, 1, 1, minute(1)))
    assert await_statistics(job) == [(1, 4.0, 1, minute(30))]
    assert sorted_tuples(job.statistics(), "std_error") == [(0.0,)]


def assert_stream_matches_batch(spark, tmp_path, state, *batches):
    """Upsert events by ID and assert that streaming statistics match a batch recomputation after each micro-batch."""
    events = Feed(spark, tmp_path, "events")
    latest_by_id = {}

    def observe(events_df):
        return EVENT_VALUE.observe(small_sources(spark).with_tables(events=events_df))

    job = streaming.RevisableScores(
        events.stream, state, observe, ["order_id"], ranges=KeyRanges("order_id", 100)
    )
    for batch in batches:
        rows = {
            event_id: (event_id, minute(offset), writer_id, None, value)
            for event_id, writer_id, offset, value in batch
        }
        events.deliver(*rows.values())
        latest_by_id |= rows
        job.start().awaitTermination()
        expected_rows = sorted_tuples(
            writer_statistics(
                observe(make_df(spark, TABLES["events"], latest_by_id.values()))
            )
        )
        for actual, expected in zip(
            sorted_tuples(job.statistics()), expected_rows, strict=True
        ):
            np.testing.assert_allclose(
                np.array(actual[:-1], float), np.array(expected[:-1], float), rtol=1e-12
            )
            assert actual[-1] == expected[-1]
    return job


def test_updating_extreme_values_preserves_precision(spark, tmp_path, state):
    values = {
        1: [2e9, 2e9 + 1, 2e9 + 2],
        2: [1e-9, 3e-9, 1e13],
        3: [1e13, -7.25, 1e300],
        4: [0.0, 5e-324, None],
    }
    initial_batch = [
        (10 * writer_id + i, writer_id, i, value)
        for writer_id in values
        for i, value in enumerate(values[writer_id])
    ]
    job = assert_stream_matches_batch(
        spark,
        tmp_path,
        state,
        initial_batch,
        [(10, 1, 9, 2e9 + 3), (22, 2, 9, 2e-9), (32, 3, 0, 0.1)],
    )
    assert sorted_tuples(job.statistics(), "writer_id", "std_error")[0] == (
        1,
        pytest.approx(3**-0.5, rel=1e-15),
    )


def test_retracting_latest_event_of_high_volume_writer_reads_one_key_range(
    spark, tmp_path, state
):
    scanned_files = []
    original_lookup = KeyedTable.lookup

    def lookup_spy(table, keys):
        result_df = original_lookup(table, keys)
        scanned_files.extend(
            file
            for file in result_df.inputFiles()
            if "observations/changes/commit_no=0/" in file
        )
        return result_df

    with patch.object(KeyedTable, "versions", stop):
        job = assert_stream_matches_batch(
            spark, tmp_path, state, [(i, 1, i, i % 3) for i in range(3_000)]
        )
        pq.write_table(
            arrow_table(TABLES["events"], [(2_999, minute(0), 2, None, 1.0)]),
            tmp_path / "events/moved.parquet",
        )
        with patch.object(KeyedTable, "lookup", lookup_spy):
            assert await_statistics(job) == [
                (1, 2_998 / 2_999, 2_999, minute(2_998)),
                (2, 1.0, 1, minute(0)),
            ]
    assert (
        len(scanned_files) == 1
        and len(
            list(tmp_path.glob("state/observations/changes/commit_no=0/*/*.parquet"))
        )
        == 30
    )


def test_recomputes_latest_timestamp_when_all_tracked_timestamps_are_retracted(
    spark, tmp_path, state
):
    initial_batch = [(event_id, 1, event_id // 2, 1.0) for event_id in range(100)]
    latest_ids = range(100 - 2 * MAX_LATEST_TIMES, 100)
    updates = [
        [(event_id, 2, 0, 1.0) for event_id in event_ids]
        for event_ids in (latest_ids[1:], latest_ids[:1])
    ]
    assert_stream_matches_batch(
        spark,
        tmp_path,
        state,
        initial_batch,
        [*updates[0], (200, 1, 3, 1.0)],
        updates[1],
    )


def test_scores_use_only_highest_order_version(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "order_versions")
    fine = (1, 8, 2, 9, Decimal(5), minute(70))
    removal = (1, 7, None, minute(2))
    sources = small_sources(
        spark, balance_transactions=[fine], reassignments=[removal, removal]
    )
    job = streaming.live_order_scores(sources, state, orders.stream)

    def process_batch(*versions):
        orders.deliver(*versions)
        job.start().awaitTermination()
        return sorted_tuples(
            job.statistics(),
            "metrics_id",
            "writer_id",
            "metrics_value",
            "observation_count",
            "date_observation",
        )

    first_order = order(1, version=1, date_state_change=minute(50))
    assert process_batch(first_order, first_order, order(2, version=1))[:3] == [
        (2, 1, 0.0, 2, minute(50)),
        (2, 7, 1.0, 2, minute(2)),
        (3, 1, 0.0, 2, minute(50)),
    ]
    second_order_stats = [
        (2, 1, 0.0, 1, minute(5)),
        (3, 1, 0.0, 1, minute(5)),
        (5, 1, 0.0, 1, minute(0)),
    ]
    assert (
        process_batch(
            order(1, version=3, state_id=2), order(1, version=2, state_id=CANCELLED)
        )
        == second_order_stats
    )
    assert process_batch(first_order, order(1, version=None)) == second_order_stats


def test_new_version_does_not_persist_retracted_observations(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "order_versions")
    job = streaming.live_order_scores(small_sources(spark), state, orders.stream)
    orders.deliver(
        *(
            order(i, version=1, order_date=minute(i), date_state_change=minute(i))
            for i in range(100)
        )
    )
    assert await_statistics(job) == [(1, 0.0, 100, minute(99))] * 3
    orders.deliver(
        *(order(order_id, version=2, state_id=2) for order_id in range(10, 100))
    )
    with patch.object(job, "_revised_totals", stop), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        await_statistics(job)
    assert await_statistics(job) == [(1, 0.0, 10, minute(9))] * 3

    written_files = tmp_path.glob("state/*/changes/commit_no=1/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 90 + 3


def test_incompatible_state_layout_is_rejected(spark, tmp_path, state):
    for name in ("scores", "observations"):
        (tmp_path / "state" / name).mkdir(parents=True)
    with pytest.raises(ValueError, match="another layout"):
        streaming.live_order_scores(
            small_sources(spark), state, Feed(spark, tmp_path, "order_versions").stream
        )


def test_listeners_skip_noop_batches_and_load_statistics_lazily(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    batch_ids = []
    job = streaming.live_cancel_rate(small_sources(spark), state, orders.stream)
    for row in (order(1), order(2, test_order=1)):
        orders.deliver(row)
        with patch.object(job, "statistics", stop):
            job.start([lambda batch: batch_ids.append(batch.number)]).awaitTermination()
    assert batch_ids == [0]


def test_live_table_lists_superseded_folders(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    counts_table = streaming.LiveTable(
        orders.stream.groupBy("site_id").count(), ["site_id"], state, compact_after=1
    )
    for order_id in range(3):
        orders.deliver(order(order_id))
        counts_table.start().awaitTermination()
    assert counts_table.superseded() == [
        f"{state}/changes/commit_no=0",
        f"{state}/copies/commit_no=0",
    ]
    assert sorted_tuples(counts_table.read()) == [(1, 3)]


def test_plagiarism_recheck_updates_result_after_failure_between_table_commits(
    spark, tmp_path, state
):
    reports = Feed(spark, tmp_path, "reports")
    sources = small_sources(
        spark, work_orders=[order(1)], products=[(1, 1, 1)], revisions=[(1, 1, 300, 1)]
    )
    job = streaming.live_plagiarism_rate(sources, state, reports.stream)

    reports.deliver((1, 80.0, None), (1, 80.0, None))
    assert await_statistics(job) == [(1, 1.0, 1, None)]
    reports.deliver((1, 2.0, minute(9)))
    with patch.object(job, "_revised_totals", stop), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        await_statistics(job)
    assert await_statistics(job) == [(1, 0.0, 1, minute(9))]


def test_fine_can_arrive_before_order_and_change_writer_attribution(
    spark, tmp_path, state
):
    orders = Feed(spark, tmp_path, "work_orders")
    transactions = Feed(spark, tmp_path, "balance_transactions")
    job = streaming.live_fine_rate(
        small_sources(spark), state, orders.stream, transactions.stream
    )

    def make_fine(order_id, user_id, minute_offset):
        return order_id, user_id, 2, 9, Decimal(5), minute(minute_offset)

    transactions.deliver(make_fine(1, 1, 3), make_fine(1, 1, 3))
    assert await_statistics(job) == []
    orders.deliver(order(1), order(2, order_date=minute(50)), order(3, writer_id=3))
    assert await_statistics(job) == [(1, 1.0, 2, minute(50)), (3, 0.0, 1, minute(0))]
    transactions.deliver(make_fine(2, 2, 60), make_fine(3, 2, 70))
    assert await_statistics(job) == [(1, 2.0, 1, minute(3)), (2, 1.0, 2, minute(70))]


@pytest.mark.parametrize("metric", ["fine_rate", "cancel_rate"])
def test_batch_writes_one_file_per_key_range(spark, tmp_path, state, metric):
    orders = Feed(spark, tmp_path, "work_orders")
    transactions = Feed(spark, tmp_path, "balance_transactions")
    streams = (
        [orders.stream, transactions.stream]
        if metric == "fine_rate"
        else [orders.stream]
    )
    job = getattr(streaming, f"live_{metric}")(small_sources(spark), state, *streams)
    orders.deliver(*(order(i << 13, writer_id=i) for i in range(100)))
    assert len(await_statistics(job)) == 100
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("state/*/changes/*/key_range=*")
    } == {1}


def test_streaming_fine_rate_matches_batch_on_edge_cases_without_state_operators(
    spark, tmp_path, state
):
    tables = edge_case_tables(orders=400)
    orders = Feed(spark, tmp_path, "work_orders")
    transactions = Feed(spark, tmp_path, "balance_transactions")
    job = streaming.live_fine_rate(
        small_sources(spark), state, orders.stream, transactions.stream
    )
    for batch_index in range(3):
        orders.deliver(*tables["work_orders"][batch_index::3])
        transactions.deliver(*tables["balance_transactions"][batch_index::3])
        query = job.start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert_same_rows(
        job.statistics(),
        writer_statistics(FINE_RATE.observe(small_sources(spark, **tables))),
    )


def test_reassign_rate_combines_reassignment_and_order_streams(spark, tmp_path, state):
    reassignments = Feed(spark, tmp_path, "reassignments")
    orders = Feed(spark, tmp_path, "work_orders")
    sources = small_sources(spark, work_orders=[order(1), order(2, test_order=1)])
    job = streaming.live_reassign_rate(
        sources, state, reassignments.stream, orders.stream
    )

    reassignments.deliver((1, 1, None, minute(1)), (2, 1, None, minute(2)))
    assert await_statistics(job) == [(1, 1.0, 1, minute(1))]
    orders.deliver(order(1))
    assert await_statistics(job) == [(1, 0.5, 2, minute(5))]


def test_micro_batch_join_uses_aqe_and_refreshed_static_tables(spark, tmp_path, state):
    reassignments = Feed(spark, tmp_path, "reassignments")
    orders_path = tmp_path / "work_orders.parquet"
    sources = parquet_sources(spark, str(tmp_path))
    plans = []

    def observe(batch_df):
        observations_df = REASSIGN_RATE.observe(
            sources.with_tables(reassignments=batch_df)
        ).filter("metrics_value = 1")
        plans.append(physical_plan(observations_df))
        return observations_df

    job = streaming.JoinedScores(reassignments.stream, state, observe)
    for i in (1, 2):
        make_df(spark, TABLES["work_orders"], [order(i)]).write.mode("append").parquet(
            str(orders_path)
        )
        reassignments.deliver((i, 1, None, minute(i)))
        assert await_statistics(job) == [(1, 1.0, i, minute(i))]
    assert all(plan.startswith("AdaptiveSparkPlan") for plan in plans)


@pytest.mark.parametrize(
    ("name", "extract", "static"),
    [
        ("ratings", extract_ratings, "rating_orders"),
        ("reassignments", removals, "work_orders"),
        ("reports", extract_plagiarism, "products"),
    ],
)
def test_filtering_static_tables_by_batch_keys_preserves_results(
    spark, name, extract, static
):
    tables = edge_case_tables(orders=400)
    sources = small_sources(spark, **tables)
    batch_df = make_df(spark, TABLES[name], tables[name][:100])
    filtered_sources, full_sources = (
        with_batch(sources, name, batch_df, max_keys) for max_keys in (100, 99)
    )
    assert (
        filtered_sources[static].count()
        < full_sources[static].count()
        == len(tables[static])
    )
    expected = extract(full_sources).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(extract(filtered_sources), expected)


def test_alert_fires_only_when_writer_enters_or_reenters_band(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    job = streaming.live_cancel_rate(small_sources(spark), state, orders.stream)
    alerts = streaming.BandAlerts(spark, f"{tmp_path}/alerts", [CANCEL_RATE])
    batches = [
        [
            *(order(writer_id, writer_id=writer_id) for writer_id in (1, 2, 3)),
            order(4, state_id=CANCELLED),
        ],
        [order(5, writer_id=2)],
        [order(6, writer_id=4, state_id=CANCELLED)],
        [order(order_id, writer_id=4) for order_id in (7, 8, 9)],
    ]
    for batch in batches:
        orders.deliver(*batch)
        job.start([alerts]).awaitTermination()
    assert sorted_tuples(alerts.raised(), "batch_no", "writer_id", "metrics_value") == [
        (0, 1, 0.5),
        (2, 4, 1.0),
        (3, 1, 0.5),
    ]
    assert sorted_tuples(alerts.still_open(), "writer_id") == [(1,)]


def test_late_order_updates_its_hourly_window(spark, tmp_path, state):
    orders = Feed(spark, tmp_path, "work_orders")
    cancellations_df = extract_cancellations(
        small_sources(spark).with_tables(work_orders=orders.stream)
    )
    hourly_table = streaming.live_hourly_cancellations(cancellations_df, state)
    nine_am = datetime(2018, 5, 1, 9)
    next_year = datetime(2019, 5, 1)
    batches = [
        [
            order(1),
            order(2, date_state_change=next_year),
            order(3, date_state_change=None),
        ],
        [order(4, state_id=CANCELLED, date_state_change=nine_am)],
    ]
    for batch in batches:
        orders.deliver(*batch)
        hourly_table.start().awaitTermination()
    assert sorted_tuples(hourly_table.read()) == [
        (1, nine_am, 2, 1, 0.5),
        (1, next_year, 1, 0, 0.0),
    ]


def test_late_arriving_older_version_is_ignored(spark, tmp_path, state):
    history = Feed(spark, tmp_path, "score_history")
    current_table = streaming.live_current_versions(history.stream, state)
    latest_version = (9, 1, 1, None, None, 0, None, None)
    for version in (latest_version, (8, 1, 1, 0.5, 0.8, 3, 0.1, minute(1))):
        history.deliver(version)
        current_table.start().awaitTermination()
    assert sorted_tuples(current_table.read()) == [latest_version]


def test_store_history_can_be_read_as_stream(spark, tmp_path, state):
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.import_history(
        make_df(
            spark,
            VERSION,
            [
                (metrics_id, metrics_id, 1, 0.5, 0.8, 1, None, None)
                for metrics_id in (1, 2)
            ],
        )
    )
    current_table = streaming.live_current_versions(store.history_feed(), state)
    current_table.start().awaitTermination()
    store.append_scores(make_df(spark, SCORE, [(2, 1, 0.5, 0.8, 2, None, None)]))
    current_table.start().awaitTermination()
    assert sorted_tuples(current_table.read(), "metrics_id", "observation_count") == [
        (1, 1),
        (2, 2),
    ]
