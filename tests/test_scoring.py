"""Test the scores and summaries computed from a fixed set of observations."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewright import score_writers, summarise, writer_statistics
from scorewright.metrics import CANCEL_RATE, CUSTOMER_RATING
from scorewright.scoring import as_of, ranked_standing
from scorewright.scoring.scores import (
    merge_partial_stats,
    compute_partial_stats,
    finalize_statistics,
)
from tests import brute_force
from tests.brute_force import Observation
from tests.examples import LABELLED, WORKED_EXAMPLE, minute, random_observations
from tests.support import assert_rows, assert_same_rows, make_df, sorted_tuples


@pytest.fixture
def example(spark):
    return make_df(spark, LABELLED, WORKED_EXAMPLE)


def test_scores_match_worked_example(example):
    expected = [
        (1, 1, 0.5, 0.8, 4, 0.288675, minute(180)),
        (1, 2, 0.0, 0.8, 3, 0.0, minute(130)),
        (1, 3, 1.0, 0.8, 1, None, minute(90)),
        (1, 4, 0.333333, 0.8, 2, 0.408248, minute(110)),
    ]
    assert_rows(score_writers(example), expected, tolerance=1e-5)


def test_as_of_excludes_rows_at_cutoff_and_count_can_be_zero(example):
    scores_df = score_writers(as_of(example, minute(60)))
    assert sorted_tuples(scores_df, "writer_id", "observation_count", "std_error") == [
        (1, 2, 0.5),
        (2, 1, None),
        (4, 0, None),
    ]


@pytest.mark.parametrize(
    ("minimum", "cohort"),
    [(2, (0.384900, 0.254588, 0.661438)), (None, (None, None, None))],
)
def test_minimum_count_affects_cohort_but_not_quantiles(example, minimum, cohort):
    summary_df = summarise(writer_statistics(example), [CUSTOMER_RATING], minimum)
    assert_rows(
        summary_df,
        [(1, "customer rating metric", 0.416667, 0.2, 0.7, 1.0, *cohort)],
        tolerance=1e-5,
    )


def test_signal_to_noise_ratio_is_null_when_noise_is_zero(spark):
    zero_noise_df = make_df(
        spark, LABELLED, [(1, i, i % 2, None, 0.1 + i % 2) for i in range(14)]
    )
    summary_df = summarise(writer_statistics(zero_noise_df), [CUSTOMER_RATING], 2)
    assert sorted_tuples(summary_df, "mean_std", "signal2noise_ratio") == [(0.0, None)]


def test_top_quantile_can_be_any_expression(example):
    scores_df = score_writers(example, top_quantile=F.col("observation_count") / 4)
    assert sorted_tuples(scores_df, "writer_id", "top_quantile") == [
        (1, 1.0),
        (2, 0.75),
        (3, 0.25),
        (4, 0.5),
    ]


@pytest.mark.parametrize(
    ("metric", "shares"),
    [(CUSTOMER_RATING, [0.75, 0.75, 0.25, 1]), (CANCEL_RATE, [0.75, 0.75, 1, 0.25])],
)
def test_equal_fractions_get_same_percentile_rank(spark, metric, shares):
    writer_values = [[1.0, 0.0, 0.0], [1.0, 0.0, 0.0] * 2, [0.0], [1.0], [None]]
    rows = [
        (metric.metrics_id, 1, writer, None, value)
        for writer, values in enumerate(writer_values)
        for value in values
    ]
    scores_df = score_writers(make_df(spark, LABELLED, rows), ranked_standing([metric]))
    assert sorted_tuples(scores_df, "writer_id", "top_quantile") == list(
        enumerate([*shares, None])
    )


def test_merged_partial_stats_match_full_aggregation_for_large_values(spark):
    df = make_df(spark, LABELLED, random_observations(1, orderless=0.2))
    df = df.withColumn("metrics_value", F.col("metrics_value") + 1e8)
    first_df = df.filter("order_id < 150")
    second_df = df.filter("order_id >= 150 OR order_id IS NULL")
    merged_df = merge_partial_stats(
        compute_partial_stats(first_df), compute_partial_stats(second_df)
    )
    assert_same_rows(
        finalize_statistics(merged_df), writer_statistics(df), tolerance=1e-6
    )


observation_lists = st.lists(
    st.builds(
        Observation,
        st.integers(1, 2),
        st.none() | st.integers(0, 3),
        st.none() | st.integers(0, 3),
        st.none() | st.builds(minute, st.integers(0, 9)),
        st.none() | st.integers(-40, 40).map(lambda eighths: eighths / 8),
    ),
    max_size=30,
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(observation_lists, st.integers(1, 5))
def test_scores_match_brute_force_for_any_partitioning(spark, rows, num_partitions):
    assert_rows(
        score_writers(make_df(spark, LABELLED, rows).repartition(num_partitions)),
        brute_force.scores(rows),
    )
