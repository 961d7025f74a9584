"""Test the skew-resistant operators against the standard operations they replace."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorewright.functions.vectorised import get_values_at_ranks
from scorewright.operators.joins import broadcast_if_small, fan_out, join_null_safe
from scorewright.operators.latest import keep_latest
from scorewright.operators.quantiles import exact_quantiles
from scorewright.operators.ranks import with_ranks
from scorewright.operators.scan import (
    first_after,
    last_before,
    scan,
    total,
    total_before,
)
from scorewright.sources.schemas import BIGINT, DOUBLE, table
from scorewright.storage import materialize
from tests.support import assert_rows, assert_same_rows, make_df, sorted_tuples

KEYED = table(key=BIGINT, value=DOUBLE)
SPANS = table(key=BIGINT, start=BIGINT, stop=BIGINT, value=DOUBLE)
PROBABILITIES = {"least": 0.0, "q20": 0.2, "median": 0.5, "q99": 0.99, "greatest": 1.0}


@pytest.mark.parametrize("slice_rows", [1, 40, 1_500, None])
def test_scan_matches_window_functions_for_any_slice_size(spark, slice_rows):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, None, rng.randrange(99)]),
            rng.choice([None, 1, 2]),
            i,
            rng.choice([None, None, i]),
        )
        for i in range(2_000)
    ]
    rows = materialize(
        make_df(spark, table(key=BIGINT, day=BIGINT, turn=BIGINT, value=BIGINT), rows)
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("day", "turn")
    actual_df = scan(
        rows,
        ["key"],
        ["day", "turn"],
        slice_rows,
        whole=total(value),
        before=total_before(value),
        carried=last_before(value),
        following=first_after(F.col("turn")),
    )
    expected_df = rows.withColumns(
        {
            "whole": F.zeroifnull(F.sum(value).over(Window.partitionBy("key"))),
            "before": F.zeroifnull(F.sum(value).over(window)) - F.zeroifnull(value),
            "carried": F.last(value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": F.lead("turn").over(window),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_ranks_count_ties_and_skip_nulls(spark):
    df = make_df(spark, KEYED, [(1, 2.0), (1, 0.0), (1, -0.0), (1, None), (2, 5.0)])
    assert sorted_tuples(with_ranks(df, ["key"], "value")) == [
        (1, None, None, None, None),
        (1, 0.0, 2, 0, 3),
        (1, 0.0, 2, 0, 3),
        (1, 2.0, 1, 2, 3),
        (2, 5.0, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    "max_gathered", [1_000_000, 1_000, 2], ids=["no pass", "one pass", "two passes"]
)
def test_quantiles_are_exact_after_any_number_of_passes(spark, max_gathered):
    rng = np.random.default_rng(2)
    groups = [
        rng.lognormal(size=60_001),
        np.where(rng.random(20_000) < 0.5, 0.0, rng.normal(size=20_000)),
        np.repeat([1.0, 2.0], 500),
        1 + 1e-13 * rng.random(3_000),
        np.array([-3.0, 4.0]),
        np.array([7.0]),
    ]
    rows = [
        (key, value)
        for key, values in enumerate(groups)
        for value in [*values.tolist(), None]
    ] + [(-1, None)]
    expected = [
        (key, *np.quantile(values, list(PROBABILITIES.values())))
        for key, values in enumerate(groups)
    ]
    actual_df = exact_quantiles(
        materialize(make_df(spark, KEYED, rows)),
        ["key"],
        "value",
        PROBABILITIES,
        (),
        max_gathered,
    )
    assert_rows(actual_df, [*expected, (-1, *[None] * 5)], tolerance=1e-14)


def random_spans(count: int) -> list[tuple]:
    rng = random.Random(3)
    starts = [
        rng.choice([rng.randrange(1, 40), rng.randrange(200, 210)])
        for _ in range(count)
    ]
    return [
        (
            rng.randrange(2),
            start,
            start + rng.randrange(1, 130),
            rng.choice([None, 0.0, 0.0, rng.random()]),
        )
        for start in starts
    ]


def values_by_step(spans: list[tuple]) -> dict[tuple[int, int], list[float]]:
    active_values = {}
    for key, start, stop, value in spans:
        if value is not None:
            for step in range(start, stop):
                active_values.setdefault((key, step), []).append(value)
    return active_values


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(1, 12), st.integers(-9, 9)),
        min_size=1,
    )
)
def test_values_at_ranks_match_sorted_values_at_every_step(span_specs):
    spans = [
        (0, start, start + length, float(value)) for start, length, value in span_specs
    ]
    events = [
        (step, value, change)
        for _, start, stop, value in spans
        for step, change in ((start, 1), (stop, -1))
    ]
    expected = [
        (step, rank, value)
        for (_, step), active_values in values_by_step(spans).items()
        for rank, value in enumerate(sorted(active_values))
    ]
    target_ranks = pd.DataFrame(expected, columns=["step", "rank_in_slice", "expected"])
    actual = get_values_at_ranks(
        pd.DataFrame(events, columns=["step", "value", "change"]), target_ranks
    )
    assert actual["value"].tolist() == actual["expected"].tolist()


def test_fan_out_matches_left_join(spark):
    df = make_df(spark, KEYED, [(1, 0.1), (2, 0.2), (3, None)])
    links_df = make_df(
        spark,
        table(key=BIGINT, target=BIGINT),
        [(1, 7), (1, 7), (1, 8), (3, None), (None, 9), (4, 9)],
    )
    assert_same_rows(fan_out(df, links_df, "key"), df.join(links_df, "key", "left"))


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, KEYED, [(None, 1.0), (1, 2.0)])
    right_df = make_df(spark, table(key=BIGINT), [(None,)])
    assert sorted_tuples(join_null_safe(left_df, right_df, ["key"], "left_semi")) == [
        (None, 1.0)
    ]


def test_keep_latest_returns_entire_row_and_sorts_nulls_lowest(spark):
    df = make_df(
        spark,
        SPANS,
        [
            (None, 1, 9, 1.0),
            (None, 2, 0, None),
            (None, None, 99, 3.0),
            (1, None, None, 4.0),
        ],
    )
    assert sorted_tuples(keep_latest(df, ["key"], ["start", "stop"])) == [
        (None, 2, 0, None),
        (1, None, None, 4.0),
    ]


@pytest.mark.parametrize(("limit", "is_hinted"), [(10, True), (9, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, limit, is_hinted):
    plan = (
        broadcast_if_small(spark.range(10), limit)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert ("strategy=broadcast" in plan) == is_hinted
