"""Tests for score change detection, both for single updates and across a version history."""

from __future__ import annotations

import random

import pytest

from scorewright.jobs.compaction import filter_changed_versions
from scorewright.scoring import current_versions, mark_changes
from scorewright.sources.schemas import SCORE, VERSION
from tests import brute_force
from tests.brute_force import Score
from tests.examples import minute
from tests.support import make_df, sorted_tuples

BASE = Score(1, 0, 0.5, 0.8, 3, None, minute(0))

# Each case is (stored versions from oldest to newest, incoming score, expected `appended` flag).
CASES = {
    "no version": ([], {}, True),
    "only another metric": ([{"metrics_id": 2}], {}, True),
    "same": ([{}], {}, False),
    "count": ([{}], {"observation_count": 4}, True),
    "within the relative tolerance": ([{}], {"metrics_value": 0.500004}, False),
    "beyond the relative tolerance": ([{}], {"metrics_value": 0.500008}, True),
    "within the absolute tolerance": (
        [{"metrics_value": 0.0}],
        {"metrics_value": 5e-9},
        False,
    ),
    "beyond the absolute tolerance": (
        [{"metrics_value": 0.0}],
        {"metrics_value": 2e-8},
        True,
    ),
    "null is zero": ([{}], {"std_error": 0.0}, False),
    "standing": ([{}], {"top_quantile": 0.9}, True),
    "time alone": ([{}], {"date_observation": minute(9)}, False),
    "equal to an older version": ([{}, {"metrics_value": 0.7}], {}, True),
}


def test_mark_changes_flags_new_and_changed_scores(spark):
    stored_scores, incoming_scores = [], []
    for writer_id, (versions, score, _) in enumerate(CASES.values()):
        stored_scores += [
            BASE._replace(writer_id=writer_id, **version) for version in versions
        ]
        incoming_scores.append(BASE._replace(writer_id=writer_id, **score))
    history_df = make_df(
        spark,
        VERSION,
        [(version_id, *score) for version_id, score in enumerate(stored_scores)],
    )
    change_flags = sorted_tuples(
        mark_changes(make_df(spark, SCORE, incoming_scores), history_df),
        "writer_id",
        "appended",
    )
    for (name, (_, _, expected)), (_, appended) in zip(
        CASES.items(), change_flags, strict=True
    ):
        assert appended == expected, name


def test_current_versions_returns_last_written_row_and_preserves_nulls(spark):
    latest_version = (9, *BASE._replace(metrics_value=None, date_observation=None))
    assert sorted_tuples(
        current_versions(make_df(spark, VERSION, [latest_version, (3, *BASE)]))
    ) == [latest_version]


def drifting_history() -> list[tuple[int, Score]]:
    rng = random.Random(5)
    random_walk = [0.5]
    for _ in range(300):
        random_walk.append(random_walk[-1] + rng.choice([0, 0, 3e-6, -3e-6, 4e-6, 0.1]))
    series = {
        "steady drift": [0.5 + 2e-6 * step for step in range(40)],
        "jitter around a kept value": [
            0.5,
            *(0.5 + rng.choice([-4e-6, 4e-6]) for _ in range(150)),
        ],
        "copies of a dropped value": [0.5, *[0.500004] * 100, 0.500008],
        "random walk with jumps": random_walk,
        "nulls and zeros": [rng.choice([None, 0.0, 6e-9, 1.2e-8]) for _ in range(60)],
    }
    return [
        (
            1_000 * step + writer_id,
            BASE._replace(writer_id=writer_id, metrics_value=value),
        )
        for writer_id, values in enumerate(series.values())
        for step, value in enumerate(values)
    ]


def deduplicate_sequentially(versions: list[tuple[int, Score]]) -> list[tuple]:
    last_retained, expected = {}, []
    for version_id, score in sorted(versions):
        if brute_force.has_changed(last_retained.get(score.writer_id), score):
            last_retained[score.writer_id] = score
            expected.append((version_id, *score))
    return expected


@pytest.mark.parametrize("block_size", [3, 16, 1_000])
def test_compaction_compares_with_last_retained_version_across_blocks(
    spark, block_size
):
    expected = deduplicate_sequentially(versions := drifting_history())
    history_df = make_df(
        spark, VERSION, [(version_id, *score) for version_id, score in versions]
    )
    assert sorted_tuples(filter_changed_versions(history_df, block_size)) == expected
    assert (
        sorted_tuples(filter_changed_versions(make_df(spark, VERSION, expected)))
        == expected
    )
