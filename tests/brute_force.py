"""Brute-force reference implementations of scoring and replay, computed row by row for each cutoff."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import count
from typing import NamedTuple

import numpy as np


class Observation(NamedTuple):
    metrics_id: int
    order_id: int | None
    writer_id: int | None
    date_observation: datetime | None
    metrics_value: float | None


class Score(NamedTuple):
    metrics_id: int
    writer_id: int
    metrics_value: float | None
    top_quantile: float | None
    observation_count: int
    std_error: float | None
    date_observation: datetime | None


def _mean(values: Sequence[float]) -> float | None:
    return statistics.fmean(values) if values else None


def _std(values: Sequence[float]) -> float | None:
    return statistics.stdev(values) if len(values) > 1 else None


def _present(values: Iterable) -> list:
    return [value for value in values if value is not None]


def scores_with_std(
    observations: Iterable[Observation],
) -> Iterator[tuple[Score, float | None]]:
    by_writer = defaultdict(list)
    for row in observations:
        if row.writer_id is not None:
            by_writer[row.metrics_id, row.writer_id].append(row)
    for key, rows in by_writer.items():
        values = _present(row.metrics_value for row in rows)
        n_orders = len(_present(row.order_id for row in rows))
        std = _std(values)
        std_error = std / math.sqrt(n_orders) if std is not None and n_orders else None
        latest_date = max(_present(row.date_observation for row in rows), default=None)
        yield Score(*key, _mean(values), 0.8, n_orders, std_error, latest_date), std


def scores(observations: Iterable[Observation]) -> list[Score]:
    return [score for score, _ in scores_with_std(observations)]


def summary(observations: Iterable[Observation], min_obs_count: int) -> tuple:
    """Return the median, 20th and 80th percentiles, noise, signal and signal-to-noise ratio for one metric."""
    scored = list(scores_with_std(observations))
    means = _present(score.metrics_value for score, _ in scored)
    cohort = [
        (score.metrics_value, std)
        for score, std in scored
        if score.observation_count >= min_obs_count
    ]
    signal = _std(_present(mean for mean, _ in cohort))
    noise = _mean(_present(std for _, std in cohort))
    quantiles = np.quantile(means, [0.5, 0.2, 0.8]).tolist() if means else [None] * 3
    return (
        *quantiles,
        noise,
        signal,
        signal / noise if signal is not None and noise else None,
    )


def snapshots(
    observations: Sequence[Observation], period: timedelta
) -> Iterator[tuple[int, int, datetime, list[Observation]]]:
    """Yield the metric ID, snapshot number, cutoff and observations for each snapshot."""
    for metrics_id in {row.metrics_id for row in observations if row.date_observation}:
        dated_rows = [
            row
            for row in observations
            if row.metrics_id == metrics_id and row.date_observation
        ]
        timestamps = [row.date_observation for row in dated_rows]
        for snapshot_number in count(1):
            if (cutoff := min(timestamps) + snapshot_number * period) >= max(
                timestamps
            ):
                break
            yield metrics_id, snapshot_number, cutoff, [
                row for row in dated_rows if row.date_observation < cutoff
            ]


def has_changed(old: Score | None, new: Score) -> bool:
    def comparison_values(score: Score) -> list[float]:
        return [score.metrics_value or 0, score.std_error or 0, score.top_quantile or 0]

    if old is None or old.observation_count != new.observation_count:
        return True
    return not np.allclose(
        comparison_values(old), comparison_values(new), rtol=1e-5, atol=1e-8
    )


def changelog(
    observations: Sequence[Observation], period: timedelta, stored: Sequence[Score] = ()
) -> list[tuple]:
    """Return the rows a resumed replay appends to the ``stored`` scores, which must be ordered oldest first."""
    current_scores = {score[:2]: score for score in stored}
    new_rows = []
    for metrics_id, snapshot_number, cutoff, snapshot_rows in snapshots(
        observations, period
    ):
        stored_timestamps = _present(
            score.date_observation for score in stored if score.metrics_id == metrics_id
        )
        if all(cutoff > timestamp for timestamp in stored_timestamps):
            for score in scores(snapshot_rows):
                if has_changed(current_scores.get(score[:2]), score):
                    current_scores[score[:2]] = score
                    new_rows.append((*score, snapshot_number, cutoff))
    return new_rows
