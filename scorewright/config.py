"""Marketplace business rules and default job settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

SCORING_START = datetime(2018, 1, 1)
REFRESH_START = datetime(2017, 1, 1)
REPLAY_PERIOD = timedelta(hours=1)

# Minimum number of observations for a writer's score to be considered reliable.
MIN_OBS_COUNT = 20
BACKFILL_MIN_OBS_COUNT = 50

# The top_quantile assigned to every score unless the caller supplies a ranking rule.
DEFAULT_TOP_QUANTILE = 0.8


@dataclass(frozen=True)
class Rules:
    """Source table codes and thresholds used by the built-in metrics."""

    closed_states: tuple[int, ...] = (3, 4, 5, 6)
    completed_state: int = 3
    in_progress_state: int = 2
    internal_site: int = 31
    writer_user_type: int = 2
    unrated_role: int = 20
    settled_state: int = 2
    fine_type: int = 9
    plagiarism_percent: float = 10.0
    words_per_page: int = 255
    min_completeness: float = 0.95

    def __post_init__(self) -> None:
        if self.words_per_page <= 0 or self.min_completeness <= 0:
            raise ValueError("words_per_page and min_completeness must be positive")


@dataclass(frozen=True)
class DateRange:
    """Date range to extract. Bounds are timezone-naive, like the source tables. ``end=None`` means up to now."""

    start: datetime = SCORING_START
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start.tzinfo or (self.end and self.end.tzinfo):
            raise ValueError(
                "the tables hold zoneless times, so date bounds must not carry a time zone"
            )
