"""Scores, population summaries, change detection and replay, for the observations of any metric."""

from scorewright.scoring.changes import current_versions, mark_changes
from scorewright.scoring.scores import (
    SCORE_KEY,
    TopQuantileRule,
    as_of,
    ranked_standing,
    score_writers,
    trailing_statistics,
    writer_statistics,
)
from scorewright.scoring.summary import approximate_quantiles, summarise

__all__ = [
    "SCORE_KEY",
    "TopQuantileRule",
    "approximate_quantiles",
    "as_of",
    "current_versions",
    "mark_changes",
    "ranked_standing",
    "score_writers",
    "summarise",
    "trailing_statistics",
    "writer_statistics",
]
