"""Batch jobs that read source tables and store the results."""

from scorewright.jobs.cases import plagiarism_cases
from scorewright.jobs.compaction import compact_history
from scorewright.jobs.exports import export_observations, export_scorecards, publish
from scorewright.jobs.loads import IncrementalScores, RatingTable

__all__ = [
    "IncrementalScores",
    "RatingTable",
    "compact_history",
    "export_observations",
    "export_scorecards",
    "plagiarism_cases",
    "publish",
]
