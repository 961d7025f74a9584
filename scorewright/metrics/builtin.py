"""The five built-in metrics used to score the marketplace's writers."""

from __future__ import annotations

from functools import partial

from scorewright.config import Rules
from scorewright.metrics.cancellations import extract_cancellations
from scorewright.metrics.definition import Metric
from scorewright.metrics.fines import extract_fines
from scorewright.metrics.plagiarism import extract_plagiarism
from scorewright.metrics.ratings import WriterList, extract_ratings
from scorewright.metrics.reassignments import extract_reassignments


def builtin_metrics(
    rules: Rules = Rules(), rated_writers: WriterList = ()
) -> dict[str, Metric]:
    """Return the built-in metrics for the given rules, keyed by the short names used in columns and the CLI.

    ``rated_writers`` limits the customer rating to a list of writers, active or not.
    """
    ratings = partial(extract_ratings, rules=rules, writers=rated_writers)
    reassignments = partial(extract_reassignments, rules=rules)
    cancellations = partial(extract_cancellations, rules=rules)
    plagiarism = partial(extract_plagiarism, rules=rules)
    fines = partial(extract_fines, rules=rules)
    # Each metric's id and name as stored in the result tables, and its minimum observation count.
    return {
        "customer_rating": Metric(
            1,
            "customer rating metric",
            ratings,
            min_obs_count=50,
            higher_is_better=True,
        ),
        "reassign_rate": Metric(
            2, "reassign rate metric", reassignments, min_obs_count=20
        ),
        "cancel_rate": Metric(
            3, "cancel rating metric", cancellations, min_obs_count=10
        ),
        "plagiarism_rate": Metric(4, "plag rate metric", plagiarism, min_obs_count=50),
        "fine_rate": Metric(5, "fine rate metric", fines, min_obs_count=50),
    }


METRICS_BY_NAME = builtin_metrics()
METRICS = tuple(METRICS_BY_NAME.values())
CUSTOMER_RATING, REASSIGN_RATE, CANCEL_RATE, PLAGIARISM_RATE, FINE_RATE = METRICS
