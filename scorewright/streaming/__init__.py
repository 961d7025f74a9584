"""Structured Streaming jobs whose output is independent of arrival order, batch boundaries and restarts."""

from scorewright.streaming.listeners import BandAlerts, keep_summary, record_history
from scorewright.streaming.metrics import (
    ORDER_METRICS,
    live_cancel_rate,
    live_customer_rating,
    live_fine_rate,
    live_order_scores,
    live_plagiarism_rate,
    live_reassign_rate,
)
from scorewright.streaming.monitors import (
    LiveTable,
    live_current_versions,
    live_hourly_cancellations,
)
from scorewright.streaming.revisions import (
    EvidenceScores,
    OrderVersionScores,
    RevisableScores,
)
from scorewright.streaming.scores import (
    AccumulatingScores,
    JoinedScores,
    Listener,
    LiveScores,
    ScoreBatch,
)

__all__ = [
    "ORDER_METRICS",
    "AccumulatingScores",
    "BandAlerts",
    "EvidenceScores",
    "JoinedScores",
    "Listener",
    "LiveScores",
    "LiveTable",
    "OrderVersionScores",
    "RevisableScores",
    "ScoreBatch",
    "keep_summary",
    "live_cancel_rate",
    "live_current_versions",
    "live_customer_rating",
    "live_fine_rate",
    "live_hourly_cancellations",
    "live_order_scores",
    "live_plagiarism_rate",
    "live_reassign_rate",
    "record_history",
]
