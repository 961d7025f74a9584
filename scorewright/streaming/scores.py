"""Score tables that are updated incrementally from a stream of observations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorewright.jobs.loads import update_running_totals
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.scores import (
    PARTIAL_STATS,
    compute_partial_stats,
    finalize_statistics,
)
from scorewright.sinks import KeyedTable, KeyRanges
from scorewright.storage import materialize
from scorewright.streaming.follow import start_upsert_stream


@dataclass(frozen=True)
class ScoreBatch:
    """The result of a micro-batch: its batch ID and the statistics of the affected writers."""

    number: int
    touched: DataFrame
    read_everyone: Callable[[], DataFrame]

    @cached_property
    def everyone(self) -> DataFrame:
        """All writers' statistics after the batch, materialized lazily when a listener first accesses them."""
        return materialize(self.read_everyone())


# Called after each batch that changed a score. May be called again for the same batch after a restart.
Listener = Callable[[ScoreBatch], None]


class LiveScores(ABC):
    """Per-writer statistics, persisted in ``folder`` and updated from a stream. Late data is never dropped."""

    def __init__(
        self, stream_df: DataFrame, folder: str, schema: StructType = PARTIAL_STATS
    ):
        self._stream = stream_df
        self._scores = KeyedTable(
            stream_df.sparkSession,
            f"{folder}/scores",
            schema,
            SCORE_KEY,
            KeyRanges("writer_id"),
        )

    def start(
        self, listeners: Sequence[Listener] = (), interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``. If ``None``, process available data and stop."""

        def notify(batch_id: int) -> None:
            if listeners and self._scores.has_changes(batch_id):
                batch = ScoreBatch(
                    batch_id,
                    _as_statistics(self._scores.written(batch_id)),
                    self.statistics,
                )
                for listener in listeners:
                    listener(batch)

        return self._follow(notify, interval)

    def statistics(self) -> DataFrame:
        """Return one row per metric and writer with at least one observation, as of the latest batch."""
        return _as_statistics(self._scores.read())

    def superseded(self) -> list[str]:
        """Return the folders of earlier batches that a retention job can safely delete."""
        return self._scores.superseded()

    @abstractmethod
    def _follow(
        self, notify: Callable[[int], None], interval: timedelta | None
    ) -> StreamingQuery:
        """Start a query that commits each batch to the scores table and then calls ``notify``."""


class AccumulatingScores(LiveScores):
    """Live scores over append-only observations. Spark's state store holds one running aggregate per writer."""

    def _follow(
        self, notify: Callable[[int], None], interval: timedelta | None
    ) -> StreamingQuery:
        return start_upsert_stream(
            compute_partial_stats(self._stream),
            self._scores,
            after_batch=notify,
            interval=interval,
        )


class JoinedScores(LiveScores):
    """Live scores over append-only observations that ``extract_observations`` derives by joining to other tables.

    Spark would not split skewed join keys in a stateful query, so the scores table itself holds the state.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        extract_observations: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(stream_df, folder)
        self._observe = extract_observations

    def _follow(
        self, notify: Callable[[int], None], interval: timedelta | None
    ) -> StreamingQuery:
        def compute_totals(batch_df: DataFrame) -> DataFrame:
            return update_running_totals(self._scores, self._observe(batch_df))

        return start_upsert_stream(
            self._stream, self._scores, compute_totals, notify, interval
        )


def _as_statistics(scores_df: DataFrame) -> DataFrame:
    return finalize_statistics(scores_df.select(*PARTIAL_STATS.names))
