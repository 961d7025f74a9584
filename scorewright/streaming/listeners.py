"""Listeners that process live scores after each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.metrics import Metric
from scorewright.scoring import SCORE_KEY, mark_changes, summarise
from scorewright.scoring.scores import direction, with_top_quantile
from scorewright.scoring.summary import is_reliable, population_quantiles
from scorewright.sinks import Commits, KeyedTable, KeyRanges, ResultStore
from scorewright.sources.schemas import BIGINT, DOUBLE, INT, TIME, table
from scorewright.storage import materialize
from scorewright.streaming.scores import Listener, ScoreBatch

ALERT = table(
    metrics_id=INT,
    writer_id=BIGINT,
    metrics_value=DOUBLE,
    observation_count=BIGINT,
    date_observation=TIME,
    threshold=DOUBLE,
)


def record_history(store: ResultStore, metrics: Sequence[Metric]) -> Listener:
    """Return a listener that appends new and changed scores to the history. Replaying a batch is idempotent."""

    def listener(batch: ScoreBatch) -> None:
        history_df = store.recent_history_of(metrics).join(
            batch.touched.select(*SCORE_KEY), SCORE_KEY, "left_semi"
        )
        store.append_scores(
            mark_changes(with_top_quantile(batch.touched), history_df).filter(
                "appended"
            )
        )

    return listener


def keep_summary(
    store: ResultStore, metrics: Sequence[Metric], min_obs_count: int | None = None
) -> Listener:
    """Return a listener that upserts each metric's summary over all writers seen so far."""

    def listener(batch: ScoreBatch) -> None:
        store.upsert_summaries(summarise(batch.everyone, metrics, min_obs_count))

    return listener


class BandAlerts:
    """A listener that raises an alert when a writer enters the worst quintile of a metric's current population.

    The alert band is above the 80th percentile, or below the 20th if higher is better. A writer can enter it through
    a change in either their score or the percentile. They trigger another alert only after leaving the band.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metrics: Sequence[Metric],
        min_obs_count: int = 1,
    ):
        self._metrics = metrics
        self._min_obs_count = min_obs_count
        self._raised = Commits(spark, f"{folder}/raised", ALERT, "batch_no")
        self._open = KeyedTable(
            spark, f"{folder}/open", ALERT, SCORE_KEY, KeyRanges("writer_id")
        )

    def __call__(self, batch: ScoreBatch) -> None:
        if batch.number in self._open.commits():
            return
        open_alerts_df = self._open.read().select(
            *SCORE_KEY, F.lit(True).alias("was_open")
        )
        is_resolved = F.col("threshold").isNull()
        joined_df = self._in_band(batch.everyone).join(
            open_alerts_df, SCORE_KEY, "full"
        )
        transitions_df = materialize(
            joined_df.filter(F.col("was_open").isNull() | is_resolved)
        )
        if batch.number not in self._raised.numbers():
            self._raised.write(transitions_df.filter(~is_resolved), batch.number)
        self._open.upsert(transitions_df, batch.number, delete=is_resolved)

    def raised(self) -> DataFrame:
        """Return all alerts, each with the score, ``threshold`` and ``batch_no`` at the time it was raised."""
        return self._raised.read()

    def still_open(self) -> DataFrame:
        """Return the unresolved alerts, whose writers have remained in the band."""
        return self._open.read()

    def _in_band(self, stats_df: DataFrame) -> DataFrame:
        sign = direction(self._metrics)
        threshold = F.when(sign > 0, F.col("q20")).otherwise(F.col("q80"))
        return (
            # Broadcast the quantiles, which have only one row per metric definition.
            stats_df.join(F.broadcast(population_quantiles(stats_df)), "metrics_id")
            .withColumn("threshold", threshold)
            .filter(
                is_reliable(self._min_obs_count)
                & ((F.col("metrics_value") - threshold) * sign < 0)
            )
            .select(*ALERT.names)
        )
