"""Tables updated incrementally from periodic loads, without reprocessing earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.functions.numeric import zero_if_null
from scorewright.metrics.ratings import RATING_KEY, RATING_SORT_COLUMNS
from scorewright.scoring import SCORE_KEY
from scorewright.scoring.scores import (
    PARTIAL_STATS,
    merge_partial_stats,
    compute_partial_stats,
    finalize_statistics,
)
from scorewright.sinks import KeyedTable, KeyRanges
from scorewright.sources.schemas import BIGINT, DOUBLE, INT, TIME, table
from scorewright.storage import materialize, scratch_scope

STORED_RATING = table(
    order_id=BIGINT,
    writer_id=BIGINT,
    rating_id=BIGINT,
    date_observation=TIME,
    metrics_value=DOUBLE,
    times_written=INT,
)


def update_running_totals(
    stats_table: KeyedTable, observations: DataFrame
) -> DataFrame:
    """Return the stored partial statistics merged with the new observations, for the affected writers only."""
    new_stats = materialize(compute_partial_stats(observations))
    return merge_partial_stats(stats_table.lookup(new_stats), new_stats)


class IncrementalScores:
    """Writer scores maintained incrementally from numbered, append-only loads of observations."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._tallies = KeyedTable(
            spark, table_dir, PARTIAL_STATS, SCORE_KEY, KeyRanges("writer_id")
        )

    def merged_loads(self) -> list[int]:
        """Return the ids of the merged loads. An interrupted job should resume after the last one."""
        return self._tallies.commits()

    def merge(self, load_id: int, observations: DataFrame) -> bool:
        """Merge a load into its writers' partial statistics and return whether the load was new.

        Loads that are already merged are skipped. New loads must arrive in ascending id order.
        """
        if load_id in self.merged_loads():
            return False
        with scratch_scope():
            self._tallies.upsert(
                update_running_totals(self._tallies, observations), load_id
            )
        return True

    def statistics(self, after_load: int | None = None) -> DataFrame:
        """Return the current writer statistics, or those as of ``after_load`` if given."""
        return finalize_statistics(self._tallies.read(after_load))


class RatingTable:
    """Table of the latest rating per order and writer. Loads may arrive out of order."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._ratings = KeyedTable(spark, table_dir, STORED_RATING, RATING_KEY)

    def upsert(self, ratings: DataFrame) -> None:
        """Upsert the extracted ratings that are new or newer than the stored ones. This operation is idempotent."""
        with scratch_scope():
            updates = self._ratings.newer(ratings, RATING_SORT_COLUMNS)
            self._ratings.upsert(
                updates.withColumn(
                    "times_written", zero_if_null("stored.times_written") + 1
                )
            )

    def read(self) -> DataFrame:
        """Return the current ratings. ``times_written`` counts the loads that inserted or updated each row."""
        return self._ratings.read()
