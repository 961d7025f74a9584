"""Live scores over observations that later rows in the stream can replace or retract."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from scorewright.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_null_safe,
    union_all,
)
from scorewright.operators.latest import keep_latest
from scorewright.scoring import SCORE_KEY
from scorewright.sinks import GroupedTable, KeyedTable, KeyRanges
from scorewright.sources.schemas import BIGINT, INT, OBSERVATION, extend_schema
from scorewright.storage import list_folder, materialize
from scorewright.streaming.follow import start_upsert_stream
from scorewright.streaming.scores import LiveScores
from scorewright.streaming.totals import (
    TOTALS,
    latest_times,
    newest_time,
    update_totals,
)

_STORED_OBSERVATION = extend_schema(OBSERVATION, metrics_id=INT, copies=BIGINT)


class _StoredObservations(LiveScores):
    """Stores the current observations and incrementally applies each batch's changes to the writers' totals.

    A batch reads only the partitions that contain its keys. A full table scan is needed only when all the
    timestamps in a writer's ``latest_times`` have been retracted.
    """

    def __init__(
        self, stream_df: DataFrame, folder: str, observations_table: KeyedTable
    ):
        table_paths = {
            f"{folder}/{name}" for name in list_folder(stream_df.sparkSession, folder)
        }
        if (
            f"{folder}/scores" in table_paths
            and observations_table.path not in table_paths
        ):
            raise ValueError(
                f"the state in {folder} has another layout; read the stream again into a new folder"
            )
        super().__init__(stream_df, folder, TOTALS)
        self._observations = observations_table

    def superseded(self) -> list[str]:
        return [*super().superseded(), *self._observations.superseded()]

    @abstractmethod
    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        """Return a batch's rows to upsert, with the data ``_replaced`` needs. Null ``copies`` marks a delete."""

    def _replaced(self, batch_id: int) -> DataFrame:
        """Return the observations that a batch replaced or retracted, as a materialized DataFrame."""
        return self._observations.replaced(batch_id)

    def _standing(self, versions_df: DataFrame) -> DataFrame:
        """Return current observations, including at least the rows of ``versions_df`` that are not superseded."""
        return self._observations.lookup(versions_df)

    def _follow(
        self, notify: Callable[[int], None], interval: timedelta | None
    ) -> StreamingQuery:
        def after_batch(batch_id: int) -> None:
            if batch_id not in self._scores.commits():
                self._scores.upsert(
                    self._revised_totals(batch_id),
                    batch_id,
                    delete=F.col("row_count") == 0,
                )
            notify(batch_id)

        is_retracted = F.col("copies").isNull()
        return start_upsert_stream(
            self._stream,
            self._observations,
            self._revisions,
            after_batch,
            interval,
            is_retracted,
        )

    def _revised_totals(self, batch_id: int) -> DataFrame:
        """Return the updated totals of writers whose observations were added or retracted in a batch."""
        retractions_df = self._replaced(batch_id).withColumn("copies", -F.col("copies"))
        changes_df = union_all(
            [self._observations.written(batch_id), retractions_df]
        ).filter("writer_id IS NOT NULL")
        changed_keys_df = materialize(changes_df.select(*SCORE_KEY).distinct())
        totals_df = materialize(
            update_totals(self._scores.lookup(changed_keys_df), changes_df)
        )

        refill_keys_df = totals_df.filter(
            newest_time().isNull() & (F.col("timed_count") > 0)
        ).select(*SCORE_KEY)
        if not refill_keys_df.isEmpty():
            refill_keys_df = broadcast_if_small(refill_keys_df)
            versions_df = materialize(
                self._observations.versions().join(
                    refill_keys_df, SCORE_KEY, "left_semi"
                )
            )
            current_df = self._standing(versions_df).join(
                refill_keys_df, SCORE_KEY, "left_semi"
            )
            refilled_times_df = latest_times(current_df).withColumnRenamed(
                "latest_times", "refilled"
            )
            totals_df = totals_df.join(refilled_times_df, SCORE_KEY, "left")
            totals_df = totals_df.withColumn(
                "latest_times", F.coalesce("refilled", "latest_times")
            )
        return totals_df.withColumn("date_observation", newest_time())


class RevisableScores(_StoredObservations):
    """Live scores where a later observation replaces the one with the same ``key``, even if the writer differs.

    ``extract_observations`` must return at most one observation per key for a batch. That observation replaces the
    stored one only if it is greater by ``sort_columns``, or unconditionally if there are no sort columns.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        extract_observations: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        sort_columns: Mapping[str, DataType] | None = None,
        ranges: KeyRanges | None = None,
    ):
        self._observe = extract_observations
        self._order = sort_columns or {}
        schema = extend_schema(_STORED_OBSERVATION, **self._order)
        key = [*key, "metrics_id"]
        super().__init__(
            stream_df,
            folder,
            KeyedTable(
                stream_df.sparkSession, f"{folder}/observations", schema, key, ranges
            ),
        )

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        return self._observations.newer(
            self._observe(batch_df).withColumn("copies", F.lit(1).cast("long")),
            self._order,
        )


class EvidenceScores(_StoredObservations):
    """Live scores with one observation per order, derived from rows that can span any number of batches.

    ``aggregate_evidence`` reduces a batch to one ``evidence`` struct per order, ``merge_evidence`` combines it with
    the stored struct, and ``add_observation`` adds the observation and its ``metrics_id``. The evidence is stored
    with the observation: keeping it in the state store would hold every order on the executors and disable adaptive
    query execution for all steps of a batch.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        aggregate_evidence: Callable[[DataFrame], DataFrame],
        merge_evidence: Callable[[Column, Column], Column],
        add_observation: Callable[[DataFrame], DataFrame],
    ):
        schema = extend_schema(
            _STORED_OBSERVATION,
            evidence=aggregate_evidence(stream_df)
            .schema["evidence"]
            .dataType.toNullable(),
        )
        super().__init__(
            stream_df,
            folder,
            KeyedTable(
                stream_df.sparkSession, f"{folder}/evidence", schema, ["order_id"]
            ),
        )
        self._gather = aggregate_evidence
        self._merge = merge_evidence
        self._observe = add_observation

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        table = self._observations
        new_evidence_df = materialize(self._gather(batch_df))
        joined_df = join_null_safe(
            new_evidence_df,
            table.as_stored(table.lookup(new_evidence_df)),
            table.key,
            "left",
        )
        merged_df = joined_df.withColumn(
            "evidence", self._merge(F.col("evidence"), F.col("stored.evidence"))
        )
        return self._observe(merged_df).withColumn("copies", F.lit(1))


class OrderVersionScores(_StoredObservations):
    """Live scores over a change feed of orders, using only the highest ``version`` seen for each order.

    ``extract_observations`` returns all observations for the given orders, across any metrics. A higher version
    replaces or retracts all of the order's previous observations. Duplicate, stale and null versions are ignored.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        extract_observations: Callable[[DataFrame], DataFrame],
        ranges: KeyRanges = KeyRanges("order_id"),
    ):
        schema = extend_schema(
            _STORED_OBSERVATION, edition=BIGINT, version=BIGINT, replaces=BIGINT
        )
        orders_table = GroupedTable(
            stream_df.sparkSession, f"{folder}/orders", schema, ["order_id"], ranges
        )
        super().__init__(stream_df, folder, orders_table)
        self._observe = extract_observations

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        """Build a new ``edition`` of each order whose version increased, without reading its earlier observations.

        An edition consists of its observations and one header row with a null ``metrics_id``, which records the
        ``version`` and the edition that it ``replaces``.
        """
        orders_df = batch_df.dropna(subset=["order_id", "version"])
        input_count = orders_df.count()
        stored_headers_df = self._heads(orders_df).selectExpr(
            "order_id", "version AS seen", "edition AS replaces"
        )
        if input_count <= MAX_BROADCAST_ROWS:
            stored_headers_df = stored_headers_df.join(
                F.broadcast(orders_df.select("order_id")), "order_id", "left_semi"
            )
        headers_df = materialize(
            union_all([orders_df.select("order_id", "version"), stored_headers_df])
            .groupBy("order_id")
            .agg(*(F.max(name).alias(name) for name in ("version", "seen", "replaces")))
            .filter("version IS NOT NULL AND (seen IS NULL OR version > seen)")
            .drop("seen")
        )

        # Shuffle full rows only if the batch mixes new versions with stale or duplicate ones.
        if not (updated_count := headers_df.count()):
            orders_df = orders_df.limit(0)
        elif updated_count < input_count:
            latest_df = orders_df.join(
                headers_df, ["order_id", "version"], "left_semi"
            ).select(*orders_df.columns)
            orders_df = materialize(keep_latest(latest_df, ["order_id"], ["version"]))
        edition = max(self._observations.commits(), default=-1) + 1
        return union_all([self._observe(orders_df), headers_df]).withColumns(
            {"edition": F.lit(edition), "copies": F.lit(1)}
        )

    def _replaced(self, batch_id: int) -> DataFrame:
        headers_df = self._observations.written(batch_id).filter("replaces IS NOT NULL")
        editions_df = headers_df.selectExpr("order_id", "replaces AS edition")
        previous_df = self._observations.versions(
            near=editions_df, as_of=batch_id - 1
        ).filter("writer_id IS NOT NULL")
        if editions_df.count() <= MAX_BROADCAST_ROWS:
            editions_df = F.broadcast(editions_df)
        return materialize(
            previous_df.join(editions_df, editions_df.columns, "left_semi").select(
                *_STORED_OBSERVATION.names
            )
        )

    def _standing(self, versions_df: DataFrame) -> DataFrame:
        headers_df = self._heads(versions_df).join(versions_df, "order_id", "left_semi")
        latest_editions_df = headers_df.groupBy("order_id").agg(
            F.max("edition").alias("edition")
        )
        return versions_df.join(
            latest_editions_df, latest_editions_df.columns, "left_semi"
        )

    def _heads(self, keys_df: DataFrame) -> DataFrame:
        return self._observations.versions(keys_df).filter("metrics_id IS NULL")
