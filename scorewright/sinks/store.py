"""Stores for the two result tables: an append-only score history and a summary with one row per metric."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.functions.numeric import finite_or_null
from scorewright.metrics import Metric
from scorewright.operators.joins import union_all
from scorewright.operators.latest import keep_latest
from scorewright.scoring import SCORE_KEY, current_versions
from scorewright.session import shuffle_partitions
from scorewright.sinks.commits import Commits, NothingToCommit
from scorewright.sources import Database
from scorewright.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SCORE,
    STRING,
    SUMMARY,
    TIME,
    VERSION,
    conform_to_schema,
    empty,
    extend_schema,
    table,
)
from scorewright.storage import read_text_file, write_text_file

# Identifies the replay snapshot that produced a version. Both are null for versions written by a refresh or a stream.
_PROVENANCE = {"snapshot_no": BIGINT, "cutoff": TIME}
_RUN_KEY = "_run_key"
_RUN = table(last_id=BIGINT, run_key=STRING)


class ResultStore(ABC):
    """Storage interface for job results. Each write succeeds in full or raises; only one job may write at a time."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return every stored version of every score."""

    @abstractmethod
    def summaries(self) -> DataFrame:
        """Return the stored summary of each metric."""

    @abstractmethod
    def append_scores(
        self,
        scores_df: DataFrame,
        run_key: uuid.UUID | None = None,
        run_seq: int | None = None,
    ) -> None:
        """Append scores as the latest versions. Multiple versions for one writer need a ``snapshot_no`` to order them.

        Empty input is a no-op. ``run_key`` is committed atomically with the scores, for use by ``was_last_run``.
        Stores that number their runs use ``run_seq`` if given, otherwise the next number. A restarted run with
        nothing left to append may reuse its number.
        """

    @abstractmethod
    def was_last_run(self, run_key: uuid.UUID, metrics: Sequence[Metric]) -> bool:
        """Return whether the latest version across the given metrics was appended with ``run_key``."""

    @abstractmethod
    def recent_history_of(self, metrics: Sequence[Metric]) -> DataFrame:
        """Return a subset of the given metrics' history that includes each writer's current version."""

    @abstractmethod
    def upsert_summaries(self, summaries_df: DataFrame) -> None:
        """Upsert summaries by ``metrics_id``, leaving other metrics unchanged."""

    def history_of(self, metrics: Sequence[Metric]) -> DataFrame:
        """Return the stored versions of the given metrics without scanning other metrics."""
        return self.history().filter(_metric_filter(metrics))

    def latest_observations(self, metrics: Sequence[Metric]) -> DataFrame:
        """Return the latest ``date_observation`` across all versions for each ``metrics_id``."""
        return (
            self.history_of(metrics)
            .groupBy("metrics_id")
            .agg(F.max("date_observation").alias("date_observation"))
        )

    def summary_of(self, metric: Metric) -> Row | None:
        """Return the metric's stored summary, or None if it has none."""
        return self.summaries().filter(F.col("metrics_id") == metric.metrics_id).first()


class ParquetStore(ResultStore):
    """A result store backed by a directory of Parquet tables.

    ``history/`` is a plain Parquet table partitioned by ``run_seq`` and ``metrics_id``. Each non-empty append adds
    one run. ``summary/`` holds full snapshots of the summary table, of which the highest ``edition`` is current.
    Every ``digest_after`` runs, the current versions are compacted into ``digest/``, so that comparing new scores
    with stored ones does not slow down as the history grows.
    """

    def __init__(self, spark: SparkSession, path: str, digest_after: int = 16):
        self._spark = spark
        self._runs = Commits(
            spark,
            f"{path}/history",
            extend_schema(VERSION, **_PROVENANCE),
            "run_seq",
            ["metrics_id"],
        )
        self._editions = Commits(spark, f"{path}/summary", SUMMARY, "edition")
        self._digests = Commits(
            spark, f"{path}/digest", VERSION, "run_seq", ["metrics_id"]
        )
        self._digest_after = digest_after

    def history(self) -> DataFrame:
        return self._runs.read()

    def summaries(self) -> DataFrame:
        return self._editions.newest()

    def recent_history_of(self, metrics: Sequence[Metric]) -> DataFrame:
        return self._recent_history().filter(_metric_filter(metrics))

    def history_feed(self) -> DataFrame:
        """Read all existing and future runs as a stream. The history must not be empty."""
        return self._runs.feed()

    def import_history(self, versions_df: DataFrame) -> None:
        """Bootstrap an empty store from an existing history, importing it as run 0 and preserving its ids."""
        if self._runs.numbers():
            raise ValueError(f"{self._runs.path} already holds a history")
        self._runs.write(_with_provenance(versions_df), 0)

    def append_scores(
        self,
        scores_df: DataFrame,
        run_key: uuid.UUID | None = None,
        run_seq: int | None = None,
    ) -> None:
        def prepare_commit(staging_dir: str) -> None:
            if not self._runs.partitions(staging_dir):
                raise NothingToCommit
            if run_key:
                write_text_file(self._spark, f"{staging_dir}/{_RUN_KEY}", run_key.hex)

        if (
            run_seq is not None
            and run_seq in self._runs.numbers()
            and scores_df.isEmpty()
        ):
            return
        run = self._runs.write(
            assign_version_ids(scores_df, self._greatest_id()), run_seq, prepare_commit
        )
        if run and len(self._runs_after_digest()) >= self._digest_after:
            self._digests.write(current_versions(self._recent_history()), run)

    def was_last_run(self, run_key: uuid.UUID, metrics: Sequence[Metric]) -> bool:
        for run_dir in map(self._runs.folder, reversed(self._runs.numbers())):
            if self._runs.partitions(run_dir).intersection(_metric_ids(metrics)):
                return (
                    read_text_file(self._spark, f"{run_dir}/{_RUN_KEY}") == run_key.hex
                )
        return False

    def upsert_summaries(self, summaries_df: DataFrame) -> None:
        editions = self._editions.numbers()
        next_edition = max(editions, default=0) + 1
        incoming_df = _nullify_non_finite(
            conform_to_schema(summaries_df, SUMMARY, "the summaries")
        ).withColumn("edition", F.lit(next_edition))
        combined_df = self._editions.read(editions[-1:]).unionByName(incoming_df)
        self._editions.write(
            keep_latest(combined_df, ["metrics_id"], ["edition"]), next_edition
        )

    def _recent_history(self) -> DataFrame:
        """Return the union of the latest compacted snapshot (digest), if any, and all later runs."""
        latest_digest = self._digests.numbers()[-1:]
        runs_df = self._runs.read(self._runs_after_digest())
        return (
            union_all([self._digests.read(latest_digest), runs_df])
            if latest_digest
            else runs_df
        ).select(*VERSION.names)

    def _runs_after_digest(self) -> list[int]:
        last_compacted_run = max(self._digests.numbers(), default=-1)
        return [run for run in self._runs.numbers() if run > last_compacted_run]

    def _greatest_id(self) -> int:
        """Return the maximum version id. Ids increase across runs, so only the latest non-empty run is read."""
        for run in reversed(self._runs.numbers()):
            if self._runs.partitions(self._runs.folder(run)):
                return self._runs.read([run]).agg(F.max("id")).first()[0]
        return 0


class DatabaseStore(ResultStore):
    """A result store backed by two SQL tables with the ``VERSION`` and ``SUMMARY`` schemas.

    Executors load a staging table in parallel, and a single transaction copies it into the target table, removing
    duplicates left by tasks retried after committing. ``snapshot_no`` and ``cutoff`` are stored if the history
    table has those columns. Run keys are stored in a third table, ``<history>_runs``, created on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        history_table: str = "score_history",
        summary_table: str = "metric_summary",
    ):
        self._spark = spark
        self._database = database
        self._history_table = history_table
        self._summary_table = summary_table
        self._runs_table = f"{history_table}_runs"

    def create_tables(self) -> None:
        """Create any missing result tables. A new history table gets a unique index on ``id``."""
        history_table = self._history_table
        if not self._database.has_table(self._spark, history_table):
            self._database.write(
                empty(self._spark, extend_schema(VERSION, **_PROVENANCE)), history_table
            )
            index_sql = f"CREATE UNIQUE INDEX {history_table.rpartition('.')[2]}_id ON {history_table} ({self._columns('id')})"
            self._database.execute(self._spark, index_sql)
        self._database.write(
            empty(self._spark, SUMMARY), self._summary_table, mode="ignore"
        )

    def history(self) -> DataFrame:
        return self._database.read(
            self._spark, self._history_table, self._history_schema()
        )

    def summaries(self) -> DataFrame:
        return self._database.read(self._spark, self._summary_table, SUMMARY)

    def recent_history_of(self, metrics: Sequence[Metric]) -> DataFrame:
        """Return only the current versions, pushing the deduplication down to the database."""
        id_col = self._columns("id")
        latest_ids_sql = f"SELECT MAX({id_col}) AS newest {self._versions_of(metrics)} GROUP BY {self._columns(*SCORE_KEY)}"
        join_clause = f"({latest_ids_sql}) writers JOIN {self._history_table} ON {id_col} = newest"
        subquery = (
            f"(SELECT {self._columns(*VERSION.names)} FROM {join_clause}) versions"
        )
        bounds = self._database.key_range(self._spark, self._history_table, "id")
        return self._database.read(self._spark, subquery, VERSION, bounds)

    def latest_observations(self, metrics: Sequence[Metric]) -> DataFrame:
        metric_col = self._columns("metrics_id")
        time_col = self._columns("date_observation")
        subquery = f"(SELECT {metric_col}, MAX({time_col}) AS {time_col} {self._versions_of(metrics)} GROUP BY {metric_col}) latest"
        return self._database.read(
            self._spark,
            subquery,
            table(metrics_id=INT, date_observation=TIME),
            bounds=(0, 0),
        )

    def append_scores(
        self,
        scores_df: DataFrame,
        run_key: uuid.UUID | None = None,
        run_seq: int | None = None,
    ) -> None:
        max_id = self._database.key_range(self._spark, self._history_table, "id")[1]
        versions_df = assign_version_ids(
            scores_df, max_id, self._database.connections
        ).select(*self._history_schema().names)
        with self._staged(versions_df, self._history_table) as (
            staging_table,
            key_col,
            insert_sql,
        ):
            statements = [insert_sql]
            if run_key:
                self._database.write(
                    empty(self._spark, _RUN), self._runs_table, mode="ignore"
                )
                select_run_sql = f"SELECT MAX({key_col}), '{run_key.hex}' FROM {staging_table} HAVING COUNT(*) > 0"
                statements.append(f"INSERT INTO {self._runs_table} {select_run_sql}")
            self._database.execute(self._spark, *statements)

    def was_last_run(self, run_key: uuid.UUID, metrics: Sequence[Metric]) -> bool:
        if not self._database.has_table(self._spark, self._runs_table):
            return False
        subquery = (
            f"(SELECT {self._columns('id')} {self._versions_of(metrics)}) versions"
        )
        max_id = self._database.key_range(self._spark, subquery, "id")[1]
        runs_df = self._database.read(self._spark, self._runs_table, _RUN)
        return not runs_df.filter(
            (F.col("last_id") == max_id) & (F.col("run_key") == run_key.hex)
        ).isEmpty()

    def upsert_summaries(self, summaries_df: DataFrame) -> None:
        summaries_df = _nullify_non_finite(
            conform_to_schema(summaries_df, SUMMARY, "the summaries")
        )
        with self._staged(summaries_df, self._summary_table) as (
            staging_table,
            key_col,
            insert_sql,
        ):
            delete_sql = f"DELETE FROM {self._summary_table} WHERE {key_col} IN (SELECT {key_col} FROM {staging_table})"
            self._database.execute(self._spark, delete_sql, insert_sql)

    def _history_schema(self) -> StructType:
        existing_cols = self._database.spellings(self._spark, self._history_table)
        return extend_schema(
            VERSION,
            **{
                name: data_type
                for name, data_type in _PROVENANCE.items()
                if name in existing_cols
            },
        )

    def _columns(self, *names: str) -> str:
        """Format history table columns as a comma-separated list, quoted for the database's SQL dialect."""
        resolved_names = self._database.column_names(
            self._spark, self._history_table, list(names)
        )
        return ", ".join(self._database.quoted(self._spark, resolved_names))

    def _versions_of(self, metrics: Sequence[Metric]) -> str:
        ids = ", ".join(f"{metric_id:d}" for metric_id in _metric_ids(metrics))
        return (
            f"FROM {self._history_table} WHERE {self._columns('metrics_id')} IN ({ids})"
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, target_table: str
    ) -> Iterator[tuple[str, str, str]]:
        """Write ``df`` to a temporary staging table. Yield its name, quoted first column and INSERT for the target."""
        staging_table = f"{target_table}_{uuid.uuid4().hex[:12]}"
        resolved_names = self._database.column_names(
            self._spark, target_table, df.columns
        )
        quoted_names = self._database.quoted(self._spark, resolved_names)
        column_list = ", ".join(quoted_names)
        self._database.write(df.toDF(*resolved_names).limit(0), staging_table)
        try:
            self._database.write(df.toDF(*resolved_names), staging_table, mode="append")
            yield staging_table, quoted_names[
                0
            ], f"INSERT INTO {target_table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging_table}"
        finally:
            self._database.execute(self._spark, f"DROP TABLE {staging_table}")


def _metric_ids(metrics: Sequence[Metric]) -> list[int]:
    return [metric.metrics_id for metric in metrics]


def _metric_filter(metrics: Sequence[Metric]) -> Column:
    return F.col("metrics_id").isin(_metric_ids(metrics))


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, which represents an undefined value in the result tables."""
    return df.withColumns(
        {
            field.name: finite_or_null(F.col(field.name))
            for field in df.schema
            if field.dataType == DOUBLE
        }
    )


def _with_provenance(df: DataFrame) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _PROVENANCE.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def assign_version_ids(
    scores_df: DataFrame, max_id: int, num_partitions: int | None = None
) -> DataFrame:
    """Assign unique ids above ``max_id`` that increase with each writer's ``snapshot_no``.

    Each partition numbers its sorted rows with a stride of the partition count, so tasks need no coordination and
    retries produce the same ids. Replay output is already partitioned this way and is not shuffled again.
    Setting ``num_partitions`` forces that shuffle but leaves fewer gaps between ids.
    """
    scores_df = _nullify_non_finite(
        conform_to_schema(
            _with_provenance(scores_df),
            extend_schema(SCORE, **_PROVENANCE),
            "the scores",
        )
    )
    partitioned_df = (
        scores_df.repartition(num_partitions, *SCORE_KEY)
        if num_partitions
        else scores_df.repartition(*SCORE_KEY)
    )
    # The lower 33 bits of monotonically_increasing_id() hold the row's index within its partition.
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    id_offset = (
        row_index * (num_partitions or shuffle_partitions(scores_df.sparkSession))
        + F.spark_partition_id()
    )
    return partitioned_df.sortWithinPartitions(*SCORE_KEY, "snapshot_no").withColumn(
        "id", id_offset + (max_id + 1)
    )
