"""Dry runs of the refresh on a scratch store. ``options`` (e.g. dates, minimum count) are passed to ``refresh``."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import MIN_OBS_COUNT, REFRESH_START, DateRange
from scorewright.jobs import refresh, refresh_summaries
from scorewright.metrics import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
    Metric,
)
from scorewright.metrics.events import EVENT_VALUE
from scorewright.plans import sql
from scorewright.plans.inputs import Data, clone_store, tables, create_scratch_store
from scorewright.sources.schemas import SCORE


def _refresh_store_copy(
    spark: SparkSession, data: Data, metric: Metric, **options: Any
) -> DataFrame:
    return refresh(
        tables(spark, data), clone_store(spark, data, [metric]), [metric], **options
    )


def _scores_with_appended_flag(observations_sql: str) -> str:
    return f"""
        SELECT fresh.*, {sql.has_changed("held", "fresh")} AS appended
        FROM ({sql.scores(observations_sql)}) AS fresh LEFT JOIN ({sql.CURRENT_VERSIONS}) AS held USING (metrics_id, writer_id)
    """


def refresh_customer_rating(
    spark: SparkSession, data: Data, **options: Any
) -> DataFrame:
    """Refresh customer ratings since 2017 on a copy of the history, flagging the appended scores."""
    return _refresh_store_copy(spark, data, CUSTOMER_RATING, **options)


REFRESH_CUSTOMER_RATING_SQL = _scores_with_appended_flag(sql.ratings("2017-01-01"))


def refresh_reassign_rate(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Refresh reassignment rates since 2017 on a copy of the history, flagging the appended scores."""
    return _refresh_store_copy(spark, data, REASSIGN_RATE, **options)


REFRESH_REASSIGN_RATE_SQL = _scores_with_appended_flag(sql.reassignments("2017-01-01"))


def refresh_cancel_rate(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Refresh cancellation rates since 2017 on a copy of the history, flagging the appended scores."""
    return _refresh_store_copy(spark, data, CANCEL_RATE, **options)


REFRESH_CANCEL_RATE_SQL = _scores_with_appended_flag(sql.cancellations("2017-01-01"))


def refresh_plagiarism_rate(
    spark: SparkSession, data: Data, **options: Any
) -> DataFrame:
    """Refresh plagiarism rates since 2017 on a copy of the history, flagging the appended scores."""
    return _refresh_store_copy(spark, data, PLAGIARISM_RATE, **options)


REFRESH_PLAGIARISM_RATE_SQL = _scores_with_appended_flag(sql.plagiarism("2017-01-01"))


def refresh_fine_rate(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """Refresh fine rates since 2017 on a copy of the history, flagging the appended scores."""
    return _refresh_store_copy(spark, data, FINE_RATE, **options)


REFRESH_FINE_RATE_SQL = _scores_with_appended_flag(sql.fines("2017-01-01"))


def refresh_successive_runs(
    spark: SparkSession, data: Data, first_end: datetime = datetime(2018, 10, 1)
) -> DataFrame:
    """Return the history after three refreshes: one up to ``first_end``, one on all data, and a no-op rerun."""
    sources = tables(spark, data)
    store = create_scratch_store(spark)
    for run_seq, end in enumerate((first_end, None, None), start=1):
        refresh(
            sources, store, dates=DateRange(end=end), allow_empty=True, run_seq=run_seq
        )
    return store.history().select(*SCORE.names, "run_seq")


_SCORES_OF_EACH_RUN = f"""
    SELECT *, 1::BIGINT AS run_seq FROM ({sql.scores(sql.observations(end="2018-10-01"))})
    UNION ALL
    SELECT *, unnest([2, 3]) FROM ({sql.scores(sql.OBSERVATIONS)})
"""
REFRESH_SUCCESSIVE_RUNS_SQL = sql.deduplicate_versions(_SCORES_OF_EACH_RUN, "run_seq")


def custom_metric_refresh(spark: SparkSession, data: Data, **options: Any) -> DataFrame:
    """The history after one refresh of a user-defined metric, the mean event value of the activity log."""
    store = create_scratch_store(spark)
    refresh(tables(spark, data), store, [EVENT_VALUE], **options)
    return store.history().select(*SCORE.names)


CUSTOM_METRIC_REFRESH_SQL = sql.scores(
    sql.events(6, "CASE WHEN isfinite(value) THEN value END")
)


def summary_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Return the summary table after upserting metrics 1 to 3 since 2018, then metrics 3 to 5 since 2017."""
    sources = tables(spark, data)
    store = create_scratch_store(spark)
    refresh_summaries(
        sources,
        store,
        [CUSTOMER_RATING, REASSIGN_RATE, CANCEL_RATE],
        DateRange(),
        MIN_OBS_COUNT,
    )
    refresh_summaries(
        sources,
        store,
        [CANCEL_RATE, PLAGIARISM_RATE, FINE_RATE],
        DateRange(REFRESH_START),
    )
    return store.summaries()


SUMMARY_UPSERT_SQL = f"""
    WITH earlier AS ({sql.summary(sql.union_all(sql.ratings(), sql.reassignments(), sql.cancellations()), 20)}),
    later AS (
        ({sql.summary(sql.cancellations("2017-01-01"), 10)})
        UNION ALL
        ({sql.summary(sql.union_all(sql.plagiarism("2017-01-01"), sql.fines("2017-01-01")), 50)})
    )
    FROM later UNION ALL FROM earlier ANTI JOIN later USING (metrics_id)
"""
