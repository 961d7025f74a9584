"""Streaming versions of the built-in metrics. They reuse the batch extraction logic, so the scores are identical.

Static tables are re-read from ``sources`` for every micro-batch, and must already contain the matching rows when a
streamed row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.config import DateRange, Rules
from scorewright.metrics import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
)
from scorewright.metrics.builtin import builtin_metrics
from scorewright.metrics.cancellations import extract_cancellations
from scorewright.metrics.definition import observe_all
from scorewright.metrics.fines import (
    fine_evidence,
    merge_fine_evidence,
    union_orders_and_fines,
    with_fine_observation,
)
from scorewright.metrics.plagiarism import (
    CHECK_KEY,
    CHECK_SORT_COLUMNS,
    extract_plagiarism,
)
from scorewright.metrics.ratings import RATING_KEY, RATING_SORT_COLUMNS, extract_ratings
from scorewright.metrics.reassignments import extract_closed_orders, removals
from scorewright.operators.joins import union_all
from scorewright.sources import Sources
from scorewright.streaming.batches import with_batch
from scorewright.streaming.revisions import (
    EvidenceScores,
    OrderVersionScores,
    RevisableScores,
)
from scorewright.streaming.scores import AccumulatingScores, JoinedScores, LiveScores

# Metrics determined by an order's own state and writer.
ORDER_METRICS = ("reassign_rate", "cancel_rate", "fine_rate")


def live_customer_rating(
    sources: Sources,
    folder: str,
    ratings: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live customer ratings from a stream in which an order's latest rating replaces earlier ones."""

    def extract_observations(batch_df: DataFrame) -> DataFrame:
        observations_df = extract_ratings(
            with_batch(sources, "ratings", batch_df), dates, rules
        )
        return CUSTOMER_RATING.label(observations_df, *RATING_SORT_COLUMNS)

    return RevisableScores(
        ratings, folder, extract_observations, RATING_KEY, RATING_SORT_COLUMNS
    )


def live_reassign_rate(
    sources: Sources,
    folder: str,
    reassignments: DataFrame,
    work_orders: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live reassignment rates from two streams. Reassignments are joined to the full static orders table."""
    closed_orders_df = extract_closed_orders(
        sources.with_tables(work_orders=work_orders), dates, rules
    )

    def extract_observations(batch_df: DataFrame) -> DataFrame:
        removals_df = removals(
            with_batch(
                sources, "reassignments", batch_df.filter("metrics_value IS NULL")
            ),
            dates,
            rules,
        )
        return REASSIGN_RATE.label(
            union_all([removals_df, batch_df.filter("metrics_value IS NOT NULL")])
        )

    # Closed orders are already observations; reassignments have a null metrics_value until they are joined.
    return JoinedScores(
        union_all([reassignments, closed_orders_df]), folder, extract_observations
    )


def live_cancel_rate(
    sources: Sources,
    folder: str,
    work_orders: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live cancellation rates. Each closed order must arrive only once; otherwise use ``live_order_scores``."""
    observations_df = extract_cancellations(
        sources.with_tables(work_orders=work_orders), dates, rules
    )
    return AccumulatingScores(CANCEL_RATE.label(observations_df), folder)


def live_plagiarism_rate(
    sources: Sources,
    folder: str,
    reports: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live plagiarism rates from a stream of check results, in which a recheck can replace an earlier result."""

    def extract_observations(batch_df: DataFrame) -> DataFrame:
        observations_df = extract_plagiarism(
            with_batch(sources, "reports", batch_df), dates, rules
        )
        return PLAGIARISM_RATE.label(observations_df, *CHECK_SORT_COLUMNS)

    return RevisableScores(
        reports, folder, extract_observations, CHECK_KEY, CHECK_SORT_COLUMNS
    )


def live_fine_rate(
    sources: Sources,
    folder: str,
    work_orders: DataFrame,
    balance_transactions: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live fine rates from order and ledger streams. A fine may arrive before its order or long after it."""
    stream_sources = sources.with_tables(
        work_orders=work_orders, balance_transactions=balance_transactions
    )

    def add_observation(orders_df: DataFrame) -> DataFrame:
        return FINE_RATE.label(with_fine_observation(orders_df), *orders_df.columns)

    return EvidenceScores(
        union_orders_and_fines(stream_sources, dates, rules),
        folder,
        fine_evidence,
        merge_fine_evidence,
        add_observation,
    )


def live_order_scores(
    sources: Sources,
    folder: str,
    order_versions: DataFrame,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> LiveScores:
    """Build live ``ORDER_METRICS`` from a change feed in which orders may be reopened, reassigned or duplicated."""
    metrics = [builtin_metrics(rules)[name] for name in ORDER_METRICS]

    def extract_observations(orders_df: DataFrame) -> DataFrame:
        return observe_all(
            with_batch(sources, "work_orders", orders_df.drop("version")),
            metrics,
            dates,
        )

    return OrderVersionScores(order_versions, folder, extract_observations)
