"""Reassignment rate: how often a writer is removed from an order rather than staying assigned until it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.times import is_before_day, timestamp_ntz_literal
from scorewright.metrics.orders import (
    has_price,
    has_writer,
    is_closed,
    is_customer_order,
)
from scorewright.operators.joins import union_all
from scorewright.sources import Sources


def extract_reassignments(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return a 1 per reassignment and a 0 per closed order, so a closed order reassigned twice yields 1, 1 and 0.

    Unlike the other built-in metrics, this one uses the exact start timestamp without truncating it to midnight.
    """
    return union_all(
        [removals(sources, dates, rules), extract_closed_orders(sources, dates, rules)]
    )


def removals(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return a 1, with its ``reason_id``, for each reassignment of a priced customer order that is not in progress."""
    orders = sources["work_orders"].filter(
        is_customer_order(rules)
        & has_price()
        & (F.col("state_id") != rules.in_progress_state)
    )
    reassigned_at = F.col("date_create")
    return (
        sources["reassignments"]
        .filter(
            (reassigned_at > timestamp_ntz_literal(dates.start))
            & is_before_day(reassigned_at, dates.end)
        )
        .join(orders.select("order_id"), "order_id")
        .selectExpr(
            "order_id",
            "writer_id",
            "date_create AS date_observation",
            "1D AS metrics_value",
            "reason_id",
        )
    )


def extract_closed_orders(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return a 0 for the final writer of each priced, closed customer order. ``dates.end`` is ignored."""
    is_eligible = (
        is_customer_order(rules) & has_price() & is_closed(rules) & has_writer()
    )
    return (
        sources["work_orders"]
        .filter(
            is_eligible & (F.col("order_date") > timestamp_ntz_literal(dates.start))
        )
        .selectExpr(
            "order_id",
            "writer_id",
            "date_state_change AS date_observation",
            "0D AS metrics_value",
        )
    )


def with_reason_name(df: DataFrame, sources: Sources) -> DataFrame:
    """Replace ``reason_id`` with ``reason``: the name as entered by staff, or null if the id is unknown."""
    reasons = sources["reasons"].selectExpr("id AS reason_id", "name AS reason")
    return df.join(reasons, "reason_id", "left").drop("reason_id")
