"""Order filter predicates shared by the metrics. Rows with a null in a checked column are filtered out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.times import is_before_day, day_start_literal


def is_not_test() -> Column:
    return F.expr("test_order = 0")


def is_on_public_site(rules: Rules) -> Column:
    return F.col("site_id") != rules.internal_site


def is_customer_order(rules: Rules) -> Column:
    """Match customer orders, excluding test orders and those placed on the internal site."""
    return is_not_test() & is_on_public_site(rules)


def is_closed(rules: Rules) -> Column:
    """Match completed or cancelled orders."""
    return F.col("state_id").isin(*rules.closed_states)


def is_paid() -> Column:
    """Match orders flagged as paid. The cancellation and fine metrics use this as their payment check."""
    return F.expr("is_paid_order = 1")


def has_price() -> Column:
    """Match orders with a positive total. The reassignment metric uses this as its payment check."""
    return F.expr("order_total_usd > 0")


def has_writer() -> Column:
    return F.expr("writer_id IS NOT NULL")


def is_placed_within(dates: DateRange) -> Column:
    """Match orders placed between 00:00 on the start day and 00:00 on the end day, both exclusive."""
    order_date = F.col("order_date")
    return (order_date > day_start_literal(dates.start)) & is_before_day(
        order_date, dates.end
    )


def is_concluded(dates: DateRange, rules: Rules) -> Column:
    """Match paid, closed customer orders placed within the date range."""
    return (
        is_customer_order(rules)
        & is_paid()
        & is_closed(rules)
        & is_placed_within(dates)
    )
