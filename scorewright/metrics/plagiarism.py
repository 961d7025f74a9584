"""Plagiarism rate: the share of a writer's orders that failed their latest plagiarism check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.numeric import indicator
from scorewright.functions.times import is_before_day, day_start_literal
from scorewright.metrics.orders import is_customer_order
from scorewright.operators.joins import lookup
from scorewright.operators.latest import keep_latest
from scorewright.sources import Sources
from scorewright.sources.schemas import BIGINT, DOUBLE, TIME

# Deduplication key and sort columns for selecting the latest check per order and uploader.
CHECK_KEY = ("order_id", "writer_id")
CHECK_SORT_COLUMNS = {
    "date_observation": TIME,
    "revision_id": BIGINT,
    "external_percent": DOUBLE,
}


def extract_plagiarism(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return one observation per order and uploader: 1 if the latest check of a complete draft failed, else 0."""
    checks = get_complete_draft_checks(sources, dates, rules).select(
        *CHECK_KEY, *CHECK_SORT_COLUMNS
    )
    return keep_latest(checks, CHECK_KEY, CHECK_SORT_COLUMNS).withColumn(
        "metrics_value", plagiarism_indicator(rules)
    )


def plagiarism_indicator(rules: Rules) -> Column:
    """Return 1 if ``external_percent`` is at or above the plagiarism threshold, else 0."""
    return indicator(F.col("external_percent") >= rules.plagiarism_percent)


def get_complete_draft_checks(
    sources: Sources, dates: DateRange, rules: Rules
) -> DataFrame:
    """Return all check results for drafts that meet the completeness threshold, with their ``completeness``.

    Completeness is the ratio of draft length to ordered length, using the order's product with the highest ratio.
    Customer orders are included regardless of state or payment, from 00:00 on the start day inclusive.
    """
    order_date = F.col("order_date")
    orders = sources["work_orders"].filter(
        is_customer_order(rules)
        & (order_date >= day_start_literal(dates.start))
        & is_before_day(order_date, dates.end)
    )
    page_counts = _get_shortest_products(sources).join(
        orders.select("order_id"), "order_id", "left_semi"
    )

    drafts = lookup(sources["revisions"], page_counts, "order_id").selectExpr(
        "id AS revision_id",
        "order_id",
        "upload_user_id AS writer_id",
        f"words_count / (IF(words_count < 0, negative_pages, pages) * {rules.words_per_page:d}D) AS completeness",
    )
    reports = sources["reports"].filter("external_percent IS NOT NULL")
    return reports.withColumnRenamed("updated_at", "date_observation").join(
        drafts.filter(F.col("completeness") >= rules.min_completeness), "revision_id"
    )


def _get_shortest_products(sources: Sources) -> DataFrame:
    """Aggregate products to one row per order to avoid a many-to-many join with drafts.

    Only the page count closest to zero matters. Negative page counts are aggregated separately because
    they give a positive completeness only when the word count is also negative.
    """
    return (
        sources["products"]
        .filter("pages <> 0")
        .groupBy("order_id")
        .agg(
            F.expr("min(pages) FILTER (WHERE pages > 0) AS pages"),
            F.expr("max(pages) FILTER (WHERE pages < 0) AS negative_pages"),
        )
    )
