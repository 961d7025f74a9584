"""Score breakdowns by order, reason, amount and threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.literals import (
    create_literal_df,
    explode_values,
    build_struct,
)
from scorewright.functions.numeric import zero_if_null, safe_divide
from scorewright.metrics import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
)
from scorewright.metrics.orders import has_writer
from scorewright.metrics.plagiarism import (
    CHECK_KEY,
    CHECK_SORT_COLUMNS,
    get_complete_draft_checks,
)
from scorewright.metrics.reassignments import removals, with_reason_name
from scorewright.scoring.scores import when_metric
from scorewright.sources import Sources


def observations_by_order(observations: DataFrame) -> DataFrame:
    """Pivot the built-in metrics to one row per order, with null where a metric has no observations."""
    rating = when_metric(CUSTOMER_RATING, "metrics_value")
    per_writer = (
        observations.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "writer_id")
        .agg(
            F.sum(rating).alias("stars"),
            F.count(rating).alias("ratings"),
            F.sum(when_metric(REASSIGN_RATE, "metrics_value")).alias("reassignments"),
            F.max(when_metric(CANCEL_RATE, "metrics_value")).alias("cancelled"),
            F.max(when_metric(PLAGIARISM_RATE, "metrics_value")).alias("plagiarised"),
            F.sum(when_metric(FINE_RATE, "metrics_value")).alias("fines"),
        )
    )
    return per_writer.groupBy("order_id").agg(
        safe_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        F.sum("reassignments").cast("long").alias("reassignments"),
        (F.max("cancelled") == 1).alias("cancelled"),
        (F.max("plagiarised") == 1).alias("plagiarised"),
        F.sum("fines").cast("long").alias("fines"),
        F.count("writer_id").alias("writers_involved"),
    )


def reassignment_reasons(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return the reassignment count, share of the writer's total and latest timestamp per writer and reason.

    Reason names are trimmed and lowercased before grouping; null or blank names become 'unknown'.
    """
    per_reason_id = (
        removals(sources, dates, rules)
        .filter(has_writer())
        .groupBy("writer_id", "reason_id")
        .agg(
            F.count("*").alias("reassignments"),
            F.max("date_observation").alias("last_reassigned"),
        )
    )
    reason_name = F.coalesce(
        F.nullif(F.lower(F.trim("reason")), F.lit("")), F.lit("unknown")
    )
    share = F.col("reassignments") / F.sum("reassignments").over(
        Window.partitionBy("writer_id")
    )
    return (
        with_reason_name(per_reason_id, sources)
        .groupBy("writer_id", reason_name.alias("reason"))
        .agg(
            F.sum("reassignments").alias("reassignments"),
            F.max("last_reassigned").alias("last_reassigned"),
        )
        .select(
            "writer_id",
            "reason",
            "reassignments",
            share.alias("share"),
            "last_reassigned",
        )
    )


def reassignments_by_volume(
    observations: DataFrame, lower_bounds: Sequence[int]
) -> DataFrame:
    """Compute reassignment rates for writers bucketed by closed order count, with lower bound ``min_closed_orders``."""
    reassigned = F.col("reassignments")
    closed = F.col("closed_orders")
    per_writer = (
        observations.filter(has_writer())
        .groupBy("writer_id")
        .agg(
            F.count_if(F.col("metrics_value") == 1).alias("reassignments"),
            F.count_if(F.col("metrics_value") == 0).alias("closed_orders"),
        )
    )
    bucket = F.coalesce(
        *(
            F.when(closed >= bound, bound)
            for bound in sorted(lower_bounds, reverse=True)
        ),
        F.lit(0),
    )
    return per_writer.groupBy(bucket.alias("min_closed_orders")).agg(
        F.count("*").alias("writers"),
        F.sum(reassigned).alias("reassignments"),
        F.sum(closed).alias("closed_orders"),
        F.avg(reassigned / (reassigned + closed)).alias("mean_rate"),
        (F.sum(reassigned) / F.sum(reassigned + closed)).alias("pooled_rate"),
    )


def fine_to_pay_ratios(fines: DataFrame) -> DataFrame:
    """Compute total fines and pay in USD, and the fine-to-pay ratio, for each writer in the fine extract."""
    fine_usd = F.col("total_fine_usd")
    pay_usd = F.col("total_pay_usd")
    totals = fines.groupBy("writer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("metrics_value") > 0).alias("fined_orders"),
        zero_if_null(F.sum(fine_usd)).cast("decimal(38,2)").alias("total_fine_usd"),
        zero_if_null(F.sum("writer_total"))
        .cast("decimal(38,2)")
        .alias("total_pay_usd"),
    )
    return totals.withColumn(
        "fine_share",
        F.when(pay_usd > 0, fine_usd.cast("double") / pay_usd.cast("double")),
    )


def sweep_plagiarism_settings(
    sources: Sources,
    complete_percents: Sequence[int],
    threshold_percents: Sequence[int],
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
) -> DataFrame:
    """Compute plagiarism totals for every combination of minimum completeness and match threshold.

    The tables are joined once at the lowest minimum completeness, then each setting selects its own latest check.
    """
    setting_key = ["min_complete_percent", "threshold_percent"]
    checks = get_complete_draft_checks(
        sources, dates, replace(rules, min_completeness=min(complete_percents) / 100)
    )

    def get_latest_check(min_percent: int) -> Column:
        latest = F.max(
            F.when(
                F.col("completeness") >= min_percent / 100,
                F.struct(*CHECK_SORT_COLUMNS),
            )
        )
        return build_struct(
            min_complete_percent=min_percent,
            external_percent=latest["external_percent"],
        )

    totals = (
        checks.filter(has_writer())
        .groupBy(*CHECK_KEY)
        .agg(F.array(*map(get_latest_check, complete_percents)).alias("verdicts"))
        .select("writer_id", F.inline("verdicts"))
        .withColumn("threshold_percent", explode_values(threshold_percents))
        .groupBy(*setting_key, "writer_id")
        .agg(
            F.count("external_percent").alias("observations"),
            F.count_if(F.col("external_percent") >= F.col("threshold_percent")).alias(
                "flagged"
            ),
        )
        .groupBy(*setting_key)
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("flagged").alias("flagged"),
            F.count_if(F.col("flagged") > 0).alias("flagged_writers"),
        )
    )
    settings = create_literal_df(
        checks.sparkSession,
        [{"min_complete_percent": pct} for pct in complete_percents],
    )
    return (
        settings.withColumn("threshold_percent", explode_values(threshold_percents))
        .join(totals, setting_key, "left")
        .fillna(0)
        .withColumn("rate", safe_divide("flagged", "observations"))
    )
