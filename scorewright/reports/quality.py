"""Data quality checks on the source tables and extracts: missing data, excluded rows and exclusion reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.literals import create_literal_df, build_struct
from scorewright.functions.numeric import is_false_or_null, zero_if_null
from scorewright.metrics import DateRanges, Metric, observe_all, orders
from scorewright.metrics.ratings import (
    get_ratings_in_range,
    get_unrated_role_users,
    get_writer_accounts,
)
from scorewright.operators.joins import union_all
from scorewright.sources import Sources

# Foreign keys used by the extracts: target table -> the columns that reference its primary key (its first column).
FOREIGN_KEYS = {
    "work_orders": (
        "rating_orders.order_id",
        "reassignments.order_id",
        "products.order_id",
        "revisions.order_id",
        "balance_transactions.order_id",
    ),
    "site_users": (
        "work_orders.writer_id",
        "ratings.receiver_id",
        "user_roles.user_id",
        "reassignments.writer_id",
        "revisions.upload_user_id",
        "balance_transactions.user_id",
    ),
    "ratings": ("rating_orders.rating_id",),
    "revisions": ("reports.revision_id",),
    "reasons": ("reassignments.reason_id",),
}


def extract_quality(
    sources: Sources, metrics: Sequence[Metric], dates: DateRanges = DateRange()
) -> DataFrame:
    """Count nulls and duplicates in the input to scoring and replay, with one row per metric even if it is empty."""
    observations = observe_all(sources, metrics, dates)
    row_count = F.col("count")

    def count_nulls(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNull(), row_count))

    stats = (
        observations.groupBy(*observations.columns)
        .count()
        .groupBy("metrics_id")
        .agg(
            F.sum(row_count).alias("observations"),
            count_nulls("writer_id").alias("null_writers"),
            count_nulls("order_id").alias("null_orders"),
            count_nulls("date_observation").alias("null_times"),
            count_nulls("metrics_value").alias("null_values"),
            F.sum(row_count - 1).alias("repeated_rows"),
            F.min("date_observation").alias("first_observation"),
            F.max("date_observation").alias("last_observation"),
            (F.count("writer_id") > 0).alias("scorable"),
        )
    )
    all_metrics = create_literal_df(
        stats.sparkSession, [{"metrics_id": metric.metrics_id} for metric in metrics]
    )
    return all_metrics.join(stats, "metrics_id", "left").fillna(0).fillna(False)


def rating_coverage(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return each writer account's rating count and status: 'eligible' or its first exclusion reason."""
    status = _first_failure(
        {
            "test_user": F.col("is_test_user") == 0,
            "excluded_role": F.col("is_unrated").isNull(),
            "inactive": F.col("is_active") == 1,
        },
        "eligible",
    )
    return (
        get_writer_accounts(sources, rules)
        .join(
            get_unrated_role_users(sources, rules).withColumn(
                "is_unrated", F.lit(True)
            ),
            "writer_id",
            "left",
        )
        .join(
            get_ratings_in_range(sources, dates).groupBy("writer_id").count(),
            "writer_id",
            "left",
        )
        .select(
            "writer_id",
            status.alias("status"),
            zero_if_null("count").alias("ratings_received"),
        )
    )


def cancellation_funnel(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Aggregate orders by site and ``outcome``: 'scored', or the first rule excluding them from the cancellation rate.

    ``paid_conflicts`` counts the orders whose paid flag and price disagree, which the metrics treat differently.
    """
    outcome = _first_failure(
        {
            "out_of_range": orders.is_placed_within(dates),
            "test_order": orders.is_not_test(),
            "excluded_site": orders.is_on_public_site(rules),
            "not_closed": orders.is_closed(rules),
            "unpaid": orders.is_paid(),
            "no_writer": orders.has_writer(),
        },
        "scored",
    )
    return (
        sources["work_orders"]
        .groupBy("site_id", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("order_count"),
            zero_if_null(F.sum("order_total_usd")).alias("total_usd"),
            F.count_if(
                is_false_or_null(orders.is_paid())
                != is_false_or_null(orders.has_price())
            ).alias("paid_conflicts"),
        )
    )


def audit_foreign_keys(
    sources: Sources, foreign_keys: Mapping[str, Sequence[str]] = FOREIGN_KEYS
) -> DataFrame:
    """Count rows, null references, dangling references and the maximum rows per value for each foreign key."""
    return union_all(
        _audit_target(sources, target_table, columns)
        for target_table, columns in foreign_keys.items()
    )


def _audit_target(
    sources: Sources, target_table: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Audit all foreign keys to one table in a single aggregation with its primary keys, to avoid skewed joins."""
    columns = [
        (target_table, sources[target_table].columns[0]),
        *(fk.split(".") for fk in foreign_keys),
    ]
    keys = union_all(
        sources[table].selectExpr(f"{column} AS key", f"{index} AS origin")
        for index, (table, column) in enumerate(columns)
    )
    counts = [
        F.expr(f"count_if(origin = {index}) AS n{index}")
        for index in range(len(columns))
    ]

    def build_audit_struct(foreign_key: str, count_column: str) -> Column:
        return build_struct(
            link=foreign_key,
            row_count=F.sum(count_column),
            null_refs=F.expr(f"sum({count_column}) FILTER (WHERE key IS NULL)"),
            dangling_refs=F.expr(
                f"sum({count_column}) FILTER (WHERE key IS NOT NULL AND n0 = 0)"
            ),
            max_rows_per_value=F.expr(
                f"max({count_column}) FILTER (WHERE key IS NOT NULL)"
            ),
        )

    audits = F.array(
        *(
            build_audit_struct(fk, f"n{index}")
            for index, fk in enumerate(foreign_keys, start=1)
        )
    )
    return (
        keys.groupBy("key")
        .agg(*counts)
        .agg(audits.alias("audits"))
        .select(F.inline("audits"))
        .fillna(0)
    )


def _first_failure(checks: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first check that is false or null, or ``default`` if all pass."""
    return F.coalesce(
        *(F.when(is_false_or_null(check), name) for name, check in checks.items()),
        F.lit(default),
    )
