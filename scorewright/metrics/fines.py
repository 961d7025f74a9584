"""Fine rate: the mean number of settled fines per concluded order, which can exceed 1.

A fine's user defaults to the order's writer and its timestamp to the order date. Fines with neither a user nor a
writer are ignored. The ledger is pre-aggregated to one row per order before the join, so orders with many ledger
entries do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.literals import build_struct
from scorewright.functions.numeric import zero_if_null
from scorewright.metrics.orders import has_writer, is_concluded
from scorewright.operators.joins import fan_out, union_all
from scorewright.sources import Sources

# Per-order fine aggregates that need no order columns. The fallback values are unknown before the join, so the
# latest fine is tracked separately for each combination of null user and null timestamp.
_FINE_AGGREGATES = (
    "max(struct(fined_at, user_id)) FILTER (WHERE fined_at IS NOT NULL AND user_id IS NOT NULL) AS last_complete",
    "max(user_id) FILTER (WHERE fined_at IS NULL) AS untimed_user",
    "max(fined_at) FILTER (WHERE user_id IS NULL) AS unnamed_time",
    "bool_or(is_blank) AS has_blank",
    "count(value_usd) FILTER (WHERE user_id IS NOT NULL) AS named_fines",
    "sum(value_usd) FILTER (WHERE user_id IS NOT NULL) AS named_amount",
    "count(value_usd) AS fines",
    "sum(value_usd) AS amount",
)

# The latest fine after applying the fallbacks. An order without fines resolves to its own writer and date.
_LAST_FINE = """
    greatest(
        last_complete,
        IF(untimed_user IS NULL, NULL, struct(order_date AS fined_at, untimed_user AS user_id)),
        IF(writer_id IS NULL OR unnamed_time IS NULL, NULL, struct(unnamed_time AS fined_at, writer_id AS user_id)),
        IF(writer_id IS NULL OR NOT has_blank, NULL, struct(order_date AS fined_at, writer_id AS user_id))
    )
"""

_OBSERVATION_EXPRS = (
    "last_fine.user_id AS writer_id",
    "last_fine.fined_at AS date_observation",
    "double(coalesce(IF(writer_id IS NULL, named_fines, fines), 0)) AS metrics_value",
)

# The aggregates that determine an order's observation, grouped by how they merge across batches: max or sum.
_MAX_AGG_COLUMNS = (
    "writer_id",
    "order_date",
    "last_complete",
    "untimed_user",
    "unnamed_time",
    "has_blank",
)
_COUNT_COLUMNS = ("named_fines", "fines")


def extract_fines(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return one observation per concluded order: its fine count, with ``writer_total`` and ``total_fine_usd``.

    The observation takes its user and timestamp from the latest fine. An order without fines yields a 0 for its
    writer at the order date.
    """
    fines = (
        get_settled_fines(sources, rules)
        .groupBy("order_id")
        .agg(*map(F.expr, _FINE_AGGREGATES))
    )
    return _build_order_observations(
        get_concluded_orders(sources, dates, rules).join(fines, "order_id", "left")
    )


def extract_fines_from_streams(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Compute the ``extract_fines`` observations with a union and one aggregation, so either side can arrive first.

    A stream-stream outer join would need a watermark and would drop late-arriving fines.
    """
    return _build_order_observations(
        _aggregate_by_order(union_orders_and_fines(sources, dates, rules)).filter(
            "order_date IS NOT NULL"
        )
    )


def union_orders_and_fines(
    sources: Sources, dates: DateRange, rules: Rules
) -> DataFrame:
    """Union concluded orders and settled fines into one batch or streaming DataFrame."""
    return union_all(
        [get_concluded_orders(sources, dates, rules), get_settled_fines(sources, rules)]
    )


def fine_evidence(entries: DataFrame) -> DataFrame:
    """Aggregate a batch of ``union_orders_and_fines`` rows into one fixed-size ``evidence`` struct per order."""
    return _aggregate_by_order(entries).select(
        "order_id", F.struct(*_MAX_AGG_COLUMNS, *_COUNT_COLUMNS).alias("evidence")
    )


def merge_fine_evidence(first: Column, second: Column) -> Column:
    """Merge the partial aggregates (``evidence`` structs) of two batches. Either may be null."""
    return build_struct(
        **{name: F.greatest(first[name], second[name]) for name in _MAX_AGG_COLUMNS},
        **{
            name: zero_if_null(first[name]) + zero_if_null(second[name])
            for name in _COUNT_COLUMNS
        },
    )


def with_fine_observation(orders: DataFrame) -> DataFrame:
    """Add observation columns from each order's ``evidence``. ``writer_id`` is null until an observation exists."""
    return (
        orders.select("*", "evidence.*")
        .withColumn("last_fine", F.expr(f"IF(order_date IS NULL, NULL, {_LAST_FINE})"))
        .selectExpr(*orders.columns, *_OBSERVATION_EXPRS)
    )


def extract_fines_by_writer(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return one observation per order and fined user, so that fines are never attributed to another writer."""
    fines = (
        get_settled_fines(sources, rules)
        .groupBy("order_id", "user_id")
        .agg(
            F.expr("max(fined_at) AS fined_at"),
            F.expr("every(fined_at IS NOT NULL) AS all_timed"),
            F.expr("count(value_usd) AS fines"),
            F.expr("sum(value_usd) AS amount"),
        )
    )
    return (
        fan_out(get_concluded_orders(sources, dates, rules), fines, "order_id")
        .withColumn("writer_id", F.coalesce("user_id", "writer_id"))
        .filter(has_writer())
        .groupBy("order_id", "writer_id")
        .agg(
            F.expr(
                "max(IF(all_timed, fined_at, greatest(fined_at, order_date))) AS date_observation"
            ),
            F.expr("double(coalesce(sum(fines), 0)) AS metrics_value"),
            F.expr("max(writer_total) AS writer_total"),
            F.expr(
                "CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_fine_usd"
            ),
        )
    )


def get_concluded_orders(sources: Sources, dates: DateRange, rules: Rules) -> DataFrame:
    """Return the orders that the metric covers, with the columns used as fallbacks for incomplete fines."""
    orders = sources["work_orders"].filter(is_concluded(dates, rules))
    return orders.select("order_id", "writer_id", "order_date", "writer_total")


def get_settled_fines(sources: Sources, rules: Rules) -> DataFrame:
    """Return the settled fines from the ledger, with their timestamp as ``fined_at``."""
    is_settled_fine = (F.col("state_id") == rules.settled_state) & (
        F.col("type") == rules.fine_type
    )
    return (
        sources["balance_transactions"]
        .filter(is_settled_fine)
        .selectExpr(
            "order_id",
            "user_id",
            "value_usd",
            "date_state_change AS fined_at",
            "user_id IS NULL AND date_state_change IS NULL AS is_blank",
        )
    )


def _aggregate_by_order(entries: DataFrame) -> DataFrame:
    order_columns = [
        F.max(name).alias(name) for name in ("writer_id", "order_date", "writer_total")
    ]
    return entries.groupBy("order_id").agg(
        *order_columns, *map(F.expr, _FINE_AGGREGATES)
    )


def _build_order_observations(orders: DataFrame) -> DataFrame:
    """Build observations from each order's writer, date and fine aggregates. The aggregates may be null (no fines)."""
    return (
        orders.filter(
            "writer_id IS NOT NULL OR last_complete IS NOT NULL OR untimed_user IS NOT NULL"
        )
        .withColumn("last_fine", F.expr(_LAST_FINE))
        .selectExpr(
            "order_id",
            *_OBSERVATION_EXPRS,
            "writer_total",
            "CAST(coalesce(IF(writer_id IS NULL, named_amount, amount), 0) AS DECIMAL(28, 2)) AS total_fine_usd",
        )
    )
