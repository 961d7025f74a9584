"""Pre-filter static tables by a micro-batch's join keys for stream-static joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.sources import Sources

MAX_BROADCAST_KEYS = 1_000_000

# Per streamed table, the (source, target) join keys that lead to the relevant static rows. Each source is the batch
# or a table already filtered on its unique key, so the number of keys never exceeds the batch's row count.
_KEY_FILTER_PATHS = {
    "ratings": [
        ("ratings.rating_id", "rating_orders.rating_id"),
        ("ratings.receiver_id", "site_users.user_id"),
    ],
    "reassignments": [("reassignments.order_id", "work_orders.order_id")],
    "work_orders": [
        ("work_orders.order_id", "reassignments.order_id"),
        ("work_orders.order_id", "balance_transactions.order_id"),
    ],
    "reports": [
        ("reports.revision_id", "revisions.id"),
        ("revisions.order_id", "products.order_id"),
        ("revisions.order_id", "work_orders.order_id"),
    ],
}


def with_batch(
    sources: Sources, name: str, batch_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> Sources:
    """Return ``sources`` with table ``name`` replaced by a micro-batch.

    For small batches, broadcast semi-joins filter the static tables as they are scanned, so that downstream joins
    shuffle roughly a batch's worth of rows instead of entire tables.
    """
    sources = sources.with_tables(**{name: batch_df})
    if batch_df.count() > max_keys:
        return sources
    for source, target in _KEY_FILTER_PATHS[name]:
        (source_table, source_key), (target_table, target_key) = source.split(
            "."
        ), target.split(".")
        keys_df = F.broadcast(
            sources[source_table].selectExpr(f"{source_key} AS {target_key}")
        )
        sources = sources.with_tables(
            **{
                target_table: sources[target_table].join(
                    keys_df, target_key, "left_semi"
                )
            }
        )
    return sources
