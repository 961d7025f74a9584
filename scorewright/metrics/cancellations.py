"""Cancellation rate: the share of a writer's concluded orders that were not completed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.numeric import indicator
from scorewright.metrics.orders import has_writer, is_concluded
from scorewright.sources import Sources


def extract_cancellations(
    sources: Sources, dates: DateRange = DateRange(), rules: Rules = Rules()
) -> DataFrame:
    """Return one observation per concluded order with a writer, at its close time: 1 if cancelled, else 0.

    The order columns are retained so that analyses can break the rate down.
    """
    orders = sources["work_orders"].filter(is_concluded(dates, rules) & has_writer())
    return orders.withColumns(
        {
            "date_observation": F.col("date_state_change"),
            "metrics_value": indicator(F.col("state_id") != rules.completed_state),
        }
    )
