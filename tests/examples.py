"""Sample data shared across test modules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from scorewright.sources.schemas import INT, OBSERVATION, table
from tests.brute_force import Observation

LABELLED = table(
    metrics_id=INT, **{field.name: field.dataType for field in OBSERVATION}
)
HOUR = timedelta(hours=1)


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after a base time that is deliberately not on the hour."""
    return datetime(2018, 5, 1, 9, 17, 3) + timedelta(minutes=number)


# An hourly replay has cutoffs at minutes 60 and 120.
WORKED_EXAMPLE = [
    Observation(1, order_id, writer_id, minute(offset), float(value))
    for order_id, writer_id, offset, value in [
        (101, 1, 0, 0),
        (102, 1, 30, 1),
        (103, 1, 60, 1),
        (104, 1, 180, 0),
        (201, 2, 10, 0),
        (202, 2, 70, 0),
        (203, 2, 130, 0),
        (301, 3, 90, 1),
        (None, 4, 20, 1),
        (401, 4, 100, 0),
        (402, 4, 110, 0),
        (501, None, 40, 1),
    ]
]


def order(order_id: int, **changes: Any) -> dict[str, Any]:
    """Build an order row. Defaults to a paid, completed, non-test order for writer 1 that counts in every metric."""
    defaults = {
        "writer_id": 1,
        "order_date": minute(0),
        "date_state_change": minute(5),
        "state_id": 3,
        "is_paid_order": 1,
        "site_id": 1,
        "test_order": 0,
        "order_total_usd": Decimal(100),
        "writer_total": Decimal(40),
    }
    return {"order_id": order_id, **defaults, **changes}


def random_observations(
    seed: int, n_rows: int = 400, orderless: float = 0.0
) -> list[Observation]:
    """Generate a day of data for two metrics, with nulls, timestamp ties, gaps and a third of rows on one writer."""
    rng = random.Random(seed)

    def maybe_null(null_probability: float, value: Any) -> Any:
        return None if rng.random() < null_probability else value

    return [
        Observation(
            rng.choice([1, 2]),
            maybe_null(orderless, order_id),
            maybe_null(0.05, 1 if rng.random() < 1 / 3 else rng.randrange(2, 14)),
            maybe_null(0.05, minute(20 * rng.choice([*range(30), *range(45, 72)]))),
            maybe_null(0.1, rng.choice([0.0, 1.0, 1.0, rng.uniform(-5, 5)])),
        )
        for order_id in range(n_rows)
    ]
