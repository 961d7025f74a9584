"""A small synthetic marketplace dataset covering edge cases that are valid but rare in real data.

Every nullable column contains nulls, log tables contain duplicate rows, and keys are skewed so that one writer and
one order account for a third of the rows. IDs require 64 bits, and timestamps fall exactly on query boundaries.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

BIG = 2**62
EDGE_TIMES = [
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 6, 1),
    datetime(2018, 1, 1),
    datetime(2018, 1, 1, 0, 0, 0, 1),
    datetime(2018, 1, 31),
    datetime(2018, 3, 1),
    datetime(2018, 3, 1, 10),
    datetime(2018, 3, 1, 15, 30),
    # Under North American DST, the next two local times are nonexistent and ambiguous, respectively.
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 11, 4, 1, 30),
    datetime(2018, 7, 1),
    datetime(2018, 10, 1),
    datetime(2018, 10, 1, 5),
    datetime(2018, 10, 3),
    datetime(2019, 1, 1),
]
REASON_NAMES = [
    "Late",
    "late ",
    " LATE",
    "\tlate",
    " late",
    "ÉCHEC",
    "échec",
    "",
    "  ",
    None,
    "Unknown",
    "a\nb",
]


def edge_case_tables(seed: int = 0, orders: int = 2_500) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    writer_ids = [BIG + 1, -7, 0, *range(1, 12)]
    order_ids = [BIG + i for i in range(orders)]

    def sample_nullable(*choices: Any) -> Any:
        return None if rng.random() < 0.03 else rng.choice(choices)

    def sample_skewed(keys: list[int]) -> int | None:
        return (
            sample_nullable(keys[0], rng.choice(keys), rng.choice(keys))
            if rng.random() < 0.97
            else rng.randrange(900, 960)
        )

    def sample_weighted(common_value: Any, *rare_values: Any) -> Any:
        return (
            sample_nullable(common_value)
            if rng.random() < 0.93
            else sample_nullable(*rare_values)
        )

    def sample_timestamp() -> datetime | None:
        regular_time = datetime(2018, 1, 1) + timedelta(
            minutes=30 * rng.randrange(48 * 365)
        )
        return sample_nullable(
            regular_time, regular_time, regular_time, rng.choice(EDGE_TIMES)
        )

    def sample_amount() -> Decimal | None:
        return sample_weighted(
            Decimal(rng.randrange(1, 50_000)) / 100,
            Decimal(0),
            Decimal(-5),
            Decimal("9999999999999999.99"),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_order(order_id: int) -> tuple:
        state = sample_weighted(rng.choice([3, 3, 3, 4, 5, 6]), 1, 2, 7, -1)
        site = sample_weighted(rng.randrange(1, 4), 31, -2)
        is_paid = sample_weighted(1, 0, 2)
        is_test = sample_weighted(0, 1, 2)
        return (
            order_id,
            sample_skewed(writer_ids),
            sample_timestamp(),
            sample_timestamp(),
            state,
            is_paid,
            site,
            is_test,
            sample_amount(),
            sample_amount(),
        )

    def make_event(index: int) -> tuple:
        value = sample_weighted(index / 7, math.nan, -math.inf)
        return (
            index // 2,
            sample_timestamp(),
            sample_skewed(writer_ids),
            sample_nullable("error", "Error", "view"),
            value,
        )

    def make_fine() -> tuple:
        user_id = sample_nullable(
            sample_skewed(writer_ids), sample_skewed(writer_ids), None
        )
        charged_at = sample_nullable(sample_timestamp(), sample_timestamp(), None)
        return (
            sample_skewed(order_ids),
            user_id,
            sample_weighted(2, 1, 3),
            sample_weighted(9, 1),
            sample_amount(),
            charged_at,
        )

    def make_version(version_id: int) -> tuple:
        value = sample_nullable(
            0.5 + 4e-6 * rng.randrange(4), 0.5, 1.0, 0.0, 5e-9, 2e-8, rng.random()
        )
        metrics_id = rng.choice([1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 9])
        count = rng.choice([0, 10, 20, 20, 20, 20, 20, 21])
        observed_at = sample_nullable(
            datetime(2018, 1, 1) + timedelta(days=rng.randrange(180)),
            datetime(2018, 3, 1),
        )
        writer_id = rng.choice(
            [writer_ids[0], rng.choice(writer_ids), rng.choice(writer_ids[:-2])]
        )
        return (
            version_id,
            metrics_id,
            writer_id,
            value,
            sample_weighted(0.8, 0.9),
            count,
            sample_weighted(0.0, 0.01),
            observed_at,
        )

    hot_key_order = (
        order_ids[0],
        writer_ids[0],
        datetime(2018, 4, 1),
        datetime(2018, 4, 2),
        3,
        1,
        1,
        0,
        Decimal(9),
        None,
    )
    keys = list(range(orders))
    return {
        "work_orders": [hot_key_order, *map(make_order, order_ids[1:])],
        "site_users": [
            *((writer_id, 2, 0, 1) for writer_id in writer_ids[:-3]),
            *zip(writer_ids[-3:], [2, 2, 2], [0, 0, None], [0, None, 1]),
            *(
                (
                    user_id,
                    sample_nullable(1, 2, 2),
                    sample_nullable(0, 0, 1),
                    sample_nullable(0, 1, 1),
                )
                for user_id in range(900, 950)
            ),
        ],
        "user_roles": add_duplicates(
            [(None, 20), (1, None), (2, 10), (2, 20), (2, 20), (3, 10), (901, 20)]
        ),
        "ratings": [
            (
                key,
                sample_skewed(writer_ids),
                sample_weighted(rng.randint(1, 5), 0, -1, 90),
                sample_timestamp(),
            )
            for key in keys
        ],
        "rating_orders": add_duplicates(
            [(sample_skewed(keys), sample_skewed(order_ids)) for _ in range(2 * orders)]
        ),
        "reassignments": add_duplicates(
            [
                (
                    sample_skewed(order_ids),
                    sample_skewed(writer_ids),
                    sample_nullable(*range(14)),
                    sample_timestamp(),
                )
                for _ in range(orders // 3)
            ]
        ),
        "reasons": list(enumerate(REASON_NAMES)),
        "products": [
            (
                key,
                sample_skewed(order_ids),
                sample_nullable(1, 4, 4, 4, 9, 0, -4, 2**31 - 1),
            )
            for key in range(3 * orders)
        ],
        "revisions": [
            (
                key,
                sample_skewed(order_ids),
                sample_nullable(968, 969, 969, 816, 510, 3000, 0, -969, 2**31 - 1),
                sample_skewed(writer_ids),
            )
            for key in keys
        ],
        "reports": add_duplicates(
            [
                (
                    sample_skewed(keys),
                    sample_nullable(0.0, 5.0, 9.99, 10.0, 30.0),
                    sample_timestamp(),
                )
                for _ in range(3 * orders)
            ]
        ),
        "balance_transactions": add_duplicates([make_fine() for _ in range(orders)]),
        "score_history": [make_version(BIG + 3 * i) for i in rng.sample(keys, orders)],
        "events": add_duplicates([*map(make_event, keys)]),
    }
