"""Test the reports against hand-calculated results, using synthetic tables that cover each rule's edge cases."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, count
from math import sqrt

import pytest

from scorewright.plans import QUERIES
from tests.examples import minute, order
from tests.support import assert_rows, small_sources

NEW_YEAR = datetime(2018, 1, 1)
CANCELLED = 4


@pytest.fixture
def report(spark):
    return lambda name, **tables: QUERIES[name](spark, small_sources(spark, **tables))


def history(*versions):
    """Build history rows from (metric, writer, value, count, standard error, minute), with sequential IDs from 1."""
    return [
        (
            row_id,
            metric,
            writer,
            value,
            0.8,
            observation_count,
            std_error,
            None if offset is None else minute(offset),
        )
        for row_id, (
            metric,
            writer,
            value,
            observation_count,
            std_error,
            offset,
        ) in enumerate(versions, start=1)
    ]


def orders_from_outcomes(*records):
    """Build orders from (writer, outcomes, timestamp), one per outcome character, where "1" means cancelled."""
    order_ids = count(1)
    return [
        order(
            next(order_ids),
            writer_id=writer,
            state_id=3 + int(outcome),
            date_state_change=timestamp,
        )
        for writer, outcomes, timestamp in records
        for outcome in outcomes
    ]


def fine(order_id, user_id, amount, at=9):
    return (
        order_id,
        user_id,
        2,
        9,
        None if amount is None else Decimal(amount),
        minute(at),
    )


# Writers 1-4 have 20 orders each, with 0, 5, 5 and 10 cancellations and constant ratings of 5, 4, 4 and 1.
# Writer 5 has only 19 orders. All of writer 4's orders are fined.
_ORDERS = orders_from_outcomes(
    *(
        (writer, ("1" * n).ljust(20 - writer // 5, "0"), minute(5))
        for writer, n in enumerate([0, 5, 5, 10, 19], 1)
    )
)
POPULATION = {
    "work_orders": _ORDERS,
    "site_users": [(writer, 2, 0, 1) for writer in range(1, 6)],
    "ratings": [
        (
            row["order_id"],
            row["writer_id"],
            [5, 4, 4, 1, 3][row["writer_id"] - 1],
            minute(6),
        )
        for row in _ORDERS
    ],
    "rating_orders": [(row["order_id"], row["order_id"]) for row in _ORDERS],
    "balance_transactions": [
        fine(row["order_id"], 4, 1) for row in _ORDERS if row["writer_id"] == 4
    ],
}
# The cancellation rates of writers 1-4 (0, 1/4, 1/4 and 1/2) have a standard deviation of sqrt(1/24).
CANCEL_SIGNAL = sqrt(1 / 24)
CANCEL_NOISE = (0 + 2 * sqrt(3.75 / 19) + sqrt(5 / 19)) / 4

# Order 1 has observations for every metric. Order 2 is unpaid, and one rating is not linked to an order.
EVIDENCE = {
    "work_orders": [
        order(1, state_id=CANCELLED),
        order(2, is_paid_order=0, site_id=2, date_state_change=None),
    ],
    "site_users": [(1, 2, 0, 1), (2, 2, 0, 1)],
    "ratings": [
        (1, 1, 5, minute(7)),
        (2, 2, 2, minute(7)),
        (3, 1, None, datetime(2018, 6, 1)),
    ],
    "rating_orders": [(1, 1), (2, 1)],
    "reassignments": [
        (1, 3, None, minute(1)),
        (1, 3, None, minute(1)),
        (1, None, None, minute(2)),
    ],
    "products": [(1, 1, 1)],
    "revisions": [(1, 1, 300, 1), (2, 1, 300, None)],
    "reports": [(1, 9.9, minute(3)), (2, 10.0, None)],
    "balance_transactions": [fine(1, 1, 5, at=8), fine(1, 2, 5)],
}


def test_summary_from_history_uses_current_versions_and_skips_nulls(report):
    history_rows = history(
        (1, 1, 9.0, 99, 9.0, 9),
        (1, 1, 1.0, 25, 0.2, 0),
        (1, 2, 3.0, 100, 0.3, 0),
        (1, 3, 5.0, 20, None, 0),
        (1, 4, 6.0, 19, 7.0, 0),
        (1, 5, None, 0, None, None),
        (2, 1, 0.5, 30, 0.0, 0),
    )
    expected = [
        (1, 5, 4.0, 2.2, 5.4, 2.0, 2.0, 1.0),
        (2, 1, 0.5, 0.5, 0.5, 0.0, None, None),
    ]
    assert_rows(report("summary_from_history", score_history=history_rows), expected)


def test_history_versions_are_ordered_by_id_not_timestamp(report):
    history_rows = history(
        (1, 1, 0.5, 2, None, 9),
        (2, 1, 1.0, 1, None, 0),
        (1, 1, 0.25, 5, None, 3),
        (1, 1, None, 1, None, None),
    )
    assert_rows(
        report("history_versions", score_history=history_rows),
        [
            (1, 1, 1, 1, 0.5, None, None, minute(9), minute(3), False),
            (2, 2, 1, 1, 1.0, None, None, minute(0), None, True),
            (3, 1, 1, 2, 0.25, -0.25, 3, minute(3), None, False),
            (4, 1, 1, 3, None, None, -4, None, None, True),
        ],
    )


def test_rerun_audit_treats_nulls_as_equal_but_never_as_earlier(report):
    offsets_by_writer = {
        1: [1, 5, 1],
        2: [None, None],
        3: [5, None, 1],
        4: [1, 5, None],
        5: [5, 1, 9],
    }
    history_rows = history(
        *(
            (1, writer, None, 1, None, offset)
            for writer, offsets in offsets_by_writer.items()
            for offset in offsets
        )
    )
    expected = [
        (1, 1, 3, 1, 1, True),
        (1, 2, 2, 1, 0, False),
        (1, 3, 3, 0, 0, True),
        (1, 5, 3, 0, 1, False),
    ]
    assert_rows(report("history_rerun_audit", score_history=history_rows), expected)


def test_scores_at_order_time_exclude_versions_at_order_timestamp(report):
    versions = [
        (1, 3.0, 1),
        (1, 4.0, 5),
        (2, 0.1, 2),
        (2, 0.2, 2),
        (2, 0.9, 1),
        (3, 0.5, 1),
        (3, None, 2),
        (4, 0.7, None),
    ]
    history_rows = history(
        *((metric, 1, value, 1, None, offset) for metric, value, offset in versions)
    )
    orders = [
        order(1, order_date=minute(5), test_order=1),
        order(2, writer_id=2),
        order(3, order_date=None),
    ]
    expected = [
        (1, 1, minute(5), 3.0, 0.2, None, None, None),
        (2, 2, minute(0), *[None] * 5),
    ]
    assert_rows(
        report("scores_at_order_time", score_history=history_rows, work_orders=orders),
        expected,
    )


def test_leaderboard_uses_same_tiebreakers_for_best_and_worst(report):
    rating_scores = [
        (1, 1, 4.0, 20),
        (1, 2, 4.0, 30),
        (1, 3, 4.0, 20),
        (1, 4, 5.0, 20),
        (1, 5, 5.0, 19),
        (1, 6, None, 50),
    ]
    other_scores = [
        (6, 1, 1.0, 50),
        *((3, writer, writer / 32, 20) for writer in range(1, 22)),
    ]
    actual_df = report(
        "writer_leaderboard",
        score_history=history(
            *((*row, None, 0) for row in rating_scores + other_scores)
        ),
    )
    rankings = {
        (1, "best"): [4, 2, 1, 3],
        (1, "worst"): [2, 1, 3, 4],
        (3, "best"): range(1, 21),
        (3, "worst"): range(21, 1, -1),
    }
    expected = [
        (*key, rank, writer)
        for key, writers in rankings.items()
        for rank, writer in enumerate(writers, 1)
    ]
    assert_rows(actual_df.select("metrics_id", "side", "place", "writer_id"), expected)


def test_value_on_quantile_boundary_is_in_middle_band(report):
    scores = [
        (0.0, 20, 1.0),
        (1.0, 20, 1.0),
        (2.0, 20, None),
        (3.0, 20, 0.25),
        (4.0, 20, 0.0),
    ]
    scores += [(5.0, 19, 0.1), (None, 20, 0.0)]
    actual_df = report(
        "writer_quantile_bands",
        score_history=history(*((1, n, *row, 0) for n, row in enumerate(scores))),
    )
    bands = zip(
        ["low", *["middle"] * 4, "high"], [True, False, False, True, True, False]
    )
    assert_rows(
        actual_df,
        [(1, writer, float(writer), 2.5, *band) for writer, band in enumerate(bands)],
    )


def test_ban_threshold_is_inclusive_in_both_metric_directions(report):
    scores = [(1, 1, 1.0, 20), (5, 1, 1.0, 19), (6, 1, 2.0, 20)]
    scores += [(3, 2, 1.0, 1), (3, 2, 0.5, 2), (1, 2, 1.5, 2), (5, 2, 3.0, 1)]
    history_rows = history(
        *(
            (*row, None, 0)
            for row in [*scores, *((3, writer, 1.0, 1) for writer in (3, 4, 5))]
        )
    )
    users = [(1, 2, 0, 1), (2, None, 0, 1), (3, 2, None, 1), (4, 2, 0, 0)]
    expected = [
        (1, 1, 1.0, 20, True, 2),
        (5, 1, 1.0, 19, False, 2),
        (5, 2, 3.0, 1, False, 1),
    ]
    assert_rows(
        report("ban_threshold_review", score_history=history_rows, site_users=users),
        expected,
    )


def test_composite_ranking_shares_tied_ranks_and_excludes_constant_metrics(report):
    # Ratings have mean 3.5 and variance 3. Fine rates have mean 1/4 and standard deviation 1/2.
    def compute_score(rating, cancel_rate, fine_rate):
        return round(
            (
                (rating - 3.5) / sqrt(3)
                + (0.25 - cancel_rate) / CANCEL_SIGNAL
                + (0.25 - fine_rate) / 0.5
            )
            / 3,
            9,
        )

    tied_score = compute_score(4, 0.25, 0)
    expected = [
        (1, 3, compute_score(5, 0, 0), 1),
        (2, 3, tied_score, 2),
        (3, 3, tied_score, 2),
        (4, 3, compute_score(1, 0.5, 1), 4),
    ]
    assert_rows(report("composite_writer_ranking", **POPULATION), expected)


def test_correlations_share_tied_ranks_and_are_null_for_constant_metrics(report):
    correlations = {
        (1, 3): (-sqrt(8 / 9), -1.0),
        (1, 5): (-2.5 / sqrt(6.75), -sqrt(2 / 3)),
        (3, 5): (sqrt(2 / 3), sqrt(2 / 3)),
    }
    expected = [
        (*pair, 0 if 4 in pair else 4, *correlations.get(pair, (None, None)))
        for pair in combinations(range(1, 6), 2)
    ]
    assert_rows(report("metric_correlations", **POPULATION), expected)


def test_shrunken_scores_use_signal_to_noise_ratio_and_are_null_without_it(report):
    def make_expected_row(writer, rate, order_count):
        weight = 1 - 1 / (order_count * (CANCEL_SIGNAL / CANCEL_NOISE) ** 2 + 1)
        return 3, writer, rate, order_count, 0.25, weight, 0.25 + weight * (rate - 0.25)

    actual_df = report("shrunken_scores", **POPULATION).filter(
        "metrics_id IN (1, 3) AND writer_id IN (1, 5)"
    )
    assert_rows(
        actual_df,
        [
            (1, 1, 5.0, 20, 3.5, None, None),
            (1, 5, 3.0, 19, 3.5, None, None),
            make_expected_row(1, 0.0, 20),
            make_expected_row(5, 1.0, 19),
        ],
    )


def test_signal_to_noise_sweep_includes_empty_cohorts(report):
    signal = sqrt(0.575 / 4)
    noise = CANCEL_NOISE * 4 / 5
    expected = [
        *((3, minimum, 5, noise, signal, signal / noise) for minimum in (1, 5, 10)),
        (3, 20, 4, CANCEL_NOISE, CANCEL_SIGNAL, CANCEL_SIGNAL / CANCEL_NOISE),
        *((3, minimum, 0, None, None, None) for minimum in (50, 100, 200)),
    ]
    assert_rows(
        report("signal_to_noise_sweep", work_orders=_ORDERS).filter(
            "metrics_id IN (3, 4)"
        ),
        expected,
    )


def test_split_half_breaks_timestamp_ties_by_order_id(report):
    # The split-half rates are (0, 0), (1, 0) and (1, 1). The fourth writer is one order below the minimum.
    orders = orders_from_outcomes(
        *(
            (writer, outcomes, minute(5))
            for writer, outcomes in enumerate(
                ["00" * 10, "10" * 10, "11" * 10, "1" * 19]
            )
        )
    )
    expected = [(2, 3, None, None), (3, 3, 0.5, 2 / 3), (5, 3, None, None)]
    assert_rows(report("split_half_reliability", work_orders=orders[::-1]), expected)


def test_backtest_assigns_rows_at_cutoff_to_holdout(report):
    training = {1: "0", 2: "01", 3: "10", 4: "1"}
    holdout = {2: "001", 4: "11", 5: "0"}
    cutoff = datetime(2018, 7, 1)
    orders = orders_from_outcomes(
        *((*item, minute(5)) for item in training.items()),
        *((*item, cutoff) for item in holdout.items()),
        (6, "1", None),
    )
    expected = [
        (3, "low", 1, 0, 0, None),
        (3, "middle", 2, 1, 3, 1 / 3),
        (3, "high", 1, 1, 2, 1.0),
    ]
    expected += [(3, "unscored", 1, 1, 1, 0.0)]
    assert_rows(
        report("band_backtest", work_orders=orders).filter("metrics_id = 3"), expected
    )


def test_score_shift_must_exceed_margin_of_error(report):
    # Against a baseline of 0/10 cancellations, the margin of error is 0.2994 for 3/10 and 0.2613 for 2/10.
    cancellations = {1: (0, 3), 2: (0, 2), 3: (10, 0), 4: (0, 0)}
    times = datetime(2018, 10, 2, 23, 59, 59), datetime(2018, 10, 3)
    records = [
        (writer, ("1" * n).ljust(10, "0"), timestamp)
        for writer, counts in cancellations.items()
        for n, timestamp in zip(counts, times)
    ]
    orders = orders_from_outcomes(
        *records,
        (4, "1", datetime(2019, 1, 1)),
        (5, "0" * 9, times[0]),
        (5, "1" * 10, times[1]),
    )
    shifts = [
        (1, 0.0, 0.3, "worse"),
        (2, 0.0, 0.2, "steady"),
        (3, 1.0, 0.0, "better"),
        (4, 0.0, 0.0, "steady"),
    ]
    expected = [(3, writer, 10, 10, *rest) for writer, *rest in shifts]
    assert_rows(
        report("score_shifts", work_orders=orders).filter("metrics_id = 3"), expected
    )


def test_trailing_window_includes_start_and_excludes_cutoff(report):
    # May 1 is exactly 90 days after January 31. June 1 is 92 days after March 1.
    january = datetime(2018, 1, 31)
    march = datetime(2018, 3, 1)
    actual_df = report(
        "trailing_window_scores",
        work_orders=orders_from_outcomes(
            (1, "1", january), (1, "0", march), (1, "1", None)
        ),
    )
    january_score = (1.0, 1, None, january)
    combined_score = (0.5, 2, 0.5, march)
    windows = enumerate(
        [january_score, january_score, combined_score, combined_score], start=2
    )
    assert_rows(
        actual_df.filter("metrics_id = 3"),
        [(3, 1, datetime(2018, month, 1), *score) for month, score in windows],
    )


def test_rollup_grain_distinguishes_null_keys_from_subtotals(report):
    may, june = date(2018, 5, 1), date(2018, 6, 1)
    non_null_groups = [("site_month", 1, may), ("site", 1, None), ("month", None, may)]
    null_site_groups = [
        ("site_month", None, june),
        ("site", None, None),
        ("month", None, june),
    ]
    null_month_groups = [
        ("site_month", 2, None),
        ("site", 2, None),
        ("month", None, None),
    ]
    expected = [
        *((1, *group, 2, 2, 3.5) for group in non_null_groups),
        *((1, *group, 1, 1, None) for group in null_site_groups),
        (1, "total", None, None, 3, 2, 3.5),
        *((2, *group, 3, 2, 2 / 3) for group in non_null_groups),
        *((2, *group, 1, 1, 0.0) for group in null_month_groups),
        (2, "total", None, None, 4, 2, 0.5),
    ]
    assert_rows(
        report("site_month_rollup", **EVIDENCE).filter("metrics_id <= 2"), expected
    )


def test_scorecard_has_null_values_and_zero_counts_for_missing_scores(report):
    expected = [
        (1, 5.0, 1, 0.0, 2, 1.0, 1, 0.0, 1, None, 0, datetime(2018, 6, 1), 1),
        (2, 2.0, 1, None, 0, None, 0, None, 0, 2.0, 1, minute(9), 1),
        (3, None, 0, 1.0, 2, None, 0, None, 0, None, 0, minute(1), None),
    ]
    assert_rows(report("writer_scorecard", **EVIDENCE), expected)


def test_order_outcomes_avoid_join_fan_out_across_metrics(report):
    assert_rows(
        report("order_outcomes", **EVIDENCE),
        [(1, 3.5, 3, True, True, 2, 3), (2, None, 0, None, None, None, 1)],
    )


def test_quality_report_counts_nulls_and_duplicates_and_lists_empty_extracts(report):
    tables = {
        **EVIDENCE,
        "revisions": EVIDENCE["revisions"][1:],
        "work_orders": [order(1, is_paid_order=0)],
    }
    expected = [
        (1, 3, 0, 1, 0, 1, 0, minute(7), datetime(2018, 6, 1), True),
        (2, 4, 1, 0, 0, 0, 1, minute(1), minute(5), True),
        (3, 0, 0, 0, 0, 0, 0, None, None, False),
        (4, 1, 1, 0, 1, 0, 0, None, None, False),
        (5, 0, 0, 0, 0, 0, 0, None, None, False),
    ]
    assert_rows(report("observation_quality_report", **tables), expected)


def test_reasons_are_normalised_only_by_lowercasing_and_trimming_spaces(report):
    reasons = [(1, " ÉCHEC "), (2, "échec"), (3, "\téchec"), (4, "  "), (5, None)]
    reassignments = [
        (1, 7, reason, minute(reason or 0)) for reason in (1, 1, 2, 3, 4, 5, 6, None)
    ] + [(1, 7, 1, NEW_YEAR)]
    expected = [
        (7, "échec", 3, 3 / 8, minute(2)),
        (7, "\téchec", 1, 1 / 8, minute(3)),
        (7, "unknown", 4, 0.5, minute(6)),
    ]
    assert_rows(
        report(
            "reassign_reason_breakdown",
            work_orders=[order(1)],
            reassignments=reassignments,
            reasons=reasons,
        ),
        expected,
    )


def test_volume_buckets_include_lower_bound(report):
    orders = orders_from_outcomes(
        (1, "0", minute(5)), (2, "0" * 9, minute(5)), (3, "0" * 10, minute(5))
    )
    reassignments = [(1, writer, None, minute(1)) for writer in (1, 2, 4, 4, None)]
    expected = [
        (0, 1, 2, 0, 1.0, 1.0),
        (1, 2, 2, 10, (1 / 2 + 1 / 10) / 2, 2 / 12),
        (10, 1, 0, 10, 0.0, 0.0),
    ]
    assert_rows(
        report(
            "reassign_rate_by_volume", work_orders=orders, reassignments=reassignments
        ),
        expected,
    )


def test_pay_is_not_double_counted_for_orders_with_multiple_fines(report):
    orders = [
        order(1),
        order(2, writer_total=None),
        order(3, writer_id=2, writer_total=Decimal(0)),
    ]
    actual_df = report(
        "fine_share_of_pay",
        work_orders=orders,
        balance_transactions=[fine(1, 1, 12), fine(1, 1, -2), fine(2, 1, None)],
    )
    assert_rows(
        actual_df,
        [
            (1, 2, 1, Decimal(10), Decimal(40), 0.25),
            (2, 1, 0, Decimal(0), Decimal(0), None),
        ],
    )


def test_plagiarism_sweep_uses_latest_check_meeting_min_completeness(report):
    # The drafts have exactly 95%, 80% and 50% of the 5,100 words, and the shorter ones were checked later.
    drafts = [(1, 1, 4845, 7), (2, 1, 4080, 7), (3, 1, 2550, 7), (4, 1, 5100, None)]
    checks = [
        (1, 20.0, minute(1)),
        (2, 5.0, minute(2)),
        (3, 4.9, minute(3)),
        (4, 99.0, minute(4)),
    ]
    actual_df = report(
        "plagiarism_threshold_sweep",
        work_orders=[order(1)],
        products=[(1, 1, 20)],
        revisions=drafts,
        reports=checks,
    )
    flags = {95: [1, 1, 1, 0], 80: [1, 0, 0, 0], 50: [0, 0, 0, 0]}
    assert_rows(
        actual_df,
        [
            (min_pct, threshold, 1, n, n, float(n))
            for min_pct in flags
            for threshold, n in zip((5, 10, 20, 30), flags[min_pct])
        ],
    )


def test_writer_eligibility_uses_first_matching_status(report):
    users = [(1, 2, None, 0), (2, 2, 0, 0), (3, 2, 0, None), (4, 2, 0, 1), (5, 1, 0, 1)]
    roles = [(1, 20), (2, 20), (2, 20), (2, 10), (None, 20), (4, None)]
    ratings = [(1, 2, None, minute(0)), (2, 2, 5, minute(0)), (3, 4, 5, NEW_YEAR)]
    expected = [
        (1, "test_user", 0),
        (2, "excluded_role", 2),
        (3, "inactive", 0),
        (4, "eligible", 0),
    ]
    assert_rows(
        report(
            "writer_eligibility", site_users=users, user_roles=roles, ratings=ratings
        ),
        expected,
    )


def test_exclusion_funnel_counts_orders_under_first_failed_filter(report):
    filter_cols = [
        "order_date",
        "test_order",
        "site_id",
        "state_id",
        "is_paid_order",
        "writer_id",
    ]
    orders = [order(i, **dict.fromkeys(filter_cols[i:])) for i in range(7)] + [
        order(7, order_total_usd=None)
    ]
    multi_failure_groups = [
        (None, "out_of_range"),
        (None, "test_order"),
        (None, "excluded_site"),
        (1, "not_closed"),
        (1, "unpaid"),
    ]
    expected = [(*group, 1, Decimal(100), 1) for group in multi_failure_groups]
    expected += [
        (1, "no_writer", 1, Decimal(100), 0),
        (1, "scored", 2, Decimal(100), 1),
    ]
    assert_rows(report("order_exclusion_funnel", work_orders=orders), expected)


def test_link_audit_covers_every_foreign_key_even_for_empty_tables(report):
    expected = [
        ("rating_orders.order_id", 2, 0, 0, 2),
        ("rating_orders.rating_id", 2, 0, 0, 1),
        ("reassignments.order_id", 3, 0, 0, 3),
        ("reassignments.writer_id", 3, 1, 2, 2),
        ("reassignments.reason_id", 3, 3, 0, 0),
        ("products.order_id", 1, 0, 0, 1),
        ("revisions.order_id", 2, 0, 0, 2),
        ("revisions.upload_user_id", 2, 1, 0, 1),
        ("balance_transactions.order_id", 2, 0, 0, 2),
        ("balance_transactions.user_id", 2, 0, 0, 1),
        ("work_orders.writer_id", 2, 0, 0, 2),
        ("ratings.receiver_id", 3, 0, 0, 2),
        ("user_roles.user_id", 0, 0, 0, 0),
        ("reports.revision_id", 2, 0, 0, 1),
    ]
    assert_rows(report("source_link_audit", **EVIDENCE), expected)
