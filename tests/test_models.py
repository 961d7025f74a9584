"""Test the fitted models against brute-force results, their defining equations and held-out data."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from scorewright.functions.vectorised import sample_stratum_draw_counts
from scorewright.metrics import CANCEL_RATE, CUSTOMER_RATING, METRICS
from scorewright.metrics.cancellations import extract_cancellations
from scorewright.models.bootstrap import bootstrap_signal_to_noise
from scorewright.models.forecasts import forecast_cancellations, forecast_values
from scorewright.models.rate_prior import fit_beta_binomial, log_gamma
from scorewright.models.segments import segment_writers
from scorewright.models.site_effects import site_adjusted_risk
from scorewright.plans import models, sql
from scorewright.scoring.scores import STATISTICS
from scorewright.sources.schemas import BIGINT, DOUBLE, INT, table
from tests.examples import LABELLED, minute, order, random_observations
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    run_sql,
    small_sources,
    sorted_tuples,
)

CUTOFF = datetime(2018, 10, 1)
ORDERS = table(writer_id=BIGINT, site_id=INT, metrics_value=DOUBLE)


def assert_interval_matches_plain_bootstrap(row, cohort: pd.DataFrame):
    indices = np.random.default_rng(9).integers(len(cohort), size=(10_000, len(cohort)))
    means = cohort.metrics_value.to_numpy()[indices]
    stds = cohort.value_std.to_numpy()[indices]
    bounds = np.percentile(
        np.nanstd(means, axis=1, ddof=1) / np.nanmean(stds, axis=1), [2, 9, 91, 98]
    )
    assert row.cohort_writers == len(cohort)
    assert row.signal2noise_ratio == pytest.approx(
        cohort.metrics_value.std() / cohort.value_std.mean()
    )
    assert (
        bounds[0] <= row.ratio_low <= bounds[1]
        and bounds[2] <= row.ratio_high <= bounds[3]
    )


def test_bootstrap_intervals_on_sample_data(spark):
    folder = data_dir("sf0.01")
    cohorts = run_sql(
        f"FROM ({sql.STATISTICS}) WHERE observation_count >= 20", folder
    ).to_pandas()
    intervals = models.signal_to_noise_intervals(spark, folder).collect()
    assert len(intervals) == 5
    for row in intervals:
        assert_interval_matches_plain_bootstrap(
            row, cohorts[cohorts.metrics_id == row.metrics_id]
        )


def test_stratified_bootstrap_matches_plain_bootstrap_and_is_deterministic(spark):
    rng = random.Random(1)

    def make_stats_row(metrics_id, writer_id, std):
        return (
            metrics_id,
            writer_id,
            rng.expovariate(1) if writer_id % 50 else None,
            std,
            20,
            None,
            None,
        )

    large_cohort = [
        make_stats_row(1, i, rng.choice([None, rng.random()])) for i in range(1_000)
    ]
    small_cohort = [make_stats_row(2, i, 1.0) for i in range(9)]
    zero_noise_cohort = [make_stats_row(3, i, 0.0) for i in range(30)]
    stats_df = make_df(
        spark, STATISTICS, large_cohort + small_cohort + zero_noise_cohort
    )
    intervals_df = bootstrap_signal_to_noise(stats_df, writers_per_stratum=200)
    first, *others = sorted(intervals_df.collect())

    assert_interval_matches_plain_bootstrap(
        first, pd.DataFrame(large_cohort, columns=STATISTICS.names)
    )
    assert [(row.ratio_low, row.ratio_high) for row in others] == [(None, None)] * 2
    assert sorted_tuples(
        bootstrap_signal_to_noise(stats_df.repartition(3), writers_per_stratum=200)
    ) == sorted_tuples(intervals_df)


def test_two_writer_strata_match_plain_bootstrap(spark):
    # Adjacent writers have identical statistics, so resampling within fixed strata would give a zero-width interval.
    rows = [
        (1, i, 1.2 ** (i // 2), 1.0 + i // 2 % 3, 20, None, None) for i in range(41)
    ]
    [row] = bootstrap_signal_to_noise(
        make_df(spark, STATISTICS, rows), writers_per_stratum=2
    ).collect()
    assert_interval_matches_plain_bootstrap(
        row, pd.DataFrame(rows, columns=STATISTICS.names)
    )


def test_stratum_draw_counts_are_jointly_multinomial():
    draw_counts = np.array(
        [
            sample_stratum_draw_counts(stratum, 4, 18, 50_000, [0])
            for stratum in range(5)
        ]
    )
    probs = np.array([4, 4, 4, 4, 2]) / 18
    assert (draw_counts.sum(axis=0) == 18).all()
    np.testing.assert_allclose(
        np.cov(draw_counts), 18 * (np.diag(probs) - np.outer(probs, probs)), atol=0.06
    )


def test_vectorised_log_gamma_matches_math_lgamma():
    values = np.geomspace(0.01, 1e13, 300)
    np.testing.assert_allclose(
        log_gamma(values), list(map(math.lgamma, values)), rtol=1e-14, atol=1e-13
    )


def assert_likelihood_is_maximal(
    alpha: float, beta: float, counts: list[tuple[int, int]]
):
    hits, trials = np.array(counts).T

    def sum_log_rising_factorials(
        shapes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return sum(
            np.sum(lengths > step) * np.log(shapes + step)
            for step in range(max(lengths.max(), 1))
        )

    def mean_log_likelihood(alphas, betas):
        total = (
            sum_log_rising_factorials(alphas, hits)
            + sum_log_rising_factorials(betas, trials - hits)
            - sum_log_rising_factorials(alphas + betas, trials)
        )
        return total / len(hits)

    grid = np.geomspace(0.01, 1000, 250)
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 1000
    assert (
        mean_log_likelihood(alpha, beta)
        >= mean_log_likelihood(grid[:, None], grid[None, :]).max() - 1e-6
    )


def test_prior_maximises_likelihood_on_sample_data(spark):
    folder = data_dir("sf0.01")
    rates_df = models.fit_cancel_rate_prior(spark, folder)
    counts_sql = f"""
        SELECT writer_id, count(*) AS order_count, sum(metrics_value)::BIGINT AS cancellations
        FROM ({sql.cancellations()}) GROUP BY ALL
    """
    assert_same_rows(
        rates_df.select("writer_id", "order_count", "cancellations"),
        run_sql(counts_sql, folder),
    )
    [(alpha, beta)] = sorted_tuples(rates_df.select("alpha", "beta").distinct())
    assert_likelihood_is_maximal(
        alpha, beta, sorted_tuples(rates_df, "cancellations", "order_count")
    )
    for row in rates_df.collect():
        assert row.smoothed_rate == (row.cancellations + alpha) / (
            row.order_count + alpha + beta
        )


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param([(0, 5), (0, 900)], id="none"),
        pytest.param([(4, 4)], id="all"),
        pytest.param([(0, 1), (1, 1)], id="single orders"),
        pytest.param([(0, 60), (60, 60)], id="opposites"),
        pytest.param([(30, 300)] * 9, id="no spread"),
        pytest.param([(50, 100)] * 6 + [(0, 4), (4, 4)] * 5, id="two peaks"),
    ],
)
def test_prior_maximises_likelihood_at_parameter_bounds(spark, counts):
    alpha, beta = fit_beta_binomial(
        make_df(spark, table(hits=BIGINT, trials=BIGINT), counts), "hits", "trials"
    )
    assert_likelihood_is_maximal(alpha, beta, counts)


def assert_factors_solve_their_equations(fitted_df, orders: pd.DataFrame):
    """Assert a fixed point: site factors derived from the fitted writer factors must reproduce those writer factors."""
    writers = fitted_df.toPandas().set_index("writer_id").sort_index()
    base_rate = orders.metrics_value.mean()

    def solve_factors(
        key: str, other_factors: pd.Series
    ) -> tuple[pd.Series, pd.Series]:
        expected = base_rate * other_factors.groupby(orders[key]).sum()
        return expected, (orders.groupby(key).metrics_value.sum() + 2) / (expected + 2)

    _, site_factors = solve_factors(
        "site_id", orders.writer_id.map(writers.risk_factor)
    )
    expected, writer_factors = solve_factors(
        "writer_id", orders.site_id.map(site_factors)
    )
    assert writers.order_count.to_dict() == orders.groupby("writer_id").size().to_dict()
    np.testing.assert_allclose(writers.expected_cancellations, expected, rtol=1e-9)
    np.testing.assert_allclose(writers.risk_factor, writer_factors, rtol=1e-9)


def test_site_factors_on_sample_data(spark):
    folder = data_dir("sf0.01")
    orders = run_sql(
        f"FROM ({sql.cancellations()}) JOIN work_orders USING (order_id, writer_id)",
        folder,
    )
    assert_factors_solve_their_equations(
        models.site_adjusted_cancel_scores(spark, folder), orders.to_pandas()
    )


@pytest.mark.parametrize("cancel_every", [1, 7, None], ids=["uneven", "rare", "never"])
def test_site_factors_with_one_site_per_writer(spark, cancel_every):
    rows = [
        (
            writer,
            writer % 3 - 1,
            float(bool(cancel_every) and i % (cancel_every * (writer + 1)) == 0),
        )
        for writer in range(5)
        for i in range(5**writer)
    ]
    fitted_df = site_adjusted_risk(make_df(spark, ORDERS, rows))
    assert_factors_solve_their_equations(
        fitted_df, pd.DataFrame(rows, columns=ORDERS.names)
    )


def test_site_factors_converge_quickly_for_high_volume_single_writer_site(spark):
    shared_site_rows = [(i % 40, i % 7, float(i % 9 == 0)) for i in range(600)]
    rows = shared_site_rows + [(99, 99, float(i % 3 == 0)) for i in range(2_000)]
    fitted_df = site_adjusted_risk(make_df(spark, ORDERS, rows), max_passes=30)
    assert_factors_solve_their_equations(
        fitted_df, pd.DataFrame(rows, columns=ORDERS.names)
    )


def test_site_adjusted_risk_is_empty_for_empty_input(spark):
    assert site_adjusted_risk(make_df(spark, ORDERS, [])).isEmpty()


def test_cancellation_risk_beats_training_rate_on_holdout(spark):
    folder = data_dir("sf0.01")
    scored = models.cancel_risk_model(spark, folder).toPandas()
    orders = run_sql(
        f"FROM ({sql.cancellations()}) JOIN work_orders USING (order_id)", folder
    ).to_pandas()
    assert sorted(scored.order_id) == sorted(
        orders[orders.order_date >= CUTOFF].order_id
    )

    def log_loss(risk) -> float:
        return -np.log(np.where(scored.cancelled, risk, 1 - risk)).mean()

    n_pos = scored.cancelled.sum()
    auc = (
        scored.risk.rank()[scored.cancelled == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(scored) - n_pos))
    training = orders[
        (orders.order_date < CUTOFF) & (orders.date_state_change < CUTOFF)
    ]
    assert auc >= 0.6
    assert log_loss(scored.risk) < log_loss(training.metrics_value.mean())


def risks(spark, orders):
    forecasts_df = forecast_cancellations(
        extract_cancellations(small_sources(spark, work_orders=orders)), CUTOFF
    )
    return [risk for _, risk in sorted_tuples(forecasts_df, "order_id", "risk")]


def test_outcomes_at_or_after_cutoff_do_not_leak_into_risk(spark):
    past_orders = [
        order(n, writer_id=n % 2, state_id=4 if n % 2 and n % 3 else 3)
        for n in range(60)
    ]

    def predict_with_outcome(state_id):
        open_order = order(70, date_state_change=CUTOFF, state_id=state_id)
        holdout_orders = [
            order(80 + n, writer_id=n, order_date=CUTOFF, state_id=state_id)
            for n in range(2)
        ]
        edge_case_orders = [
            order(
                90 + n,
                writer_id=99,
                site_id=n,
                order_date=CUTOFF,
                order_total_usd=price,
            )
            for n, price in enumerate([None, Decimal(-1)])
        ]
        return risks(
            spark, [*past_orders, open_order, *holdout_orders, *edge_case_orders]
        )

    reliable_risk, unreliable_risk, *new_writer_risks = predict_with_outcome(3)
    assert (
        0
        < reliable_risk
        < min(new_writer_risks)
        <= max(new_writer_risks)
        < unreliable_risk
        < 1
    )
    assert predict_with_outcome(5) == pytest.approx(
        [reliable_risk, unreliable_risk, *new_writer_risks]
    )


@pytest.mark.parametrize(
    ("past", "expected"),
    [([], 0.5), ([order(1)], 0.25), ([order(1, state_id=4)], 0.75)],
)
def test_risk_with_empty_or_single_class_training_data(spark, past, expected):
    assert risks(spark, [*past, order(9, order_date=CUTOFF)]) == [expected]


def test_rating_forecasts_beat_training_mean_on_holdout(spark):
    folder = data_dir("sf0.01")
    forecasts_df = models.rating_forecast(spark, folder)
    holdout_sql = f"""
        SELECT order_id, writer_id, metrics_value AS rating FROM ({sql.ratings()})
        WHERE date_observation >= '{CUTOFF}' AND metrics_value IS NOT NULL
    """
    assert_same_rows(
        forecasts_df.drop("predicted_rating"), run_sql(holdout_sql, folder)
    )
    training = (
        run_sql(f"FROM ({sql.ratings()}) WHERE date_observation < '{CUTOFF}'", folder)
        .to_pandas()
        .metrics_value
    )
    scored = forecasts_df.toPandas()
    assert scored.predicted_rating.between(training.min(), training.max()).all()
    error = np.linalg.norm(scored.rating - scored.predicted_rating)
    assert error <= 0.97 * np.linalg.norm(scored.rating - training.mean())


def rating_forecasts(spark, rows):
    forecasts_df = forecast_values(
        make_df(spark, LABELLED, rows), CUSTOMER_RATING, METRICS, CUTOFF
    )
    return [
        forecast for _, forecast in sorted_tuples(forecasts_df, "writer_id", "forecast")
    ]


def test_observations_at_or_after_cutoff_do_not_leak_into_forecasts(spark):
    def forecast_with_holdout_value(value):
        holdout_rows = [
            (metric, None, writer, CUTOFF, value)
            for metric in (1, 2)
            for writer in (1, 2, 777)
        ]
        return rating_forecasts(spark, [*random_observations(8), *holdout_rows])

    forecasts = forecast_with_holdout_value(1.0)
    assert len(set(forecasts)) == 3 and forecasts == pytest.approx(
        forecast_with_holdout_value(500.0)
    )


@pytest.mark.parametrize(
    ("past", "expected"), [([], None), ([None, 4.0], 4.0), ([2.0, 4.0], 3.0)]
)
def test_forecasts_with_few_or_no_training_ratings(spark, past, expected):
    rows = [(1, 1, 1, minute(0), value) for value in past]
    assert rating_forecasts(spark, [*rows, (1, 2, 5, CUTOFF, 1.0)]) == [
        pytest.approx(expected)
    ]


def test_segments_are_compact_and_stable_on_sample_data(spark):
    folder = data_dir("sf0.1")
    scores = run_sql(
        f"FROM ({sql.CURRENT_VERSIONS}) WHERE observation_count >= 10", folder
    ).to_pandas()
    profiles = scores.pivot(
        index="writer_id", columns="metrics_id", values="metrics_value"
    ).dropna()
    profiles = (profiles - profiles.mean()) / profiles.std()
    actual = (
        models.writer_segments(spark, folder)
        .toPandas()
        .set_index("writer_id")
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index) and set(actual.segment) == {
        0,
        1,
        2,
        3,
    }

    centroids = profiles.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.segment]
    )
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.98
    assert (actual.distance**2).sum() <= 0.55 * (profiles**2).to_numpy().sum()


@pytest.mark.parametrize(
    "values", [[], [0.1] * 3, [1.0, 1.0, 2.0], [0.0] * 30 + [1e-6, 2e-6, 1e6]]
)
def test_few_distinct_profiles_each_get_a_segment(spark, values):
    varying = [
        (1, writer, value, None, 10, None, None) for writer, value in enumerate(values)
    ]
    constant = [
        (3, writer, 0.1, None, 10, None, None) for writer in range(len(values) + 1)
    ]
    actual = segment_writers(
        make_df(spark, STATISTICS, varying + constant), [CUSTOMER_RATING, CANCEL_RATE]
    ).collect()
    assert len(actual) == len(values)
    segment_value_pairs = {(row.segment, values[row.writer_id]) for row in actual}
    assert (
        len({row.segment for row in actual})
        == len(segment_value_pairs)
        == len(set(values))
    )
    assert all(row.distance == pytest.approx(0, abs=1e-9) for row in actual)
