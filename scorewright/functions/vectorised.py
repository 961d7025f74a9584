"""Computations that run in Python workers, each on a single Spark group of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bit position at which a double's mantissa is split, so the product of any two parts fits in a long.
LOW_BITS = 28


def get_values_at_ranks(
    events: pd.DataFrame, rank_queries: pd.DataFrame
) -> pd.DataFrame:
    """For each (``step``, ``rank_in_slice``) query, add the ``value`` at that zero-based rank as of that step.

    Each row of ``events`` gives the ``change`` in the count of a ``value`` at a ``step``. All queries are
    resolved together, one bit of the value's index per pass, as in a wavelet matrix:
    each query tracks the range of events up to its step that match the bits resolved so far.
    """
    if rank_queries.empty:
        return rank_queries.assign(value=np.nan)
    events = events.sort_values("step")
    values, index = np.unique(events["value"].to_numpy(), return_inverse=True)
    deltas = events["change"].to_numpy()
    rank = rank_queries["rank_in_slice"].to_numpy()
    end = np.searchsorted(
        events["step"].to_numpy(), rank_queries["step"].to_numpy(), side="right"
    )
    start, result_index = np.zeros_like(end), np.zeros_like(end)

    for bit in reversed(range((len(values) - 1).bit_length())):
        is_low = (index >> bit) & 1 == 0
        low_counts = np.concatenate([[0], np.cumsum(is_low)])
        low_delta_sums = np.concatenate([[0], np.cumsum(deltas * is_low)])
        count_below = low_delta_sums[end] - low_delta_sums[start]
        is_high = rank >= count_below
        rank = rank - count_below * is_high
        result_index = 2 * result_index + is_high
        start, end = (
            np.where(
                is_high, low_counts[-1] + bound - low_counts[bound], low_counts[bound]
            )
            for bound in (start, end)
        )
        sort_order = np.argsort(~is_low, kind="stable")
        index = index[sort_order]
        deltas = deltas[sort_order]
    return rank_queries.assign(value=values[result_index])


def sample_stratum_draw_counts(
    stratum: int,
    stratum_size: int,
    cohort_size: int,
    resamples: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Sample how many of each resample's ``cohort_size`` draws fall in one stratum of consecutive writers.

    The range of strata is bisected down to this one, splitting the draws binomially at each level. All strata use the
    same seed for a given split, so their counts form one multinomial sample even though they are computed separately.
    """
    draws = np.full(resamples, cohort_size)
    low = 0
    high = -(-cohort_size // stratum_size)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (
            (middle - low)
            * stratum_size
            / (min(high * stratum_size, cohort_size) - low * stratum_size)
        )
        left_draws = np.random.default_rng([*seed, low, high]).binomial(
            draws, left_fraction
        )
        draws, low, high = (
            (left_draws, low, middle)
            if stratum < middle
            else (draws - left_draws, middle, high)
        )
    return draws


def resample_stratum(
    writers: pd.DataFrame, stratum_size: int, resamples: int, seed: int
) -> pd.DataFrame:
    """Draw one stratum's share of each bootstrap resample, with replacement, and return its moments."""
    metrics_id, stratum, cohort_size = (
        int(writers[col].iat[0]) for col in ("metrics_id", "stratum", "cohort_writers")
    )
    seeds = [seed, abs(metrics_id)]
    rng = np.random.default_rng([*seeds, stratum, stratum + 1])
    writers = writers.sort_values("writer_id")
    writer_means = writers["metrics_value"].to_numpy()
    writer_stds = writers["value_std"].to_numpy()

    def sample_moments(count: int) -> tuple[int, float, float, int, float]:
        indices = rng.integers(len(writers), size=count)
        means, stds = (
            values[~np.isnan(values)]
            for values in (writer_means[indices], writer_stds[indices])
        )
        return (
            len(means),
            means.sum(),
            means.var() * len(means) if len(means) else 0.0,
            len(stds),
            stds.sum(),
        )

    columns = ["value_count", "value_sum", "squared_deviations", "std_count", "std_sum"]
    moments = pd.DataFrame(
        map(
            sample_moments,
            sample_stratum_draw_counts(
                stratum, stratum_size, cohort_size, resamples, seeds
            ),
        ),
        columns=columns,
    )
    return moments.assign(metrics_id=metrics_id, resample=np.arange(resamples))


def update_exact_sums(
    stored_sums: pa.Array, terms: pa.Array, counts: pa.Array
) -> pa.Array:
    """Add ``terms`` to each writer's sum and sum of squares, stored as fractions, and return the sums and moments.

    Values are decomposed as ``(high * 2 ** LOW_BITS + low) * 2 ** exponent``. A term sums the parts and their products.
    """

    def add_terms(
        previous_sums: list[str] | None, deltas: list[dict[str, Any]], count: int
    ) -> dict[str, Any]:
        total, sum_squares = map(Fraction, previous_sums or (0, 0))
        for delta in deltas:
            high, low, high_high, high_low, low_low = map(int, delta["sums"])
            scale = Fraction(2) ** delta["exponent"]
            total += ((high << LOW_BITS) + low) * scale
            sum_squares += (
                (high_high << 2 * LOW_BITS) + (high_low << LOW_BITS + 1) + low_low
            ) * scale**2
        squared_deviations = sum_squares - total**2 / max(count, 1)
        exact_sums = [str(total), str(sum_squares)]
        return {
            "exact_sums": exact_sums,
            "value_sum": _to_float_or_nan(total),
            "squared_deviations": _to_float_or_nan(squared_deviations),
        }

    return pa.array(
        list(
            map(
                add_terms,
                stored_sums.to_pylist(),
                terms.to_pylist(),
                counts.to_pylist(),
            )
        )
    )


def _to_float_or_nan(value: Fraction) -> float:
    return float(value) if abs(value) <= sys.float_info.max else np.nan
