"""Golden-section and L-BFGS maximisers. Spark evaluates the data; only small aggregates reach the driver."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.storage import materialize


def golden_section_search(
    objective: Callable[[float], float], low: float, high: float, iterations: int = 50
) -> float:
    """Return the argmax of a unimodal function between ``low`` and ``high``."""
    inv_phi = (math.sqrt(5) - 1) / 2
    left = high - inv_phi * (high - low)
    right = low + inv_phi * (high - low)
    left_value = objective(left)
    right_value = objective(right)
    for _ in range(iterations):
        if left_value < right_value:
            low, left, left_value = left, right, right_value
            right = low + inv_phi * (high - low)
            right_value = objective(right)
        else:
            high, right, right_value = right, left, left_value
            left = high - inv_phi * (high - low)
            left_value = objective(left)
    return (low + high) / 2


def maximise_concave(
    keys: DataFrame,
    gradient_fn: Callable[[DataFrame], DataFrame],
    max_iterations: int,
    history_size: int = 20,
) -> DataFrame:
    """Maximise a concave function with L-BFGS, starting from zero, and return one ``point`` coordinate per key.

    Given a DataFrame of keys and ``point``, ``gradient_fn`` returns each key's ``gradient``, its convergence
    ``tolerance`` and its positive ``curvature``. All vectors stay distributed, and only their inner products
    are collected. The line search uses only the gradient, which stays numerically accurate much closer to the
    maximum than the objective value does.
    """
    empty_array = F.array().cast("array<double>")
    initial_state = keys.withColumns(
        {"point": F.lit(0.0), "moves": empty_array, "changes": empty_array}
    )
    state = materialize(initial_state.join(gradient_fn(initial_state), keys.columns))
    (step_products, gradient_products, converged), step_size = (
        _compute_inner_products(state),
        1.0,
    )
    for _ in range(max_iterations):
        if converged:
            return state.select(*keys.columns, "point")
        terms = F.zip_with(
            _direction_basis(),
            F.lit(_compute_quasi_newton_weights(step_products, gradient_products)),
            lambda value, weight: value * weight,
        )
        with_direction = state.withColumn(
            "step", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        step = (
            F.col("step")
            * step_size
            / with_direction.agg(F.greatest(F.max(F.abs("step")), F.lit(1.0))).scalar()
        )
        update_exprs = (
            "point + step AS point",
            "gradient AS before",
            "array_prepend(moves, step) AS moves",
        )
        trial_point = with_direction.withColumn("step", step).selectExpr(
            *keys.columns, *update_exprs, "changes"
        )
        gradient_diffs = F.array_prepend("changes", F.col("before") - F.col("gradient"))
        history_columns = {
            "moves": F.slice("moves", 1, history_size),
            "changes": F.slice(gradient_diffs, 1, history_size),
        }
        trial_state = materialize(
            trial_point.join(gradient_fn(trial_point), keys.columns).withColumns(
                history_columns
            )
        )

        trial_products = _compute_inner_products(trial_state)
        new_slope, slope_decrease = trial_products[0][0, :2]
        if new_slope < -0.5 * (old_slope := new_slope + slope_decrease):
            step_size *= old_slope / slope_decrease
        else:
            state, (step_products, gradient_products, converged), step_size = (
                trial_state,
                trial_products,
                1.0,
            )
    raise ArithmeticError(f"the fit did not settle within {max_iterations} passes")


def _gradient_vectors() -> Column:
    """Return the current gradient followed by the stored gradient differences, newest first."""
    return F.array_prepend("changes", F.col("gradient"))


def _direction_basis() -> Column:
    """Return the search direction basis: the stored steps, then ``_gradient_vectors`` divided by the curvature."""
    return F.concat(
        "moves", F.transform(_gradient_vectors(), lambda x: x / F.col("curvature"))
    )


def _compute_inner_products(state: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Compute the inner products of ``_direction_basis`` with ``_gradient_vectors``.

    Return the step products, the scaled gradient products, and whether the gradient is within tolerance.
    """
    products = F.flatten(
        F.transform(
            _direction_basis(),
            lambda left: F.transform(_gradient_vectors(), lambda right: left * right),
        )
    )
    exceeds_tolerance = (F.abs("gradient") > F.col("tolerance")).cast("double")
    sums_by_position = (
        state.select(F.posexplode(F.array_prepend(products, exceeds_tolerance)))
        .groupBy("pos")
        .sum("col")
    )
    unconverged_count, *sums = [
        total for _, total in sorted(sums_by_position.collect())
    ] or [0.0, 0.0]
    # With m stored steps there are (2m + 1)(m + 1) products; solve for m.
    step_count = (math.isqrt(8 * len(sums) + 1) - 3) // 4
    return (
        *np.split(np.reshape(sums, (-1, step_count + 1)), [step_count]),
        not unconverged_count,
    )


def _compute_quasi_newton_weights(
    step_products: np.ndarray, gradient_products: np.ndarray
) -> list[float]:
    """Run the L-BFGS two-loop recursion on the weights of ``_direction_basis`` instead of on full vectors."""
    step_weights = np.zeros(len(step_products))
    gradient_weights = np.eye(len(gradient_products))[0]
    valid_indices = [
        index
        for index in range(len(step_products))
        if step_products[index, index + 1] > 0
    ]
    for index in valid_indices:
        gradient_weights[index + 1] = (
            -(step_products[index] @ gradient_weights) / step_products[index, index + 1]
        )
    for index in reversed(valid_indices):
        direction_product = (
            step_weights @ step_products[:, index + 1]
            + gradient_weights @ gradient_products[:, index + 1]
        )
        step_weights[index] = (
            -gradient_weights[index + 1]
            - direction_product / step_products[index, index + 1]
        )
    return np.concatenate([step_weights, gradient_weights]).tolist()
