"""Batched Levenberg-Marquardt optimizer that minimises a recursion's squared one-step errors (Marquardt 1963).

A recursion must be evaluated sequentially by day, and the Python loop costs the same for one value as for a thousand.
Each task therefore vectorizes over all series in a block and all their trial parameters. Steps and convergence are
tracked per series, so a result does not depend on the other series in the block.
"""

from collections.abc import Callable, Sequence

import numpy as np

# Overwrites values of shape (day, series, trial) with errors, given parameters of shape (series, trial, parameter).
Recursion = Callable[[np.ndarray, np.ndarray], None]
Bound = np.ndarray | float

# Every iteration tries all damping factors, from a full Gauss-Newton step to a short gradient descent step.
DAMPING_FACTORS = np.array([1e-6, 1e-3, 0.03, 0.3, 2.0, 20.0])
# Step size for the finite-difference Jacobian.
FINITE_DIFF_STEP = 1e-7
# A series has converged once an iteration reduces its squared error by less than this fraction.
MIN_IMPROVEMENT = 1e-5
MAX_ITERATIONS = 200


def compute_one_step_errors(
    recursion: Recursion, series: Sequence[np.ndarray], trials: np.ndarray
) -> list[np.ndarray]:
    """Return an array of one-step errors with shape (day, trial) for each series."""
    padded = np.zeros((max(map(len, series)), len(series), 1))
    for column, values in enumerate(series):
        padded[: len(values), column, 0] = values
    errors = padded.repeat(trials.shape[1], axis=2)
    recursion(errors, trials)
    return [errors[: len(values), column] for column, values in enumerate(series)]


def minimise(
    recursion: Recursion,
    series: Sequence[np.ndarray],
    initial_guesses: np.ndarray,
    lower: Bound = -np.inf,
    upper: Bound = np.inf,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize each series from its best initial guess, within bounds. Return the parameters and convergence flags."""
    best, loss = _select_best_trial(recursion, series, initial_guesses)
    active = np.flatnonzero(np.isfinite(loss) & (loss > 0))
    for _ in range(max_iterations):
        if not best[active].size:
            break
        active_series = [series[index] for index in active]
        trials = _compute_damped_steps(
            recursion, active_series, best[active], lower, upper
        )
        trial, trial_loss = _select_best_trial(recursion, active_series, trials)
        gain = 1 - trial_loss / loss[active]
        best[active[gain > 0]], loss[active[gain > 0]] = (
            trial[gain > 0],
            trial_loss[gain > 0],
        )
        active = active[gain > MIN_IMPROVEMENT]
    return best, np.isfinite(loss) & ~(
        np.isin(np.arange(len(best)), active) & bool(best.size)
    )


def _select_best_trial(
    recursion: Recursion, series: Sequence[np.ndarray], trials: np.ndarray
) -> tuple[np.ndarray, ...]:
    losses = np.array(
        [
            np.einsum("dt,dt->t", errors, errors)
            for errors in compute_one_step_errors(recursion, series, trials)
        ]
    )
    losses[np.isnan(losses)] = np.inf
    return trials[np.arange(len(series)), losses.argmin(axis=1)], losses.min(axis=1)


def _compute_damped_steps(
    recursion: Recursion,
    series: Sequence[np.ndarray],
    params: np.ndarray,
    lower: Bound,
    upper: Bound,
) -> np.ndarray:
    """Take one Gauss-Newton step from ``params`` per damping factor. Parameters at an active bound stay fixed."""
    n_params = params.shape[1]
    # Trial 0 is the current point and the others perturb one parameter each; their differences give the Jacobian.
    perturbed = params[:, None] + FINITE_DIFF_STEP * np.eye(n_params + 1, n_params, -1)
    diff_matrix = np.eye(n_params + 1)
    diff_matrix[0, 1:] = -1
    augmented_jacobians = (
        errors @ diff_matrix
        for errors in compute_one_step_errors(recursion, series, perturbed)
    )
    gram = np.nan_to_num(
        np.array([matrix.T @ matrix for matrix in augmented_jacobians]),
        posinf=0,
        neginf=0,
    )
    gradient = gram[:, 0, 1:]
    hessian = gram[:, 1:, 1:]

    # Scale each parameter by its Jacobian column norm so that one set of damping factors suits all parameters.
    norms = np.sqrt(np.diagonal(hessian, axis1=1, axis2=2))
    frozen = (
        (norms == 0)
        | ((params <= lower) & (gradient > 0))
        | ((params >= upper) & (gradient < 0))
    )
    scales = np.where(frozen, 0, 1 / np.where(frozen, 1, norms))
    damped_hessians = (hessian * scales[:, None] * scales[:, :, None])[
        :, None
    ] + DAMPING_FACTORS[:, None, None] * np.eye(n_params)
    steps = np.linalg.solve(damped_hessians, (gradient * scales)[:, None, :, None])[
        ..., 0
    ]
    return np.clip(
        params[:, None] - FINITE_DIFF_STEP * scales[:, None] * steps, lower, upper
    )
