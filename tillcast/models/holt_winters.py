"""Holt-Winters exponential smoothing with additive trend and additive seasonality (Winters 1960).

The one-step error is ``e = sales - level - trend - season``. The level is then incremented by ``trend + alpha * e``,
the trend by ``alpha * beta * e``, and that day's seasonal component by ``gamma * e``.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, get, transform, when

from tillcast.models.base import FittedForecaster
from tillcast.models.least_squares import (
    MAX_ITERATIONS,
    minimise,
    compute_one_step_errors,
)
from tillcast.operators.histories import n_days, sales, horizon_steps
from tillcast.operators.per_series import map_blocks
from tillcast.options import DAYS_PER_WEEK, validate_int_range

PARAMETER_FIELDS = {
    **dict.fromkeys(("alpha", "beta", "gamma", "level0", "trend0"), "double"),
    "seasons0": "array<double>",
    "sse": "double",
}
FINAL_STATE_FIELDS = {"level": "double", "trend": "double", "seasons": "array<double>"}

# Grids of (alpha, beta, gamma), used with seasonal components from the first period and the whole series respectively.
# The optimiser starts from the best candidate across both grids.
FIRST_PERIOD_WEIGHT_GRID = tuple(
    product((0.05, 0.1, 0.2, 0.4, 0.7), (0.0, 0.01), (0.0, 0.1, 0.25))
)
AVERAGE_STATE_WEIGHT_GRID = tuple(
    product((0.05, 0.2, 0.4, 0.6, 0.9), (0.0,), (0.0, 0.03, 0.08))
)


class HoltWinters(FittedForecaster):
    """Holt-Winters forecaster whose smoothing weights and initial state are estimated per series by least squares.

    If ``weights`` (alpha, beta, gamma) is given, estimation is skipped and the first two periods set the initial state.
    """

    name = "holt_winters"
    fields = PARAMETER_FIELDS | FINAL_STATE_FIELDS | {"settled": "boolean"}

    def __init__(
        self,
        period: int = DAYS_PER_WEEK,
        weights: Sequence[float] | None = None,
        max_iterations: int = MAX_ITERATIONS,
    ):
        if weights is not None and (
            len(weights) != 3 or not all(0 <= weight <= 1 for weight in weights)
        ):
            raise ValueError(
                f"weights must be alpha, beta and gamma, each from 0 to 1, not {weights!r}"
            )
        self.period = validate_int_range("period", period, 2)
        self.weights = weights
        self.max_iterations = validate_int_range("max_iterations", max_iterations)
        self.min_days = 2 * period

    def fit(self, histories: DataFrame) -> DataFrame:
        """Add the ``fit`` struct: weights, initial state, SSE and final state. Seasonal arrays start at day 1."""
        fit_fn = partial(
            fit_block,
            period=self.period,
            weights=self.weights,
            max_iterations=self.max_iterations,
        )
        return histories.withColumn(
            "fit", map_blocks(fit_fn, self.fields, [sales()], self.min_days)
        )

    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        output_cols = {"prediction": self._path(col("fit")), "error": col("fit.error")}
        return self.fit(histories).withColumns(output_cols).drop("fit")

    def resume(self, fitted: DataFrame) -> DataFrame:
        """Add ``prediction`` by smoothing the full history with the saved weights and initial state."""
        saved = concat(
            array("fit.alpha", "fit.beta", "fit.gamma", "fit.level0", "fit.trend0"),
            "fit.seasons0",
        )
        values = when(saved.isNotNull(), sales()).otherwise(array())
        state = map_blocks(
            smooth_block,
            PARAMETER_FIELDS | FINAL_STATE_FIELDS,
            [values, saved],
            self.min_days,
        )
        return (
            fitted.withColumn("state", state)
            .withColumn("prediction", self._path(col("state")))
            .drop("state")
        )

    def value_ahead(
        self, state: Column, n_observations: Column, step: Column
    ) -> Column:
        """Return the forecast ``step`` days ahead of the final state reached after ``n_observations`` days."""
        return (
            state["level"]
            + step * state["trend"]
            + get(state["seasons"], (n_observations + step - 1) % self.period)
        )

    def _path(self, state: Column) -> Column:
        return transform(
            horizon_steps(), lambda step: self.value_ahead(state, n_days(), step)
        )


def fit_block(
    rows: Sequence[tuple],
    period: int,
    weights: Sequence[float] | None,
    max_iterations: int,
) -> list[dict]:
    """Fit a block of series and return the ``fit`` struct fields for each."""
    series = [values for (values,) in rows]
    if weights is None:
        parameters, converged = _estimate_parameters(series, period, max_iterations)
    else:
        parameters, converged = [
            [*weights, *_first_period_state(values, period)] for values in series
        ], [True] * len(rows)
    return [
        fit | {"settled": bool(flag)}
        for fit, flag in zip(smooth_block(list(zip(series, parameters))), converged)
    ]


def smooth_block(rows: Sequence[tuple]) -> list[dict]:
    """Smooth each series in a block with its given weights and initial state. Return the parameters and final states."""
    parameters = np.array([params for _, params in rows])
    errors = compute_one_step_errors(
        _smooth, [values for values, _ in rows], parameters[:, None]
    )
    return [
        _build_fit_result(params, series_errors[:, 0].copy())
        for params, series_errors in zip(parameters, errors)
    ]


def _smooth(values: np.ndarray, parameters: np.ndarray) -> None:
    alpha, beta, gamma, level, trend, *seasons = np.moveaxis(parameters, -1, 0).copy()
    trend_weight = alpha * beta
    for day, error in enumerate(values):
        season = seasons[day % len(seasons)]
        level += trend
        error -= level
        error -= season
        level += alpha * error
        trend += trend_weight * error
        season += gamma * error


def _estimate_parameters(
    series: Sequence[np.ndarray], period: int, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise on unit-scaled sales, reparameterised as ``beta / alpha`` and ``gamma / (1 - alpha)``, both in [0, 1]."""
    scales = np.array([np.abs(values).max() or 1.0 for values in series])
    scaled = [values / scale for values, scale in zip(series, scales)]
    guesses = np.array([_initial_guesses(values, period) for values in scaled])
    unbounded = np.full(period + 2, np.inf)

    def smooth_with_ratios(values: np.ndarray, candidates: np.ndarray) -> None:
        _smooth(values, _ratios_to_weights(candidates))

    bounds = np.r_[0, 0, 0, -unbounded], np.r_[1, 1, 1, unbounded]
    solution, converged = minimise(
        smooth_with_ratios, scaled, guesses, *bounds, max_iterations
    )
    parameters = _ratios_to_weights(solution)
    parameters[:, 3:] *= scales[:, None]
    return parameters, converged


def _initial_guesses(values: np.ndarray, period: int) -> list[tuple]:
    grids = (
        (_first_period_state(values, period), FIRST_PERIOD_WEIGHT_GRID),
        (_mean_initial_state(values, period), AVERAGE_STATE_WEIGHT_GRID),
    )
    return [
        (alpha, beta / alpha, gamma / (1 - alpha), *state)
        for state, grid in grids
        for alpha, beta, gamma in grid
    ]


def _ratios_to_weights(candidates: np.ndarray) -> np.ndarray:
    parameters = candidates.copy()
    parameters[..., 1] *= candidates[..., 0]
    parameters[..., 2] *= 1 - candidates[..., 0]
    return parameters


def _first_period_state(values: np.ndarray, period: int) -> list[float]:
    """Initialise the level and seasonal components from the first period, and the trend from the first two."""
    level = values[:period].mean()
    return [
        level,
        (values[period : 2 * period].mean() - level) / period,
        *(values[:period] - level),
    ]


def _mean_initial_state(values: np.ndarray, period: int) -> list[float]:
    """Initialise with zero trend and whole-series seasonal means, which fit a stable store better than one noisy period."""
    seasons = np.array([values[phase::period].mean() for phase in range(period)])
    return [values[: 2 * period].mean(), 0.0, *(seasons - seasons.mean())]


def _build_fit_result(parameters: np.ndarray, errors: np.ndarray) -> dict:
    """Return the parameters, SSE and final state, which is the initial state plus the accumulated error updates."""
    (alpha, beta, gamma, level, trend), seasons = parameters[:5], parameters[5:]
    trends = trend + alpha * beta * np.cumsum(errors)
    return {
        **dict(
            zip(
                PARAMETER_FIELDS,
                (alpha, beta, gamma, level, trend, seasons, np.square(errors).sum()),
            )
        ),
        "level": level + trend + trends[:-1].sum() + alpha * errors.sum(),
        "trend": trends[-1],
        "seasons": seasons
        + gamma * np.bincount(np.arange(len(errors)) % len(seasons), errors),
    }
