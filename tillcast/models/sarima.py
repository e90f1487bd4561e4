"""Seasonal ARIMA without a constant, fitted by conditional least squares (Box and Jenkins 1970).

With B the backshift operator, m the period and w the differenced sales, the default orders give
``(1 - ar B)(1 - sar B^m) w = (1 + ma B)(1 + sma B^m) e``. Pre-sample differences and innovations are assumed to be 0.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from tillcast.models.base import FittedForecaster
from tillcast.models.least_squares import (
    MAX_ITERATIONS,
    minimise,
    compute_one_step_errors,
)
from tillcast.operators.histories import sales
from tillcast.operators.per_series import map_blocks
from tillcast.options import DAYS_PER_WEEK, validate_int_range

TERMS = ("ar", "ma", "sar", "sma")
PREDICTION_SCHEMA = {"prediction": "array<double>"}

# Initial guesses for the first coefficient of each term. The optimizer starts from the best combination.
START_AR, START_MA = (0.0, 0.3), (0.0, -0.6, -0.9)
MIN_PERIODS = 4
# Number of days of a block to filter at once; small enough to fit in the CPU cache.
CHUNK_DAYS = 16


class SarimaOrders(NamedTuple):
    """The number of coefficients per term, the differencing orders and the seasonal period."""

    ar: int
    differences: int
    ma: int
    sar: int
    seasonal_differences: int
    sma: int
    period: int

    def sizes(self) -> list[int]:
        return [self.ar, self.ma, self.sar, self.sma]

    def split(self, coefficients: np.ndarray) -> list[np.ndarray]:
        """Split the coefficients along the first axis into the ar, ma, sar and sma terms."""
        return np.split(coefficients, np.cumsum(self.sizes())[:-1])

    def differencing(self) -> np.ndarray:
        lags = [1] * self.differences + [self.period] * self.seasonal_differences
        return reduce(
            np.convolve, (_lag_polynomial([-1.0], lag) for lag in lags), np.ones(1)
        )


class Sarima(FittedForecaster):
    """Seasonal ARIMA of ``order`` (p, d, q) and ``seasonal_order`` (P, D, Q), estimated per series.

    Stationarity and invertibility are not enforced. Pass fixed ``coefficients``, in the order ar, ma, sar, sma, to
    skip estimation.
    """

    name = "sarima"
    fields = (
        dict.fromkeys(TERMS, "array<double>")
        | {"sse": "double", "settled": "boolean"}
        | PREDICTION_SCHEMA
    )

    def __init__(
        self,
        order: Sequence[int] = (1, 1, 1),
        seasonal_order: Sequence[int] = (1, 1, 1),
        period: int = DAYS_PER_WEEK,
        coefficients: Sequence[float] | None = None,
        max_iterations: int = MAX_ITERATIONS,
    ):
        if len(order) != 3 or len(seasonal_order) != 3:
            raise ValueError("order and seasonal_order each take three numbers")
        validated_orders = (
            validate_int_range("an order", value, 0)
            for value in (*order, *seasonal_order)
        )
        self.orders = orders = SarimaOrders(
            *validated_orders, validate_int_range("period", period, 2)
        )
        if coefficients is not None and len(coefficients) != sum(orders.sizes()):
            raise ValueError(
                f"these orders take {sum(orders.sizes())} coefficients, not {len(coefficients)}"
            )
        self.coefficients = coefficients
        self.max_iterations = validate_int_range("max_iterations", max_iterations)
        lookback_days = len(orders.differencing()) + max(
            orders.ar + orders.sar * period, orders.ma + orders.sma * period
        )
        self.min_days = max(MIN_PERIODS * period, lookback_days)

    def fit(self, histories: DataFrame) -> DataFrame:
        """Add a ``fit`` struct with each term's coefficients, the SSE and, given a ``horizon``, the prediction."""
        horizon = col("horizon") if "horizon" in histories.columns else lit(0)
        fit_func = partial(
            fit_block,
            orders=self.orders,
            known=self.coefficients,
            max_iterations=self.max_iterations,
        )
        return histories.withColumn(
            "fit", map_blocks(fit_func, self.fields, [sales(), horizon], self.min_days)
        )

    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.fit(histories).select(
            *histories.columns, "fit.prediction", "fit.error"
        )

    def resume(self, fitted: DataFrame) -> DataFrame:
        """Forecast by applying the saved coefficients to the full history, without refitting."""
        saved_coefficients = concat(*(f"fit.{term}" for term in TERMS))
        inputs = [
            when(saved_coefficients.isNotNull(), sales()).otherwise(array()),
            col("horizon"),
            saved_coefficients,
        ]
        result = map_blocks(
            partial(run_block, orders=self.orders),
            PREDICTION_SCHEMA,
            inputs,
            self.min_days,
        )
        return fitted.withColumn("prediction", result["prediction"])


def fit_block(
    rows: Sequence[tuple],
    orders: SarimaOrders,
    known: Sequence[float] | None,
    max_iterations: int,
) -> list[dict]:
    """Fit a block of (values, horizon) rows and return the ``fit`` fields for each."""
    coefficients, converged = [known] * len(rows), [True] * len(rows)
    if known is None:
        differenced = [
            np.convolve(values, orders.differencing(), "valid") for values, _ in rows
        ]
        recursion = partial(_compute_innovations, orders)
        initial_guesses = np.tile(_initial_guesses(orders), (len(rows), 1, 1))
        coefficients, converged = minimise(
            recursion, differenced, initial_guesses, max_iterations=max_iterations
        )
    fits = run_block(
        [(*row, params) for row, params in zip(rows, coefficients)], orders
    )
    return [
        fit | {"settled": bool(has_converged)}
        for fit, has_converged in zip(fits, converged)
    ]


def run_block(rows: Sequence[tuple], orders: SarimaOrders) -> list[dict]:
    """Compute the sum of squared errors and the prediction for each (values, horizon, coefficients) row in a block."""
    differenced = [
        np.convolve(values, orders.differencing(), "valid") for values, _, _ in rows
    ]
    recursion = partial(_compute_innovations, orders)
    coefficients = np.array([params for _, _, params in rows], float)
    block_innovations = (
        errors[:, 0].copy()
        for errors in compute_one_step_errors(
            recursion, differenced, coefficients[:, None]
        )
    )
    return [
        {
            **dict(zip(TERMS, orders.split(params))),
            "sse": np.square(innovations).sum(),
            "prediction": _forecast_recursively(
                orders, params, values, innovations, horizon
            ),
        }
        for (values, horizon, _), params, innovations in zip(
            rows, coefficients, block_innovations
        )
    ]


def _initial_guesses(orders: SarimaOrders) -> np.ndarray:
    grid = product(START_AR, START_MA, START_AR, START_MA)
    return np.array(
        [
            np.hstack(
                [v * np.eye(1, size)[0] for v, size in zip(guess, orders.sizes())]
            )
            for guess in grid
        ]
    )


def _compute_innovations(
    orders: SarimaOrders, values: np.ndarray, trials: np.ndarray
) -> None:
    """Apply both AR filters in place, last days first, then invert both MA filters day by day."""
    ar, ma, sar, sma = orders.split(np.moveaxis(trials, -1, 0).copy())
    for weights, lag_step in ((ar, 1), (sar, orders.period)):
        terms = _lag_terms(weights, lag_step)
        for end in range(len(values), 0, -CHUNK_DAYS):
            start = end - CHUNK_DAYS
            for contribution in [
                weight * values[max(start - lag, 0) : end - lag]
                for lag, weight in terms
                if lag < end
            ]:
                values[end - len(contribution) : end] -= contribution
    daily_views = list(values)
    for terms in (_lag_terms(ma, 1), _lag_terms(sma, orders.period)):
        for day, innovation in enumerate(daily_views):
            for lag, weight in terms:
                if lag <= day:
                    innovation -= weight * daily_views[day - lag]


def _lag_terms(weights: np.ndarray, lag_step: int) -> list[tuple[int, np.ndarray]]:
    return [(index * lag_step, weight) for index, weight in enumerate(weights, 1)]


def _forecast_recursively(
    orders: SarimaOrders,
    params: np.ndarray,
    values: np.ndarray,
    innovations: np.ndarray,
    horizon: int,
) -> np.ndarray:
    """Forecast ``horizon`` days ahead, with future innovations set to 0."""
    ar, ma, sar, sma = orders.split(params)
    ar_factors = (
        _lag_polynomial(-ar, 1),
        _lag_polynomial(-sar, orders.period),
        orders.differencing(),
    )
    ar_weights = reduce(np.convolve, ar_factors)[:0:-1]
    ma_polynomial = np.convolve(
        _lag_polynomial(ma, 1), _lag_polynomial(sma, orders.period)
    )
    extended = np.concatenate(
        [
            values,
            np.convolve(innovations, ma_polynomial)[len(innovations) :],
            np.zeros(horizon),
        ]
    )
    for day in range(len(values), len(values) + horizon):
        extended[day] -= ar_weights @ extended[day - len(ar_weights) : day]
    return extended[len(values) :][:horizon]


def _lag_polynomial(coefficients: Sequence[float], lag_step: int) -> np.ndarray:
    polynomial = np.zeros(len(coefficients) * lag_step + 1)
    polynomial[::lag_step] = [1.0, *coefficients]
    return polynomial
