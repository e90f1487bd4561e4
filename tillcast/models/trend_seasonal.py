"""Piecewise linear trend with Fourier seasonality and promotion and school-holiday effects (Taylor and Letham 2018).

Each series is fitted with one penalised regression. The coefficients are in sales units, so column expressions can
evaluate the model's components for any date and any planned covariate values.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    cos,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sin,
    struct,
    transform,
    unix_date,
    zip_with,
)

from tillcast.functions.arrays import array_sum
from tillcast.models.base import FittedForecaster
from tillcast.operators.covariates import (
    get_available_covariates,
    future_weekday_medians,
    weekday_median_on,
    with_weekday_medians,
)
from tillcast.operators.histories import last_date, sales, horizon_steps
from tillcast.operators.per_series import map_series
from tillcast.operators.series import SERIES_KEYS
from tillcast.options import validate_int_range

# Period in days and number of harmonics for each seasonality. Phases are relative to 1970-01-01.
FOURIER_SEASONALITIES = {"weekly": (7.0, 3), "yearly": (365.25, 10)}
# Changepoints are limited to this leading fraction of the history, so the last segment is long enough to extrapolate.
CHANGEPOINT_RANGE = 0.8
# Standard deviations of the priors, for sales scaled to at most 1 and a history scaled to length 1.
TREND_PRIOR, EFFECT_PRIOR = 5.0, 10.0
NOISE_FLOOR = 1e-8
# A fit has converged once an iteration changes the fitted values by less than this fraction of peak daily sales.
TOLERANCE = 1e-5

FIT_SCHEMA = {
    "intercept": "double",
    "slope": "double",
    "bend_days": "array<int>",
    "slope_changes": "array<double>",
    **{
        f"{seasonality}_{basis}": "array<double>"
        for seasonality in FOURIER_SEASONALITIES
        for basis in ("sin", "cos")
    },
    "effects": "array<double>",
    "settled": "boolean",
}


class TrendSeasonal(FittedForecaster):
    """Regression on a trend with up to ``bends`` changepoints, weekly and yearly seasonality, and available covariates.

    ``flexibility`` is the scale of the Laplace prior on the slope changes, which shrinks most of them to near 0.
    ``yearly_prior`` is the prior standard deviation of the yearly coefficients, as a fraction of peak daily sales. It
    is narrow because short histories confound yearly seasonality with the trend; it matters less with more years.
    """

    name = "trend_seasonal"
    min_days = 28
    covariates = ("promo", "school_holiday")
    fields = FIT_SCHEMA

    def __init__(
        self,
        bends: int = 25,
        flexibility: float = 0.05,
        yearly_prior: float = 0.03,
        max_iterations: int = 500,
    ):
        if not (flexibility > 0 and yearly_prior > 0):
            raise ValueError(
                f"flexibility and yearly_prior must be positive, not {flexibility!r} and {yearly_prior!r}"
            )
        self.settings = {
            "bends": validate_int_range("bends", bends, 0),
            "flexibility": flexibility,
            "wave_priors": {"weekly": EFFECT_PRIOR, "yearly": yearly_prior},
            "max_iterations": validate_int_range("max_iterations", max_iterations),
        }

    def fit(self, histories: DataFrame) -> DataFrame:
        """Add a ``fit`` struct with the coefficients, plus a column of weekday medians for each regressor."""
        regressors = get_available_covariates(histories, self.covariates)
        fit_func = partial(fit_series, **self.settings)
        inputs = [
            sales(),
            unix_date("first_date"),
            *(col("history")[name] for name in regressors),
        ]
        fit = map_series(fit_func, FIT_SCHEMA, inputs, self.min_days)
        return with_weekday_medians(histories, regressors).withColumn("fit", fit)

    def parts(
        self,
        fitted: DataFrame,
        date: Column,
        planned: Mapping[str, Column] | None = None,
    ) -> dict[str, Column]:
        """Return the ``trend``, ``weekly``, ``yearly`` and ``effects`` components for a date.

        Regressors without a ``planned`` value default to their weekday median.
        """
        day = datediff(date, "first_date")
        fit = col("fit")
        changepoint_terms = zip_with(
            fit.bend_days,
            fit.slope_changes,
            lambda start, delta: delta * greatest(day - start, lit(0)),
        )
        regressor_values = (
            coalesce(
                (planned or {}).get(name, lit(None)), weekday_median_on(date, name)
            )
            for name in get_available_covariates(fitted, self.covariates)
        )
        return {
            "trend": fit.intercept + fit.slope * day + array_sum(changepoint_terms),
            **{
                seasonality: _seasonal_component(seasonality, date)
                for seasonality in FOURIER_SEASONALITIES
            },
            "effects": reduce(
                add,
                (
                    fit.effects[index] * value
                    for index, value in enumerate(regressor_values)
                ),
                lit(0.0),
            ),
        }

    def value_on(
        self,
        fitted: DataFrame,
        date: Column,
        planned: Mapping[str, Column] | None = None,
    ) -> Column:
        """Return the sum of the components from :meth:`parts`."""
        return reduce(add, self.parts(fitted, date, planned).values())

    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.resume(self.fit(histories)).select(
            *histories.columns, "prediction", "fit.error"
        )

    def resume(self, fitted: DataFrame) -> DataFrame:
        """Forecast from the saved coefficients, using the current history's weekday medians as covariates."""
        regressors = get_available_covariates(fitted, self.covariates)
        # Zip the medians with the steps; otherwise Spark would recompute them from the history for every step.
        future_days = arrays_zip(
            horizon_steps().alias("step"),
            *(future_weekday_medians(name).alias(name) for name in regressors),
        )

        def predict_day(day: Column) -> Column:
            return self.value_on(
                fitted,
                date_add(last_date(), day.step),
                {name: day[name] for name in regressors},
            )

        return with_weekday_medians(fitted, regressors).withColumn(
            "prediction", transform(future_days, predict_day)
        )

    def coefficients(
        self, histories: DataFrame, keys: Sequence[str] = SERIES_KEYS
    ) -> DataFrame:
        """Return one row per series and coefficient: ``component``, ``term``, ``position``, ``since``, ``coefficient``.

        ``position`` numbers the harmonics and the slope changes; ``since`` is the date a trend term takes effect.
        The convergence flag ``settled`` is the same on all rows of a series.
        """
        fit = col("fit")
        zero_offset = array(lit(0))
        null_offsets = lit(None).cast("array<int>")
        term_groups = [
            ("trend", "intercept", array(fit.intercept), zero_offset),
            ("trend", "slope", array(fit.slope), zero_offset),
            ("trend", "slope_change", fit.slope_changes, fit.bend_days),
            *(
                (seasonality, basis, fit[f"{seasonality}_{basis}"], null_offsets)
                for seasonality in FOURIER_SEASONALITIES
                for basis in ("sin", "cos")
            ),
            *(
                ("effects", name, array(fit.effects[index]), null_offsets)
                for index, name in enumerate(
                    get_available_covariates(histories, self.covariates)
                )
            ),
        ]
        field_names = ("component", "term", "values", "days")
        structs = (
            struct(*(lit(value).alias(name) for name, value in zip(field_names, group)))
            for group in term_groups
        )
        terms_df = self.fit(histories).select(
            *keys, "first_date", "fit.settled", inline(array(*structs))
        )
        exploded_df = terms_df.select(
            "*", posexplode("values").alias("index", "coefficient")
        )
        return exploded_df.filter(isnotnull("coefficient")).select(
            *keys,
            "component",
            "term",
            (col("index") + 1).alias("position"),
            date_add("first_date", get("days", col("index"))).alias("since"),
            "coefficient",
            "settled",
        )


def _seasonal_component(name: str, date: Column) -> Column:
    period, _ = FOURIER_SEASONALITIES[name]
    angle = unix_date(date) % period * (2 * math.pi / period)
    sines = transform(
        f"fit.{name}_sin", lambda weight, index: weight * sin(angle * (index + 1))
    )
    cosines = transform(
        f"fit.{name}_cos", lambda weight, index: weight * cos(angle * (index + 1))
    )
    return array_sum(sines) + array_sum(cosines)


def fit_series(
    values: np.ndarray,
    first_day: int,
    *regressors: np.ndarray,
    bends: int,
    flexibility: float,
    wave_priors: Mapping[str, float],
    max_iterations: int,
) -> dict:
    """Fit one series that starts ``first_day`` days after 1970-01-01 and return its ``fit`` fields."""
    n = len(values)
    scale = np.abs(values).max() or 1.0
    days = np.arange(n)
    last_changepoint = int(n * CHANGEPOINT_RANGE) - 1
    changepoints = np.rint(
        np.linspace(0, last_changepoint, min(bends, last_changepoint) + 1)[1:]
    ).astype(np.int32)
    features = np.nan_to_num(np.array(regressors, float).reshape(-1, n).T)
    feature_means = features.mean(axis=0)
    feature_ranges = np.where(
        np.ptp(features, axis=0) > 0, np.ptp(features, axis=0), np.inf
    )

    # For each term: its design matrix columns, their scaling divisor and the standard deviation of its prior.
    terms = {
        "slope_changes": (
            np.maximum(days[:, None] - changepoints, 0),
            n - 1,
            flexibility,
        ),
        "intercept": (np.ones((n, 1)), 1, TREND_PRIOR),
        "slope": (days[:, None], n - 1, TREND_PRIOR),
        "effects": (features - feature_means, feature_ranges, EFFECT_PRIOR),
    }
    for seasonality, (period, harmonics) in FOURIER_SEASONALITIES.items():
        angles = np.outer((days + first_day) % period, np.arange(1, harmonics + 1)) * (
            2 * math.pi / period
        )
        prior = wave_priors[seasonality]
        terms |= {
            f"{seasonality}_sin": (np.sin(angles), 1, prior),
            f"{seasonality}_cos": (np.cos(angles), 1, prior),
        }

    design = np.hstack([columns / divisor for columns, divisor, _ in terms.values()])
    column_counts = [columns.shape[1] for columns, _, _ in terms.values()]
    priors = np.repeat([prior for _, _, prior in terms.values()], column_counts)
    map_estimate, converged = _fit_map_estimate(
        design, values / scale, priors, len(changepoints), max_iterations
    )
    term_weights = np.split(map_estimate, np.cumsum(column_counts)[:-1])
    fit = {
        name: weights * scale / divisor
        for (name, (_, divisor, _)), weights in zip(terms.items(), term_weights)
    }
    intercept = fit["intercept"][0] - fit["effects"] @ feature_means
    return fit | {
        "intercept": intercept,
        "slope": fit["slope"][0],
        "bend_days": changepoints,
        "settled": converged,
    }


def _fit_map_estimate(
    design: np.ndarray,
    target: np.ndarray,
    priors: np.ndarray,
    n_sparse: int,
    max_iterations: int,
) -> tuple[np.ndarray, bool]:
    """Return the MAP weights and a convergence flag, using iteratively reweighted ridge regression.

    The first ``n_sparse`` priors are treated as Laplace priors. The noise variance is re-estimated on each iteration.
    """
    gram = design.T @ design
    moments = design.T @ target
    sum_squares = target @ target
    prior_variances = priors**2
    noise_variance = max(target.var(), NOISE_FLOOR)
    weights = np.zeros(len(priors))
    for _ in range(max_iterations):
        prev_weights = weights
        weights = np.linalg.solve(
            gram + np.diag(noise_variance / prior_variances), moments
        )
        if (weights - prev_weights) @ gram @ (
            weights - prev_weights
        ) < TOLERANCE**2 * len(target):
            return weights, True
        noise_variance = max(
            (sum_squares - weights @ (2 * moments - gram @ weights)) / len(target),
            NOISE_FLOOR,
        )
        prior_variances[:n_sparse] = priors[:n_sparse] * (
            np.abs(weights[:n_sparse]) + NOISE_FLOOR
        )
    return weights, False
