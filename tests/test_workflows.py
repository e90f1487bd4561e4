"""Tests for the fitting, comparison and publishing jobs, based on invariants that any good fit must satisfy."""

from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error
from tests.support import run_sql, sales_by_series
from tillcast.models import Forecaster, SeasonalNaive
from tillcast.plans import backtests, forecasts
from tillcast.plans.diagnostics_sql import WEEKLY_DECOMPOSITION
from tillcast.plans.series_sql import ROLLING_STATS, STORE_SERIES

METRICS = ["mae", "rmse", "mape", "rmspe"]
MIN_DAYS = {
    "seasonal_naive": 1,
    "holt_winters": 14,
    "sarima": 28,
    "trend_seasonal": 28,
    "boosted_trees": 29,
}
HOLDOUT_JOBS = {
    "holt_winters": forecasts.forecast_holt_winters,
    "sarima": forecasts.forecast_sarima,
    "trend_seasonal": forecasts.forecast_trend_seasonal,
    "boosted_trees": forecasts.forecast_boosted_trees,
}


@cache
def result(job, spark, data_dir: str) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def compute_metrics(actual, forecast) -> list[float]:
    actual, error = np.asarray(actual), np.asarray(actual) - np.asarray(forecast)
    pct_error = (
        100 * error[actual != 0] / actual[actual != 0]
        if actual.any()
        else np.array([np.nan])
    )
    return [
        metric
        for e in (error, pct_error)
        for metric in (np.abs(e).mean(), np.sqrt(np.mean(e**2)))
    ]


def assert_ranked(leaderboard: pd.DataFrame, keys: list[str]) -> None:
    ordered = leaderboard.sort_values(["rmspe", "model"])
    assert (ordered["rank"] == ordered.groupby(keys).cumcount() + 1).all()
    assert (leaderboard.error.isna() == leaderboard.mae.notna()).all()


def assert_near_recent_level(projection: pd.DataFrame, series: dict) -> None:
    forecast_means = projection.groupby("series_id").forecast.mean()
    recent_means = np.array(
        [series[name][-56:].mean() for name in forecast_means.index]
    )
    assert forecast_means.between(0.8 * recent_means, 1.25 * recent_means).mean() > 0.5


@pytest.mark.parametrize("model", HOLDOUT_JOBS)
def test_series_with_enough_history_get_finite_holdout_forecasts(
    spark, awkward_dir, model
):
    holdout = result(HOLDOUT_JOBS[model], spark, awkward_dir).sort_values("step")
    expected = {
        name: y[-28:]
        for name, y in sales_by_series(awkward_dir).items()
        if len(y) - 28 >= MIN_DAYS[model]
    }
    assert set(holdout.series_id) == set(expected)
    assert np.isfinite(holdout.forecast).all() and (holdout.forecast >= 0).all()
    for name, group in holdout.groupby("series_id"):
        assert list(group.step) == list(range(1, 29))
        np.testing.assert_allclose(group.actual, expected[name])


@pytest.mark.parametrize("model", HOLDOUT_JOBS)
def test_model_outperforms_training_mean_for_most_series_and_network(
    spark, medium_dir, model
):
    series = sales_by_series(medium_dir)
    outperforms_mean = {
        name: compute_metrics(group.actual, group.forecast)[1]
        < compute_metrics(group.actual, series[name][:-28].mean())[1]
        for name, group in result(HOLDOUT_JOBS[model], spark, medium_dir).groupby(
            "series_id"
        )
    }
    assert (
        np.mean(list(outperforms_mean.values())) > 0.5 and outperforms_mean["network"]
    )


def test_band_coverage_counts_observed_holdout_days(spark, awkward_dir):
    filled = run_sql(awkward_dir, STORE_SERIES).to_pandas()
    holdout = result(forecasts.forecast_holt_winters, spark, awkward_dir).merge(
        filled[~filled.is_imputed]
    )
    below = holdout.actual < 0.9 * holdout.forecast
    above = holdout.actual > 1.1 * holdout.forecast
    by_week = pd.DataFrame(
        {"below": below, "inside": ~below & ~above, "above": above}
    ).groupby((holdout.step + 6) // 7)
    expected = pd.concat([by_week.size(), by_week.mean()], axis=1).reset_index()
    np.testing.assert_allclose(
        backtests.band_coverage(spark, awkward_dir).orderBy("week").collect(), expected
    )


class FailingForecaster(Forecaster):
    name = "broken_job"

    def predict(self, histories, keys):
        return histories.withColumn(
            "prediction", raise_error(lit("out of order")).cast("array<double>")
        )


class FailingRefitForecaster(SeasonalNaive):
    def predict(self, histories, keys):
        return (
            super() if "actual" in histories.columns else FailingForecaster()
        ).predict(histories, keys)
