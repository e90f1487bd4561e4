"""Tests for the seasonal naive baseline and the per-series Holt-Winters, SARIMA and trend-seasonal models."""

import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import weekday

from tests.support import (
    collect_by_store,
    make_histories_df,
    on,
    run_sql,
    sales_by_series,
)
from tillcast.models import HoltWinters, Sarima, SeasonalNaive, TrendSeasonal
from tillcast.models.sarima import _compute_innovations
from tillcast.operators.histories import split_holdout, with_horizon
from tillcast.plans import forecasts
from tillcast.plans.series_sql import WEEKDAY_MEDIANS

WEEKLY_SEASONALITY = np.array([120.0, 20, -30, -40, 10, 70, -150])
FITTED_MODELS = ["holt_winters", "sarima", "trend_seasonal"]


def make_weekly_sales(n: int, seed: int = 0, noise: float = 20.0) -> np.ndarray:
    return (
        1000
        + np.resize(WEEKLY_SEASONALITY, n)
        + np.random.default_rng(seed).normal(0, noise, n)
    )


def holt_winters_sse(y, alpha, beta, gamma, level, trend, seasonals) -> float:
    seasonals, sse = list(seasonals), 0.0
    for t, value in enumerate(y.tolist()):
        error = value - level - trend - seasonals[t % 7]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonals[t % 7] += gamma * error
        sse += error**2
    return sse


def sarima_sse(y, ar, ma, sar, sma) -> float:
    y, w, e = y.tolist(), [0.0] * len(y), [0.0] * len(y)
    for t in range(8, len(y)):
        w[t] = y[t] - y[t - 1] - y[t - 7] + y[t - 8]
        e[t] = w[t] - ar * w[t - 1] - sar * w[t - 7] + ar * sar * w[t - 8]
        e[t] -= ma * e[t - 1] + sma * e[t - 7] + ma * sma * e[t - 8]
    return sum(innovation**2 for innovation in e)


def test_seasonal_naive_repeats_last_week(spark):
    rows = collect_by_store(
        SeasonalNaive().forecast(
            with_horizon(make_histories_df(spark, {1: range(1, 11), 2: [5, 6, -7]}), 9)
        )
    )
    assert rows[1].forecast == [4, 5, 6, 7, 8, 9, 10, 4, 5]
    assert rows[2].forecast == [-7, -7, -7, -7, 5, 6, -7, -7, -7]


@pytest.mark.parametrize(
    "model",
    [HoltWinters(), HoltWinters(period=14), Sarima(), Sarima((0, 1, 0), (0, 1, 0), 14)],
)
def test_linear_trend_with_weekly_seasonality_is_forecast_exactly(spark, model):
    sales = make_weekly_sales(160, noise=0) + 3 * np.arange(160)
    (row,) = model.forecast(
        split_holdout(make_histories_df(spark, {1: sales}), 30)
    ).collect()
    assert row.forecast == pytest.approx(row.actual, abs=1e-3)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_holt_winters_fit_is_admissible_and_no_worse_than_grid_search(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    series = {name: y for name, y in sales_by_series(data_dir).items() if len(y) >= 14}
    rows = forecasts.fit_holt_winters(spark, data_dir).collect()
    assert {row.series_id: row.n_days for row in rows} == {
        name: len(y) for name, y in series.items()
    }
    for row in rows:
        y = series[row.series_id]
        assert 0 <= row.beta <= row.alpha <= 1 and 0 <= row.gamma <= 1 - row.alpha
        assert row.sse == pytest.approx(
            holt_winters_sse(y, *row[2:8]), rel=1e-9, abs=1e-6
        )
        initial_state = (
            y[:7].mean(),
            (y[7:14].mean() - y[:7].mean()) / 7,
            y[:7] - y[:7].mean(),
        )
        grid = product((0.05, 0.1, 0.2, 0.4, 0.7), (0, 0.01), (0, 0.1, 0.25))
        assert (
            row.sse
            <= min(holt_winters_sse(y, *params, *initial_state) for params in grid)
            + 1e-6
        )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_sarima_fit_is_no_worse_than_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series = {name: y for name, y in sales_by_series(data_dir).items() if len(y) >= 28}
    rows = forecasts.fit_sarima(spark, data_dir).collect()
    assert {row.series_id: row.n_days for row in rows} == {
        name: len(y) for name, y in series.items()
    }
    for row in rows:
        y = series[row.series_id]
        assert row.sse == pytest.approx(sarima_sse(y, *row[2:6]), rel=1e-7, abs=1e-6)
        grid = product((0, 0.3), (-0.9, -0.6, 0), repeat=2)
        assert (
            row.sse <= min(sarima_sse(y, *coefficients) for coefficients in grid) + 1e-6
        )


def test_sarima_recovers_known_coefficients(spark):
    ar, ma, sar, sma = true_coefficients = (0.5, -0.2, -0.3, -0.6)
    e = np.random.default_rng(4).normal(size=4000)
    w = np.zeros(4000)
    y = np.zeros(4000)
    for t in range(8, 4000):
        w[t] = ar * w[t - 1] + sar * w[t - 7] - ar * sar * w[t - 8]
        w[t] += e[t] + ma * e[t - 1] + sma * e[t - 7] + ma * sma * e[t - 8]
        y[t] = w[t] + y[t - 1] + y[t - 7] - y[t - 8]
    fit = Sarima().fit(make_histories_df(spark, {1: y})).first().fit
    assert fit.ar + fit.ma + fit.sar + fit.sma == pytest.approx(
        true_coefficients, abs=0.08
    )


def test_sarima_supports_non_default_orders(spark):
    y = np.random.default_rng(5).normal(size=3000)
    for t in range(2, len(y)):
        y[t] += 0.6 * y[t - 1] - 0.3 * y[t - 2]
    fit = (
        Sarima((2, 0, 0), (0, 0, 0))
        .fit(with_horizon(make_histories_df(spark, {1: y}), 1))
        .first()
        .fit
    )
    assert (
        fit.ar == pytest.approx([0.6, -0.3], abs=0.05)
        and fit.ma == fit.sar == fit.sma == []
    )
    assert fit.prediction == pytest.approx([fit.ar[0] * y[-1] + fit.ar[1] * y[-2]])


def test_diverging_series_reports_error_without_failing_others(spark):
    histories_df = with_horizon(
        make_histories_df(spark, {1: make_weekly_sales(900), 2: [5] * 900}), 7
    )
    rows = collect_by_store(Sarima(coefficients=(0, 9, 0, 0)).forecast(histories_df))
    assert rows[1].forecast is None and "finite" in rows[1].error
    assert rows[2].forecast == [5] * 7 and rows[2].error is None


def test_trend_seasonal_recovers_promo_lift_and_final_slope(spark):
    t = np.arange(1100)
    promo = np.random.default_rng(6).random(len(t)) < 0.4
    sales = (
        make_weekly_sales(len(t))
        + t
        - 1.5 * np.maximum(t - 560, 0)
        + 80 * np.sin(t / 58.13)
        + 250 * promo
    )
    coefficients = (
        TrendSeasonal()
        .coefficients(make_histories_df(spark, {1: sales}, promo=promo))
        .toPandas()
    )
    totals = coefficients.groupby("term").coefficient.sum()
    assert (
        totals["promo"] == pytest.approx(250, abs=5) and "school_holiday" not in totals
    )
    assert totals["slope"] + totals["slope_change"] == pytest.approx(-0.5, abs=0.05)
    changepoint = (
        coefficients[coefficients.term == "slope_change"]
        .sort_values("coefficient")
        .iloc[0]
    )
    assert abs((changepoint.since - on(560)).days) < 40


def test_yearly_seasonality_is_stable_when_one_day_is_added(spark):
    sales = make_weekly_sales(731) + 300 * np.sin(2 * np.pi * np.arange(731) / 365.25)
    fits = collect_by_store(
        TrendSeasonal().fit(make_histories_df(spark, {730: sales[:730], 731: sales}))
    )
    shorter, longer = (
        fits[length].fit.yearly_sin + fits[length].fit.yearly_cos
        for length in (730, 731)
    )
    assert shorter == pytest.approx(longer, abs=2)
    assert np.hypot(longer[0], longer[10]) == pytest.approx(300, rel=0.1)


def test_coefficient_table_reproduces_forecast(spark, small_dir):
    coefficients = forecasts.fit_trend_seasonal(spark, small_dir, "network").toPandas()
    assert coefficients.groupby("component").size().to_dict() == {
        "effects": 2,
        "trend": 27,
        "weekly": 6,
        "yearly": 20,
    }
    histories_df = with_horizon(
        make_histories_df(spark, {1: make_weekly_sales(800)}), 1
    )
    expected, date = 0.0, on(800)
    for row in TrendSeasonal().coefficients(histories_df).collect():
        if row.component == "trend":
            expected += row.coefficient * (
                1 if row.term == "intercept" else (date - row.since).days
            )
        else:
            cycles = (
                np.datetime64(date).astype(int)
                * row.position
                / {"weekly": 7, "yearly": 365.25}[row.component]
            )
            expected += row.coefficient * getattr(np, row.term)(2 * np.pi * cycles)
    assert TrendSeasonal().forecast(histories_df).first().forecast == pytest.approx(
        [expected]
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_trend_seasonal_components_sum_to_forecast(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily = forecasts.forecast_trend_seasonal(spark, data_dir).withColumn(
        "day_of_week", weekday("date") + 1
    )
    daily = (
        daily.toPandas()
        .merge(run_sql(data_dir, WEEKDAY_MEDIANS).to_pandas().fillna(0))
        .sort_values("step")
    )
    np.testing.assert_allclose(
        daily.forecast,
        (daily.trend + daily.weekly + daily.yearly + daily.effects).clip(0),
    )
    for _, group in daily.groupby("series_id"):
        np.testing.assert_allclose(np.diff(group.trend, 2), 0, atol=1e-6)
        np.testing.assert_allclose(group.weekly.rolling(7).sum().dropna(), 0, atol=1e-6)
        median_covariates = group[["promo", "school_holiday"]].to_numpy()
        np.testing.assert_allclose(
            median_covariates @ np.linalg.lstsq(median_covariates, group.effects)[0],
            group.effects,
            atol=1e-6,
        )


def test_planned_day_forecasts_are_consistent_with_status(
    spark, awkward_dir, no_broadcast
):
    planned_days = run_sql(
        awkward_dir,
        """
        SELECT plan_id, promo, school_holiday,
            CASE WHEN open = 0 THEN 'closed' WHEN n >= 28 AND date > last THEN 'ok' ELSE 'no_model' END AS expected
        FROM planned_days LEFT JOIN (
            SELECT store, max(date) AS last, max(date) - min(date) + 1 AS n FROM store_days
            WHERE open = 1 AND sales IS NOT NULL GROUP BY store
        ) USING (store)
        """,
    )
    daily = (
        forecasts.forecast_planned_days(spark, awkward_dir)
        .toPandas()
        .merge(planned_days.to_pandas())
    )
    assert len(daily) == len(planned_days) and (daily.status == daily.expected).all()
    forecast = daily.set_index("status").forecast
    assert (
        (forecast["closed"] == 0).all()
        and forecast["no_model"].isna().all()
        and (forecast["ok"] >= 0).all()
    )
    grouped_by_inputs = daily.groupby(
        ["store", "date", "status", "promo", "school_holiday"], dropna=False
    )
    assert grouped_by_inputs.forecast.nunique().max() == 1


def test_planned_day_forecasts_are_close_to_reported_sales(spark, medium_dir):
    actuals = run_sql(
        medium_dir,
        "SELECT store, date, sales FROM day_reports WHERE sales > 0 AND store IS NOT NULL",
    )
    daily = (
        forecasts.forecast_planned_days(spark, medium_dir)
        .where("status = 'ok'")
        .toPandas()
        .merge(actuals.to_pandas())
    )
    assert (abs(daily.forecast - daily.sales) / daily.sales).median() < 0.15


def test_autoregressive_factors_are_applied_in_place():
    orders = Sarima((2, 0, 0), (3, 0, 0)).orders
    sales = make_weekly_sales(1000)
    block = np.tile(sales[:, None, None], (1, 50, 6))
    tracemalloc.start()
    _compute_innovations(orders, block, np.tile([0.5, 0.2, 0.3, 0.0, 0.1], (50, 6, 1)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    ar_polynomial = np.convolve(
        [1, -0.5, -0.2], np.r_[1, np.zeros(6), -0.3, np.zeros(13), -0.1]
    )
    np.testing.assert_allclose(block[:, 0, 0], np.convolve(sales, ar_polynomial)[:1000])
    assert peak_bytes < block.nbytes / 2
