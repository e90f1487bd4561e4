"""Tests for forecasting from saved fits, refitting stale models and empirical prediction intervals."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import day, days, make_report, run_sql, write_tables
from tests.test_statistical_models import make_weekly_sales
from tillcast.models import HoltWinters
from tillcast.operators.histories import with_horizon
from tillcast.plans.backtests import forecast_intervals
from tillcast.plans.forecasts import (
    fit_holt_winters,
    fit_sarima,
    sarima_given_coefficients,
)
from tillcast.plans.saved_fits import (
    fit_warnings,
    get_fits_table,
    forecast_saved_fits,
    refit_stale_models,
)
from tillcast.sources.outputs import OutputFolder

UNCHANGED, EXTENDED, MOVED, NEW, SHRUNK, GONE, RISING, STALLED = (
    f"store_{store}" for store in range(1, 9)
)
NOISY_SALES = make_weekly_sales(80).astype(int).tolist()


@pytest.fixture(scope="module")
def reported_dir(tmp_path_factory):
    linear_sales = list(range(100, 800, 10))
    history = [
        row for store in (1, 2, 3) for row in days(store, NOISY_SALES[:70])
    ] + days(4, NOISY_SALES[:10])
    history += (
        days(5, NOISY_SALES[:30])
        + days(6, NOISY_SALES[:14])
        + days(7, linear_sales)
        + days(8, linear_sales)
    )
    updates = (
        days(2, NOISY_SALES[70:], 70)
        + [day(3, -1)]
        + days(4, NOISY_SALES[10:20], 10)
        + days(7, [800, 810], 70)
    )
    updates += [day(5, n, open=0) for n in range(10, 30)] + [
        day(6, n, open=0) for n in range(14)
    ]
    updates += [day(8, 70, 730), day(8, 71, 0), day(8, 73, 760)]
    reports = [make_report(report_id, 0, row) for report_id, row in enumerate(updates)]
    return write_tables(
        tmp_path_factory.mktemp("reported"), store_days=history, day_reports=reports
    )


def reference_holt_winters_forecast(sales, fit, horizon):
    level, trend, seasonals = fit.level0, fit.trend0, list(fit.seasons0)
    for n, value in enumerate(sales):
        error = value - level - trend - seasonals[n % 7]
        level, trend = (
            level + trend + fit.alpha * error,
            trend + fit.alpha * fit.beta * error,
        )
        seasonals[n % 7] += fit.gamma * error
    return [
        level + step * trend + seasonals[(len(sales) + step - 1) % 7]
        for step in range(1, horizon + 1)
    ]


def test_only_stale_models_are_refitted(spark, reported_dir, out):
    rows_by_series = {
        row.series_id: row
        for row in refit_stale_models(spark, reported_dir, out).collect()
    }
    outcomes = {
        series_id: (row.action, row.n_new, row.n_days)
        for series_id, row in rows_by_series.items()
    }
    assert {
        series_id: outcomes[series_id]
        for series_id in outcomes.keys() - {EXTENDED, "network"}
    } == {
        UNCHANGED: ("kept", 0, 70),
        MOVED: ("refitted", 0, 71),
        NEW: ("new", 0, 20),
        SHRUNK: ("too_short", 0, None),
        RISING: ("kept", 2, 70),
        STALLED: ("refitted", 2, 74),
    }
    assert rows_by_series[RISING][2:4] == pytest.approx(
        [0, 100 * np.sqrt(((70 / 800) ** 2 + (70 / 810) ** 2) / 2)], abs=1e-3
    )
    assert rows_by_series[STALLED][2:4] == pytest.approx(
        [100 * np.sqrt(((70 / 730) ** 2 + (70 / 760) ** 2) / 2), 0], abs=1e-3
    )
    stores_df = (
        get_fits_table(OutputFolder(spark, out), HoltWinters())
        .read()
        .select("store")
        .dropna()
    )
    assert sorted(row.store for row in stores_df.collect()) == [1, 2, 3, 4, 7, 8]
    rerun_rows = refit_stale_models(spark, reported_dir, out).collect()
    assert {row.series_id: row[5:] for row in rerun_rows} == {
        series_id: row[5:] for series_id, row in rows_by_series.items()
    }


def test_diverging_forecast_is_flagged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, store_days=days(1, NOISY_SALES) + days(2, range(10, 400, 10))
    )
    flagged_rows = (
        fit_warnings(spark, data_dir, ["holt_winters", "sarima"])
        .where("series_id != 'network'")
        .collect()
    )
    assert {(row.series_id, row.model) for row in flagged_rows} == {
        ("store_2", "holt_winters"),
        ("store_2", "sarima"),
    }
    assert [row.peak_ratio for row in flagged_rows] == pytest.approx(
        [2190 / 390] * 2, rel=1e-3
    )


def test_interval_bounds_match_observed_error_quantiles(spark, tmp_path):
    # The single fold trains on constant sales of 100. Its errors range from -20 to 30 in steps of 2, and two holdout days are missing.
    holdout_sales = [80, None, None, *range(82, 131, 2)]
    data_dir = write_tables(
        tmp_path, store_days=days(1, [100] * 113 + holdout_sales) + days(2, [5] * 140)
    )
    intervals_df = forecast_intervals(
        spark, data_dir, scope="stores", model="seasonal_naive"
    ).where("step = 1")
    store_1_row, store_2_row = intervals_df.orderBy("series_id").collect()
    assert store_1_row[3:] == pytest.approx(
        (26, 118, 118 - 15, 118 + 25)
    ) and store_2_row[3:] == (0, 5, None, None)


def test_intervals_cover_most_subsequently_reported_sales(spark, medium_dir):
    reported_sales = run_sql(
        medium_dir,
        "SELECT 'store_' || store AS series_id, date, sales FROM day_reports WHERE sales > 0",
    )
    merged_pdf = (
        forecast_intervals(spark, medium_dir)
        .toPandas()
        .merge(reported_sales.to_pandas())
    )
    assert (
        0.6 < merged_pdf.sales.between(merged_pdf.lower, merged_pdf.upper).mean() < 0.95
    )
