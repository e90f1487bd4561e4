"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

import math

import pytest

from tests.support import collect_column, day, days, on, write_tables
from tillcast.plans import (
    backtests,
    diagnostics,
    exploration,
    forecasts,
    planners,
    series,
)


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect()), key=repr) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def make_planner_forecasts(store, model, values, start=0):
    return [
        {"store": store, "model": model, "date": on(n), "forecast": x}
        for n, x in enumerate(values, start)
    ]


def test_closure_requires_at_least_fourteen_days(spark, tmp_path):
    rows = [
        day(1, 0),
        day(1, 14),
        day(1, 20, open=0),
        day(1, 20, open=0),
        day(1, 29),
        day(1, 60, open=0),
    ]
    assert_rows(
        exploration.closure_spells(spark, write_tables(tmp_path, store_days=rows)),
        (1, on(15), on(28), 14, 13),
    )


def test_holiday_effect(spark, tmp_path):
    rows = [
        day(1, 0, 100),
        day(1, 1, 300, state_holiday=None),
        day(1, 2, None),
        day(1, 3, 50, open=None),
    ]
    rows += [day(1, 4, 0, open=0, state_holiday="a"), day(1, 5, school_holiday=2)]
    effects_df = exploration.holiday_effect(
        spark, write_tables(tmp_path, store_days=rows)
    )
    assert_rows(effects_df, ("0", 0, 4, 0.75, 200), ("a", 0, 1, 0, None))


def test_sales_customers_regression(spark, tmp_path):
    rows = [
        day(1, 0, sales, customers=n) for n, sales in ((1, 10), (2, 30), (3, 20))
    ] + [day(1, 0, 70, promo=1)] * 2
    regression_df = exploration.sales_customers_relation(
        spark, write_tables(tmp_path, store_days=rows)
    )
    assert_rows(
        regression_df,
        ("No Promo", 3, 5, 10, 0.5, 10),
        ("Promo", 2, None, None, None, 7),
    )


def test_baseline_errors_by_step_and_by_segment(spark, tmp_path):
    rows = (
        days(1, [110] + [100] * 28)
        + days(2, [160] + [200] * 28)
        + days(3, [10] + [0] * 28)
        + days(4, [9] * 28)
    )
    stores = [
        {"store": store, "store_type": "a", "assortment": "c"} for store in (1, 2)
    ]
    data_dir = write_tables(tmp_path, store_days=rows, stores=stores)
    step_errors_df = backtests.error_by_step(spark, data_dir).filter("step = 28")
    assert_rows(step_errors_df, (28, 3, 20, math.sqrt(600), 15, math.sqrt(250)))
    assert_rows(backtests.segment_backtest(spark, data_dir), ("a", "c", 30, 30, 10, 10))


def test_gap_spanning_cutoff_is_excluded_from_training_and_scoring(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, store_days=days(1, [100] * 10) + [day(1, 20, 200), day(1, 40, 50)]
    )
    expected_scores = (1, on(9), 2, 75, math.sqrt(6250), 75, math.sqrt(6250))
    assert_rows(backtests.leak_free_backtest(spark, data_dir), expected_scores)
    assert_rows(
        series.series_coverage(spark, data_dir, "stores"),
        ("store_1", on(0), on(40), 41, 29, 19),
    )


def test_planner_forecast_leaderboard(spark, tmp_path):
    planner_forecasts = make_planner_forecasts(
        1, "close", [110, 160, 10, 999]
    ) * 2 + make_planner_forecasts(1, "absent", [100, None, 0])
    data_dir = write_tables(
        tmp_path, store_days=days(1, [100, 200, 0]), planner_forecasts=planner_forecasts
    )
    scored_row = (1, "close", 3, 20, math.sqrt(600), 15, math.sqrt(250), 1)
    assert_rows(
        planners.forecast_leaderboard(spark, data_dir),
        (1, "absent", 3, None, None, None, None, 2),
        scored_row,
    )


def test_skill_is_ratio_of_model_error_to_baseline_error(spark, tmp_path):
    rows = days(1, [80] + [100] * 28) + days(2, [80] + [100] * 28) + days(3, [100] * 29)
    planner_forecasts = (
        make_planner_forecasts(1, "m", [90], 5)
        + make_planner_forecasts(2, "m", [140], 5)
        + make_planner_forecasts(3, "m", [1], 5)
    )
    data_dir = write_tables(
        tmp_path, store_days=rows, planner_forecasts=planner_forecasts
    )
    assert_rows(
        planners.skill_against_naive(spark, data_dir), ("m", 2, 1, (0.5 + 2) / 2)
    )


def test_published_forecasts_round_half_to_even(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        planner_forecasts=make_planner_forecasts(1, "m", [2.5, 3.5, -4, math.nan]),
    )
    published_df = planners.publish_forecast_band(spark, data_dir).drop(
        "store", "model", "date"
    )
    assert_rows(
        published_df,
        (0, 0, 0, 0),
        (2.5, 2.25, 2.75, 2),
        (3.5, 3.15, 3.85, 4),
        (None,) * 4,
    )


def test_fortnightly_peak_on_linear_trend_has_full_seasonal_strength(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, store_days=days(1, [3 * n + 140 * (n % 14 == 2) for n in range(28)])
    )
    profile = collect_column(
        diagnostics.seasonal_profiles(spark, data_dir, "stores"), "seasonal", "phase"
    )
    assert profile == pytest.approx([-10, -10, 130] + [-10] * 11)
    assert_rows(
        diagnostics.seasonal_strength(spark, data_dir, "stores", [14, 30]),
        ("store_1", 14, 1),
    )


def test_single_spike_is_the_only_outlier(spark, tmp_path):
    # The spike of 700 adds 100 to that day's trend. The remaining 600 is averaged into that weekday's
    # seasonal component over the ten weeks where the trend is defined.
    data_dir = write_tables(
        tmp_path, store_days=days(1, [100 + 700 * (n == 38) for n in range(76)])
    )
    residual_std = math.sqrt((540**2 + 9 * 60**2 + 6 * 90**2 + 54 * 10**2) / 69)
    outliers_df = diagnostics.residual_outliers(spark, data_dir, "stores")
    assert_rows(outliers_df, ("store_1", on(38), 800, 260, 540 / residual_std))


def test_out_of_range_lag_falls_back_to_last_value(spark, tmp_path):
    planned_days = [
        {"plan_id": store, "store": store, "date": on(21)} for store in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, store_days=[day(1, 0, 0), day(1, 18, 180)], planned_days=planned_days
    )
    lags_df = series.date_offset_lookup(spark, data_dir)
    assert_rows(
        lags_df,
        (1, 1, on(21), 180, 140, 70, 180),
        (2, 2, on(21), None, None, None, None),
    )


def test_fixed_parameter_forecasts_after_last_day_spike(spark, tmp_path):
    data_dir = write_tables(tmp_path, store_days=days(1, [100] * 27 + [200]))
    holt_winters_forecast = collect_column(
        forecasts.holt_winters_given_weights(spark, data_dir, "stores", 7), "forecast"
    )
    assert holt_winters_forecast == pytest.approx(
        [120.2, 120.4, 120.6, 120.8, 121, 121.2, 121.4 + 10]
    )
    # The first forecast difference is (0.2 - 0.8) * 100, and each subsequent one is 0.2 times the previous.
    sarima_forecast = collect_column(
        forecasts.sarima_given_coefficients(spark, data_dir, "stores", 3), "forecast"
    )
    assert sarima_forecast == pytest.approx([140, 128, 125.6])
