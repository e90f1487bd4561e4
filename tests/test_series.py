import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    days,
    make_df,
    make_histories_df,
    on,
    make_series_df,
)
from tillcast.operators.histories import (
    build_expanding_folds,
    split_holdout,
    n_days,
    pack,
    unpack,
)
from tillcast.operators.series import (
    COVARIATES,
    Scope,
    with_series_id,
    build_daily_series,
    build_store_calendars,
)
from tillcast.operators.windows import (
    LOG_DIFFERENCED,
    changes,
    build_training_rows,
    with_rolling_stats,
)
from tillcast.plans.inputs import read_series


def test_closed_day_is_linearly_interpolated(spark):
    df = make_df(
        spark,
        "store_days",
        [day(1, 5, 100), day(1, 6, 0, open=0), day(1, 7, 200, promo=1)],
    )
    sunday = build_daily_series(df, "stores", ["promo"]).orderBy("date").collect()[1]
    assert (sunday.date, sunday.sales, sunday.promo, sunday.is_imputed) == (
        on(6),
        150,
        0.5,
        True,
    )


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 25), st.none() | st.integers(-99, 99), min_size=1
        ),
        min_size=15,
    )
)
def test_gap_filling_matches_pandas(spark, stores):
    rows = [
        day(store, offset, sales)
        for store, observed in enumerate(stores)
        for offset, sales in observed.items()
    ]
    filled = (
        build_store_calendars(make_df(spark, "store_days", rows), ["sales"])
        .orderBy("date")
        .toArrow()
        .to_pandas()
    )
    for store, observed in enumerate(stores):
        expected = (
            pd.Series(observed, dtype=float)
            .reindex(range(min(observed), max(observed) + 1))
            .interpolate()
        )
        np.testing.assert_allclose(
            filled[filled.store == store].sales, expected, atol=1e-9
        )


@pytest.mark.parametrize("window", [7, 8, 20, 90])
def test_rolling_statistics_match_pandas(spark, window):
    sales = pd.Series(np.random.default_rng(2).normal(1000, 200, 250)).mask(
        lambda values: values.index == 120
    )
    stats = (
        with_rolling_stats(make_series_df(spark, {1: sales}), window)
        .orderBy("date")
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(stats.roll_mean, sales.rolling(window).mean())
    np.testing.assert_allclose(stats.roll_std, sales.rolling(window).std())


def test_rolling_std_is_zero_for_constant_window_after_extreme_values(spark):
    stats_df = with_rolling_stats(
        make_series_df(spark, {1: [1e15, -3e14] * 10 + [1e6 / 3] * 30})
    )
    assert collect_column(stats_df, "roll_std")[-1] == pytest.approx(0, abs=1e-9)


def test_log_differences_skip_zero_sales_days(spark):
    log_diff_df = changes(make_series_df(spark, {1: [1, 0, 4, 8]})).where(
        f"variant = '{LOG_DIFFERENCED}'"
    )
    assert collect_column(log_diff_df, "value") == pytest.approx(np.log([4, 2]))


def test_pack_unpack_round_trip(spark, awkward_dir):
    series_df = read_series(spark, awkward_dir, "all", COVARIATES)
    assert_same_rows(
        unpack(pack(series_df.repartition(5), series_df.columns[2:])), series_df
    )


def test_short_folds_are_skipped_without_renumbering(spark):
    folds_df = build_expanding_folds(
        make_histories_df(
            spark, {length: np.ones(length) for length in (942, 169, 168, 140)}
        )
    )
    expected = [
        (168, 2, 140),
        (169, 1, 113),
        (169, 2, 141),
        (942, 0, 858),
        (942, 1, 886),
        (942, 2, 914),
    ]
    assert sorted(folds_df.select("store", "fold", n_days()).collect()) == expected


def test_training_rows_use_available_covariates(spark):
    base_df = build_training_rows(make_series_df(spark, {1: range(40)}))
    promo_df = build_training_rows(
        make_series_df(spark, {1: range(40)}, promo=[None] * 30 + [1] * 10)
    )
    assert (base_df.count(), promo_df.count()) == (12, 10)
    assert set(promo_df.columns) - set(base_df.columns) == {"promo"}


@pytest.mark.parametrize(
    "scope, expected",
    [
        ("network", {"network": 30}),
        ([2], {"store_2": 20}),
        (Scope(store_ids=[1]), {"network": 30, "store_1": 10}),
    ],
)
def test_scope_filters_series_without_changing_values(spark, scope, expected):
    series_df = with_series_id(
        build_daily_series(
            make_df(spark, "store_days", days(1, [10]) + days(2, [20])), scope
        )
    )
    assert {row.series_id: row.sales for row in series_df.collect()} == expected


def test_invalid_options_raise_value_error(spark):
    series_df = make_series_df(spark, {1: [1]})
    for invalid_call in (
        lambda: split_holdout(pack(series_df), 0),
        lambda: build_expanding_folds(pack(series_df), folds=0),
        lambda: with_rolling_stats(series_df, 91),
        lambda: Scope.of("everything"),
    ):
        with pytest.raises(ValueError):
            invalid_call()
