from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    collect_by_store,
    days,
    make_histories_df,
    on,
    run_sql,
    write_tables,
)
from tests.test_statistical_models import make_weekly_sales
from tillcast.models import BoostedTrees
from tillcast.models.boosting import LEAF_L2_PENALTY, Ensemble, boost
from tillcast.operators.histories import (
    build_expanding_folds,
    split_holdout,
    with_horizon,
    with_next_day_features,
)
from tillcast.operators.series import COVARIATES, REQUESTED_COLUMN
from tillcast.operators.windows import LAG_FEATURES
from tillcast.plans.forecasts import (
    fit_boosted_trees,
    forecast_boosted_trees,
    forecast_saved_trees,
    forecast_trees_per_series,
)
from tillcast.plans.series_sql import TRAINING_ROWS

SMALL_MODEL_PARAMS = {"trees": 25, "depth": 3, "bins": 16}


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(8)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    target = features[:, 0] * (features[:, 1] > 2) + rng.normal(size=400)

    def compute_leaf_values(node_ids: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        return (
            np.bincount(node_ids, residuals) / (np.bincount(node_ids) + LEAF_L2_PENALTY)
        )[node_ids]

    expected = np.full(400, target.mean())
    for _ in range(15):
        node_ids, residuals = np.zeros(400, int), target - expected
        for _ in range(3):
            candidates = (
                2 * node_ids + (column > threshold)
                for column in features.T
                for threshold in range(6)
            )
            node_ids = max(
                candidates,
                key=lambda candidate: compute_leaf_values(candidate, residuals)
                @ residuals,
            )
        expected += 0.3 * compute_leaf_values(node_ids, residuals)
    np.testing.assert_allclose(
        boost(features, target, 15, 3, 0.3).predict(features), expected, atol=1e-8
    )


def test_saved_model_scores_all_training_rows_and_beats_seasonal_naive(
    spark, small_dir, out
):
    fitted_table = fit_boosted_trees(spark, small_dir, out).toArrow()
    training_table = run_sql(small_dir, TRAINING_ROWS)
    assert_same_rows(
        fitted_table.drop_columns("fitted"),
        training_table.select(["series_id", "date", "sales"]),
    )
    merged_pdf = (
        fitted_table.drop_columns("sales").to_pandas().merge(training_table.to_pandas())
    )
    rmse = (
        merged_pdf[["fitted", "lag_7"]]
        .sub(merged_pdf.sales, axis=0)
        .pow(2)
        .groupby(merged_pdf.series_id)
        .mean()
        ** 0.5
    )
    assert (
        np.isfinite(merged_pdf.fitted).all()
        and (rmse.fitted < 0.8 * rmse.lag_7).mean() > 0.5
    )
    for model in spark.read.parquet(f"{out}/tree_models").collect():
        assert model.feature_names == [*LAG_FEATURES, *COVARIATES] and np.shape(
            model.features
        ) == (400, 6)


def test_recursive_forecast_matches_repeated_one_step_predictions(spark):
    model = BoostedTrees(trees=40, learning_rate=0.3)
    sales = make_weekly_sales(150) - 1000
    promo = np.resize([1, 1, 0, 0, 0.5, 0, 0], 160)
    pooled_df = model.pool(
        with_horizon(
            make_histories_df(spark, {1: sales + 200 * promo[:150]}, promo=promo), 5
        )
    )
    trees_df = model.fit(pooled_df).checkpoint()
    forecast_row = model.roll_forward(pooled_df, trees_df).first()
    assert min(forecast_row.prediction) < 0
    for step, prediction in enumerate(forecast_row.prediction):
        features_df = with_next_day_features(
            make_histories_df(
                spark, {1: forecast_row.history.sales + forecast_row.prediction[:step]}
            )
        )
        known_values = {
            "pool": forecast_row.pool,
            "scale": forecast_row.scale,
            "promo": promo[150 + step],
        }
        input_df = features_df.select(
            *LAG_FEATURES,
            *(lit(value).alias(name) for name, value in known_values.items()),
        )
        assert model.apply(input_df, trees_df).first().fitted == pytest.approx(
            prediction
        )


def test_feature_missing_at_prediction_time_defaults_to_zero(spark):
    model = BoostedTrees(trees=30)
    promo = np.random.default_rng(9).random(200) < 0.7
    sales = {1: make_weekly_sales(200) + 500 * promo}
    promo_df, zero_promo_df, missing_promo_df = (
        model.pool(with_horizon(make_histories_df(spark, sales, **covariates), 7))
        for covariates in ({"promo": promo}, {"promo": np.zeros(200)}, {})
    )
    trees_df = model.fit(promo_df).checkpoint()
    predictions = [
        model.roll_forward(pooled_df, trees_df).first().prediction
        for pooled_df in (promo_df, zero_promo_df, missing_promo_df)
    ]
    assert predictions[0] != predictions[1] == predictions[2]


def test_calendar_features_capture_first_of_month_spike(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_days=days(1, [900 if on(n).day == 1 else 100 for n in range(490)]),
    )
    forecast_pdf = forecast_boosted_trees(
        spark, data_dir, "stores", trees=150, calendar=True
    ).toPandas()
    assert forecast_pdf.actual.max() == 900
    np.testing.assert_allclose(forecast_pdf.forecast, forecast_pdf.actual, rtol=0.05)


def test_holdout_data_does_not_leak_across_series_or_folds(spark):
    series = {
        store: make_weekly_sales(230, seed=store) * store for store in range(1, 6)
    }
    perturbed_series = {
        store: np.r_[sales[:-56], np.zeros(56)] for store, sales in series.items()
    }
    baseline, perturbed = (
        collect_by_store(
            BoostedTrees(trees=30)
            .forecast(build_expanding_folds(histories_df, folds=2))
            .where("fold = 0")
        )
        for histories_df in (
            make_histories_df(spark, series),
            make_histories_df(spark, perturbed_series).repartition(3),
        )
    )
    assert [baseline[store].forecast for store in series] == [
        perturbed[store].forecast for store in series
    ]


def test_pool_count_scales_with_series_count_and_pool_size_is_bounded(spark):
    histories_df = split_holdout(
        make_histories_df(spark, {store: [1.0] for store in range(1000)})
    )
    pool_sizes = [
        row["count"]
        for row in BoostedTrees(pool_size=20)
        .pool(histories_df)
        .groupBy("pool")
        .count()
        .collect()
    ]
    assert len(pool_sizes) == 50 and max(pool_sizes) == 20


def make_store_days(stores: Iterable[int], length: int = 100) -> list[dict]:
    """Build store-day rows. Stores whose ID is a multiple of 7 get too little history to train on."""
    sales = {
        store: make_weekly_sales(120, seed=store)[: length if store % 7 else 20]
        for store in stores
    }
    return [
        row
        for store, values in sales.items()
        for row in days(store, values.astype(int).tolist())
    ]


def test_saved_trees_forecast_without_retraining_and_flag_series_without_model(
    spark, tmp_path, out
):
    training_dir = write_tables(
        tmp_path / "whole", store_days=make_store_days([1, 2, 7], 120)
    )
    inference_dir = write_tables(
        tmp_path / "later", store_days=make_store_days([1, 2, 3, 7], 92)
    )
    fit_boosted_trees(spark, training_dir, out, **SMALL_MODEL_PARAMS)
    expected_df = forecast_boosted_trees(
        spark, training_dir, "stores", **SMALL_MODEL_PARAMS
    ).drop("actual")
    forecast_df = forecast_saved_trees(spark, inference_dir, out, "stores").checkpoint()
    assert_same_rows(forecast_df.where("status = 'ok'").drop("status"), expected_df)
    no_model_counts_df = (
        forecast_df.where("status = 'no_model' AND forecast IS NULL")
        .groupBy("series_id")
        .count()
    )
    assert dict(no_model_counts_df.collect()) == {"store_3": 28, "store_7": 28}


def test_per_series_model_is_independent_of_other_series(spark, tmp_path):
    identical_store_rows = [
        row | {"store": store} for store in (1, 500) for row in make_store_days([1])
    ]
    data_dir = write_tables(
        tmp_path,
        store_days=identical_store_rows + make_store_days([2, 7]) + days(3, [40] * 70),
    )
    forecast_pdf = (
        forecast_trees_per_series(spark, data_dir, "stores", **SMALL_MODEL_PARAMS)
        .toPandas()
        .sort_values("step")
    )
    forecasts = forecast_pdf.groupby("series_id").forecast.agg(list)
    assert sorted(forecasts.index) == ["store_1", "store_2", "store_3", "store_500"]
    assert forecasts["store_1"] == forecasts["store_500"] and forecasts[
        "store_3"
    ] == pytest.approx([40] * 28)


@pytest.mark.parametrize("depth", [1, 6, 8, 9])
def test_split_conditions_are_deduplicated_across_trees(depth):
    rng = np.random.default_rng(depth)
    features, thresholds = rng.integers(0, 3, (2, 200, depth))
    model = Ensemble(0.5, features, thresholds / 2, rng.normal(size=(200, 2**depth)))
    rows = rng.choice([0, 0.5, 0.7, 1, 2, np.nan], (300, 3))
    leaf_indices = (rows[:, model.features] > model.thresholds) @ (
        1 << np.arange(depth)
    )
    assert len(model.questions()[0]) == 9
    np.testing.assert_allclose(
        model.predict(rows),
        0.5 + model.leaves[np.arange(200), leaf_indices].sum(axis=1),
    )


def test_unrequested_series_is_used_for_training_but_not_forecast(spark):
    model = BoostedTrees(**SMALL_MODEL_PARAMS)
    histories_df = with_horizon(
        make_histories_df(
            spark, {store: make_weekly_sales(90, seed=store) for store in (1, 2, 3)}
        ),
        7,
    )
    (requested_row,) = model.predict(
        histories_df.withColumn(REQUESTED_COLUMN, col("store") == 2), ["store"]
    ).collect()
    assert (
        requested_row.prediction
        == collect_by_store(model.predict(histories_df, ["store"]))[2].prediction
    )
