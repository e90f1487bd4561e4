"""Tests that larger inputs get more partitions of the same size, without changing results."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    days,
    make_histories_df,
    run_sql,
    session_settings,
    write_tables,
)
from tests.test_scaling import get_physical_plan
from tillcast.models import BoostedTrees, TrendSeasonal
from tillcast.operators.histories import with_horizon
from tillcast.plans import (
    diagnostics,
    forecasts,
    series,
    series_sql,
    updates,
    updates_sql,
)


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+\(.*, (\d+)\), [A-Z]", get_physical_plan(df)
        )
    ]


def test_tree_training_and_inference_share_one_stage_that_scales_with_input(spark):
    histories_df = with_horizon(make_histories_df(spark, {1: [1.0] * 40}), 7)
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    small_df, large_df = (
        BoostedTrees().forecast(histories_df.repartition(n).checkpoint())
        for n in (n_partitions, 2 * n_partitions)
    )
    assert (
        get_physical_plan(small_df).count("InArrow") == 1
        and len(get_shuffle_partition_counts(small_df)) == 2
    )
    assert get_shuffle_partition_counts(large_df) == [
        2 * count for count in get_shuffle_partition_counts(small_df)
    ]


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower the target bytes per partition to simulate much larger input files."""
    monkeypatch.setattr("tillcast.operators.sizing.PART_BYTES", 4000)


@pytest.fixture(scope="module")
def two_sizes(tmp_path_factory) -> list[str]:
    sales = np.random.default_rng(1).integers(1, 10**9, (200, 100)).tolist()
    datasets = (
        [row for store in range(n_stores) for row in days(store, sales[store])]
        for n_stores in (20, 200)
    )
    return [
        write_tables(tmp_path_factory.mktemp("chain"), store_days=rows)
        for rows in datasets
    ]


@pytest.mark.parametrize(
    "job",
    [
        diagnostics.seasonal_profiles,
        diagnostics.seasonal_strength,
        diagnostics.seasonal_decomposition,
        diagnostics.residual_outliers,
        series.series_coverage,
        series.rolling_stats,
        series.supervised_features,
        series.series_differences,
        series.training_rows,
    ],
)
def test_series_shuffle_partitions_scale_with_input_size(
    spark, two_sizes, tiny_parts, job
):
    small_counts, large_counts = (
        get_shuffle_partition_counts(job(spark, data_dir)) for data_dir in two_sizes
    )
    assert len(large_counts) == 2 and min(large_counts) > max(small_counts)


def test_pooling_shuffle_partitions_scale_with_input_partitions(spark):
    histories_df = make_histories_df(spark, {1: [1.0] * 40})
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    small_counts, large_counts = (
        get_shuffle_partition_counts(
            BoostedTrees().pool(histories_df.repartition(n).checkpoint())
        )
        for n in (n_partitions, 2 * n_partitions)
    )
    assert large_counts == [2 * small_counts[0]]


def test_report_output_file_count_scales_with_input_size(
    spark, two_sizes, tiny_parts, tmp_path
):
    for name, data_dir in zip(("few", "many"), two_sizes):
        diagnostics.diagnostics_report(spark, data_dir, str(tmp_path / name))
    small_file_count, large_file_count = (
        len(list((tmp_path / name / "decomposition").glob("*.parquet")))
        for name in ("few", "many")
    )
    assert large_file_count > 2 * small_file_count


def test_typical_covariate_values_are_computed_per_series_not_per_forecast_step(spark):
    histories_df = with_horizon(
        make_histories_df(spark, {1: [1.0] * 40}, promo=[0, 1] * 20), 180
    )
    plan = get_physical_plan(
        TrendSeasonal().predict(histories_df, ["store"]).select("prediction")
    )
    (prediction_projection,) = (
        line for line in plan.splitlines() if "AS prediction" in line
    )
    assert "sort_array" not in prediction_projection


def test_large_feature_table_is_range_partitioned_and_can_be_refreshed(
    spark, awkward_dir, out, tiny_parts
):
    refreshed_df = updates.refresh_feature_table(spark, awkward_dir, out)
    assert_same_rows(refreshed_df, run_sql(awkward_dir, updates_sql.MERGED_FEATURES))
    writer_task_ids = {
        path.name.split("-")[1]
        for path in Path(out, "feature_table").rglob("part-*.parquet")
    }
    assert len(writer_task_ids) >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("job", [series.training_rows, series.store_series])
def test_repartitioning_large_input_preserves_series(
    spark, awkward_dir, tiny_parts, job, threshold
):
    expected = run_sql(awkward_dir, getattr(series_sql, job.__name__.upper()))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(job(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "promo", [[1.0] * 40, [np.nan] * 30 + [1.0] * 10, [1.0] * 28 + [np.nan] * 12]
)
def test_pool_members_are_listed_without_computing_features(spark, promo):
    sales = {length: [1.0] * length for length in (1, 28, 29, 30, 31, 40)} | {
        99: [np.inf] + [1.0] * 39
    }
    model = BoostedTrees()
    pooled_df = model.pool(make_histories_df(spark, sales, promo=promo).checkpoint())
    members_df = model.members(pooled_df)
    assert "Window" not in get_physical_plan(members_df)
    assert sorted(members_df.collect()) == sorted(
        model.training_rows(pooled_df).select(members_df.columns).distinct().collect()
    )


def test_first_run_builds_series_once_for_training_and_forecasting(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "chain", store_days=days(1, list(range(100, 170))) + days(2, [5] * 9)
    )
    first_run_df, second_run_df = (
        forecasts.forecast_saved_trees(spark, data_dir, out) for _ in range(2)
    )
    assert "Window" not in get_physical_plan(
        first_run_df
    ) and "Window" in get_physical_plan(second_run_df)
    assert_same_rows(first_run_df, second_run_df, rtol=0)


def test_refresh_result_is_unchanged_when_reports_exceed_broadcast_threshold(
    spark, awkward_dir, out
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256"}):
        refreshed_df = updates.refresh_feature_table(spark, awkward_dir, out)
        assert "BroadcastHashJoin [slot" in get_physical_plan(refreshed_df)
        assert_same_rows(
            refreshed_df, run_sql(awkward_dir, updates_sql.MERGED_FEATURES)
        )
