"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tests.support import session_settings
from tillcast.operators.sampling import filter_sample_candidates, sample_rows
from tillcast.operators.sizing import lookup_join, salt_buckets_per_key
from tillcast.plans import (
    backtests,
    diagnostics,
    exploration,
    forecasts,
    planners,
    series,
    updates,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import get_monthly_table, with_month
from tillcast.sources.tables import read_table
from tillcast.streaming.reports import in_id_ranges


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Hashes every column so no join is optimized away."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job, python_steps",
    [
        (series.rolling_stats, 0),
        (series.supervised_features, 0),
        (series.walk_forward_folds, 0),
        (series.next_step_features, 0),
        (diagnostics.seasonal_strength, 0),
        (diagnostics.residual_outliers, 0),
        (backtests.naive_backtest, 0),
        (backtests.walk_forward_eval, 0),
        (backtests.forecast_overlay, 0),
        (diagnostics.adf_test, 1),
        (forecasts.forecast_holt_winters, 1),
        (forecasts.forecast_sarima, 1),
        (forecasts.fit_trend_seasonal, 1),
        (forecasts.forecast_custom_model, 1),
    ],
)
def test_plan_has_one_scan_one_daily_aggregation_and_one_store_shuffle(
    spark, small_dir, job, python_steps
):
    plan = get_physical_plan(job(spark, small_dir))
    assert (
        get_shuffle_keys(plan) == ["store", "store, date"]
        and plan.count("FileScan") == 1
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == python_steps
    assert "Join" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        exploration.store_daily,
        exploration.covariate_shares,
        exploration.sales_by_store_segment,
        exploration.promo_effect_by_store,
        series.training_rows,
        series.date_offset_lookup,
        backtests.segment_backtest,
        forecasts.forecast_planned_days,
        planners.align_actual_forecast,
    ],
)
def test_joins_respect_session_broadcast_threshold(spark, small_dir, no_broadcast, job):
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(job(spark, small_dir))
    )


def test_store_list_join_reuses_series_partitioning(spark, small_dir, no_broadcast):
    assert get_shuffle_keys(
        get_physical_plan(series.store_series(spark, small_dir))
    ) == ["store", "store", "store, date"]


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(backtests.naive_backtest(spark, small_dir, scope=[7, 8]))
    assert "In(store, [7,8])" in plan and "EqualTo(open,1)" in plan
    assert "ReadSchema: struct<store:bigint,date:date,sales:bigint,open:int>" in plan


def test_salting_targets_hot_keys_and_scales_with_shuffle_partitions(spark):
    days_df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 900, id) AS store")
    stores_df = spark.range(90_000).selectExpr("int(id) AS store")
    for num_partitions, expected in ((8, 22), (100, 267)):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            salt_buckets = salt_buckets_per_key(days_df, ["store"])
        hot_key_buckets, mean_buckets = stores_df.agg(
            F.max(when(col("store") == 900, salt_buckets)), avg(salt_buckets)
        ).first()
        assert hot_key_buckets == expected and mean_buckets < 1.25


@pytest.mark.parametrize("n_days", [0, 3000])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, n_days):
    days_df = spark.range(n_days).selectExpr(
        "CASE id % 3 WHEN 0 THEN 9 WHEN 1 THEN id END AS store", "id AS date"
    )
    stores_df = spark.range(1000).selectExpr("int(id) AS store", "-id AS distance")
    salted_df = lookup_join(days_df, stores_df, ["store"], ["date"])
    unsalted_df = days_df.join(stores_df, "store", "left")
    assert sorted(salted_df.collect(), key=repr) == sorted(
        unsalted_df.collect(), key=repr
    )


def test_redelivered_old_report_does_not_widen_id_range_filter(spark):
    existing_df = spark.range(100_000).toDF("report_id")
    batch_df = existing_df.filter("report_id = 17 OR report_id >= 99900")
    assert existing_df.filter(in_id_ranges(batch_df)).collect() == batch_df.collect()
    assert existing_df.filter(in_id_ranges(batch_df.limit(0))).isEmpty()
    boundary_ids_df = spark.range(1).select(
        explode(lit([-(2**63), 0, 2**63 - 1])).alias("report_id")
    )
    assert boundary_ids_df.filter(in_id_ranges(boundary_ids_df)).count() == 3


def test_aqe_splits_skewed_partition_when_rows_share_a_salt(spark, no_broadcast):
    days_df = spark.range(0, 300_000, 1, 20).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS store", "1 AS date", "id"
    )
    stores_df = (
        spark.range(500)
        .selectExpr("id AS store")
        .distinct()
        .withColumn("listed", lit(True))
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with session_settings(spark, scaled_down_conf):
        assert (
            max_partition_share(lookup_join(days_df, stores_df, ["store"], ["date"]))
            < 0.1
        )


def test_update_prunes_unaffected_partitions(spark, out):
    days_df = spark.range(365).selectExpr("date '2021-01-01' + int(id) AS date")
    table = get_monthly_table(
        OutputFolder(spark, out), "days", {"date": "date"}, DataFrame.union
    )
    table.create(with_month(days_df))
    plan = get_physical_plan(
        table.read().filter(
            table.touched_by(with_month(days_df.filter("month(date) = 3")))
        )
    )
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[.*202103", plan)


def test_refresh_filters_history_to_reported_stores_before_building_series(
    spark, small_dir, no_broadcast
):
    history_df, reports_df = (
        read_table(spark, small_dir, name) for name in ("store_days", "day_reports")
    )
    plan_lines = get_physical_plan(
        updates.forecast_reported_stores(history_df, reports_df, 7)
    ).splitlines()
    join_index = next(
        i for i, line in enumerate(plan_lines) if "Join" in line and "Inner" in line
    )
    assert max(i for i, line in enumerate(plan_lines) if "Window" in line) < join_index


def test_planned_day_lag_lookup_is_not_salted(spark, small_dir, no_broadcast):
    assert "salt" not in get_physical_plan(series.date_offset_lookup(spark, small_dir))


def test_sample_prefilter_reduces_shuffle_without_changing_result(spark, no_broadcast):
    df = spark.range(100_000).selectExpr(
        "IF(id < 5000, -1, id DIV 20) store", "IF(id < 3000, 0, id DIV 2) sales"
    )
    assert (
        filter_sample_candidates(
            df, 0, "store", [(-1, 5000), (7, 20)], 1.25 * 100 / 100_000
        ).count()
        < 8000
    )
    for size in (2, 100):
        assert sorted(sample_rows(df, size, group="store").collect()) == sorted(
            sample_rows(df, size).collect()
        )
