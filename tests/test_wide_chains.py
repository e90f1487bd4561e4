"""Tests that, for large chains, each date's stores are distributed across tasks without changing the results."""

import pytest

from tests.support import assert_same_rows, days, run_sql, write_tables
from tests.test_scaling import get_physical_plan, get_shuffle_keys
from tillcast.plans import diagnostics, diagnostics_sql, series, series_sql
from tillcast.sources.storage import materialize

JOBS = {
    diagnostics.seasonal_strength: diagnostics_sql.SEASONAL_STRENGTH,
    diagnostics.seasonal_decomposition: diagnostics_sql.WEEKLY_DECOMPOSITION,
    diagnostics.residual_outliers: diagnostics_sql.RESIDUAL_OUTLIERS,
    series.series_coverage: series_sql.SERIES_COVERAGE,
    series.rolling_stats: series_sql.ROLLING_STATS,
    series.supervised_features: series_sql.SUPERVISED_FEATURES,
    series.series_differences: series_sql.DIFFERENCES,
}


def treat_as_large(monkeypatch) -> None:
    monkeypatch.setattr("tillcast.operators.sizing.PART_BYTES", 4000)


@pytest.mark.parametrize("job", JOBS)
def test_large_input_is_partitioned_by_store_and_date_with_same_result(
    spark, awkward_dir, monkeypatch, job
):
    treat_as_large(monkeypatch)
    result_df = job(spark, awkward_dir)
    assert get_shuffle_keys(get_physical_plan(result_df)) == ["store", "store, date"]
    assert_same_rows(result_df, run_sql(awkward_dir, JOBS[job]))


def test_large_input_with_all_null_sales_yields_no_series(spark, tmp_path, monkeypatch):
    treat_as_large(monkeypatch)
    data_dir = write_tables(
        tmp_path,
        store_days=[row for store in range(2000) for row in days(store, [None])],
    )
    assert series.training_rows(spark, data_dir).isEmpty()


def test_diagnostics_report_partitions_by_store_and_date_with_same_result(
    spark, awkward_dir, out, monkeypatch
):
    expected_df = diagnostics.diagnostics_report(spark, awkward_dir)
    plans = []
    treat_as_large(monkeypatch)
    monkeypatch.setattr(
        diagnostics,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    assert_same_rows(
        diagnostics.diagnostics_report(spark, awkward_dir, out), expected_df
    )
    assert get_shuffle_keys(*plans) == ["store", "store, date"]
    written_df = spark.read.parquet(f"{out}/decomposition")
    assert_same_rows(
        written_df, run_sql(awkward_dir, diagnostics_sql.WEEKLY_DECOMPOSITION)
    )
