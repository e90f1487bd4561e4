"""Tests that rows per task stay bounded for highly compressed input, without changing results."""

import pytest

from tests.support import assert_same_rows, run_sql
from tests.test_growth import get_shuffle_partition_counts
from tillcast.operators import sizing
from tillcast.plans import diagnostics, diagnostics_sql, series, series_sql
from tillcast.sources.tables import read_table, table_path

JOBS = {
    diagnostics.seasonal_decomposition: diagnostics_sql.WEEKLY_DECOMPOSITION,
    diagnostics.residual_outliers: diagnostics_sql.RESIDUAL_OUTLIERS,
    series.series_coverage: series_sql.SERIES_COVERAGE,
    series.rolling_stats: series_sql.ROLLING_STATS,
    series.supervised_features: series_sql.SUPERVISED_FEATURES,
    series.series_differences: series_sql.DIFFERENCES,
}


@pytest.fixture(scope="module")
def dense_dir(spark, tmp_path_factory) -> str:
    """Write two million highly compressible store-day rows per core and return the data directory."""
    data_dir = str(tmp_path_factory.mktemp("dense"))
    n_rows = 2_000_000 * spark.sparkContext.defaultParallelism
    store_days_df = spark.range(n_rows).selectExpr(
        "id DIV 1000 AS store",
        "date '2021-01-01' + int(id % 1000) AS date",
        "100L AS sales",
        "1 AS open",
    )
    store_days_df.write.parquet(table_path(data_dir, "store_days"))
    return data_dir


@pytest.fixture
def short_parts(spark, awkward_dir, monkeypatch):
    """Lower the target rows per partition so that the small test input needs two partitions per core."""
    n_rows = read_table(spark, awkward_dir, "store_days").count()
    monkeypatch.setattr(
        sizing,
        "PART_ROWS",
        n_rows // (2 * spark.sparkContext.defaultParallelism) + 1,
        raising=False,
    )


@pytest.mark.parametrize("job", JOBS)
def test_highly_compressed_input_gets_at_least_one_partition_per_million_rows(
    spark, dense_dir, job
):
    partition_counts = get_shuffle_partition_counts(job(spark, dense_dir))
    assert (
        len(partition_counts) == 2
        and read_table(spark, dense_dir, "store_days").count() / min(partition_counts)
        <= 1_000_000
    )


@pytest.mark.parametrize("job", JOBS)
def test_repartitioning_by_row_count_preserves_results(
    spark, awkward_dir, short_parts, job
):
    result_df = job(spark, awkward_dir)
    assert (
        get_shuffle_partition_counts(result_df)
        == [2 * spark.sparkContext.defaultParallelism] * 2
    )
    assert_same_rows(result_df, run_sql(awkward_dir, JOBS[job]))


def test_count_input_rows_counts_source_files_without_executing_query(
    spark, awkward_dir
):
    store_days_df, stores_df = (
        read_table(spark, awkward_dir, name) for name in ("store_days", "stores")
    )
    failing_df = store_days_df.join(stores_df, "store").filter(
        "assert_true(date IS NULL) IS NULL"
    )
    assert (
        sizing.count_input_rows(failing_df) == store_days_df.count() + stores_df.count()
    )
    assert sizing.count_input_rows(spark.range(10)) == 0


def test_report_decomposition_partitions_scale_with_row_count(
    spark, awkward_dir, out, short_parts, monkeypatch
):
    partition_counts = []
    original_unpack = diagnostics.unpack
    monkeypatch.setattr(
        diagnostics,
        "unpack",
        lambda df: partition_counts.extend(get_shuffle_partition_counts(df))
        or original_unpack(df),
    )
    diagnostics.diagnostics_report(spark, awkward_dir, out)
    assert set(partition_counts) == {2 * spark.sparkContext.defaultParallelism}
    decomposition_df = spark.read.parquet(f"{out}/decomposition")
    assert_same_rows(
        decomposition_df, run_sql(awkward_dir, diagnostics_sql.WEEKLY_DECOMPOSITION)
    )
