"""Jobs that incrementally update saved tables from day reports. Each can be safely interrupted and rerun.

Updates write delta files without rewriting a table's existing files; see :class:`MergeOnReadTable`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc

from tillcast.functions.calendar import flag
from tillcast.models import SeasonalNaive
from tillcast.operators.day_sets import day_set, in_day_set, with_day_set
from tillcast.operators.features import FEATURES, enrich, mark_unknown_distance
from tillcast.operators.histories import with_horizon, pack
from tillcast.operators.network import sum_or_zero
from tillcast.operators.reports import (
    STORE_DAY_KEY,
    apply_reports,
    with_null_report_metadata,
    has_store_day_key,
    get_latest_reports,
)
from tillcast.operators.scoring import explode_forecasts
from tillcast.operators.series import build_daily_series
from tillcast.operators.sizing import lookup_join
from tillcast.options import HOLDOUT_DAYS, validate_int_range
from tillcast.plans.ingest import FeatureTable
from tillcast.schemas import DAY_REPORT_SCHEMA, STORE_DAY_SCHEMA
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import (
    MergeOnReadTable,
    get_upsert_table,
    get_monthly_table,
    with_month,
)
from tillcast.sources.storage import Location
from tillcast.sources.tables import read_table

STORE_FORECAST = {
    "store": "bigint",
    "last_date": "date",
    "horizon": "int",
    "forecast": "array<double>",
    "refreshed": "boolean",
}
MONTH_ACCOUNT = (
    "rows_before",
    "rows_replaced",
    "rows_reported",
    "rows_after",
    "sales_before",
    "sales_after",
)


def merge_day_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected days into the saved history, writing only the latest report per store and date.

    Maintains ``sales_history``, initialized from the store days on the first run, and ``report_quarantine``.
    """
    return (
        _ingest_reports(OutputFolder(spark, output_dir), data_dir, 1)
        .read()
        .select(*STORE_DAY_SCHEMA, "report_id")
    )


def compact_sales_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest the reports in ``batches``, compact the history, and return a monthly reconciliation.

    ``rows_after`` is read back from the table and must equal ``rows_before - rows_replaced + rows_reported``. To
    compact without ingesting, call ``sales_history(folder).compact()``.
    """
    history = _ingest_reports(
        OutputFolder(spark, output_dir),
        data_dir,
        validate_int_range("batches", batches),
    )
    history.compact()

    store_days, reports = (
        read_table(spark, data_dir, name) for name in ("store_days", "day_reports")
    )
    reported_keys = reports.filter(has_store_day_key()).select(*STORE_DAY_KEY)
    one = lit(1)
    sales = col("sales")
    before_metrics = {
        "rows_before": one,
        "rows_replaced": flag(in_day_set()),
        "sales_before": sales,
    }
    metrics_df = (
        with_day_set(store_days, day_set(reported_keys))
        .withColumns(before_metrics)
        .select("date", *before_metrics)
    )
    for other_df in (
        reported_keys.distinct().select("date", one.alias("rows_reported")),
        history.read().select(
            "date", one.alias("rows_after"), sales.alias("sales_after")
        ),
    ):
        metrics_df = metrics_df.unionByName(other_df, allowMissingColumns=True)
    return metrics_df.groupBy(trunc("date", "month").alias("month")).agg(
        *map(sum_or_zero, MONTH_ACCOUNT)
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert enriched day reports into the saved feature table so it matches a full rebuild from the merged history.

    Changes to the ``stores`` table require a full rebuild instead.
    """
    table = FeatureTable(OutputFolder(spark, output_dir))
    stores = read_table(spark, data_dir, "stores")
    if not table.exists():
        table.build(read_table(spark, data_dir, "store_days"), stores)
    table.append(
        mark_unknown_distance(
            enrich(
                get_latest_reports(read_table(spark, data_dir, "day_reports")), stores
            )
        )
    )
    return table.read().select(*FEATURES)


def refresh_store_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Run the nightly job: upsert the published baseline forecasts of stores with reports, leaving the rest unchanged.

    Maintains ``store_forecasts`` with one row per store. A store's row is deleted once reports mark all its days as
    closed. The day reports must include every report not yet merged into the store days.
    """
    table = get_upsert_table(
        OutputFolder(spark, output_dir),
        "store_forecasts",
        STORE_FORECAST,
        "store",
        "forecast",
    )
    history, reports = (
        read_table(spark, data_dir, name) for name in ("store_days", "day_reports")
    )
    if not table.exists():
        table.create(
            _forecast_baseline(history, horizon).withColumn("refreshed", lit(False))
        )
    table.append(
        forecast_reported_stores(history, reports, horizon).withColumn(
            "refreshed", lit(True)
        )
    )
    return explode_forecasts(table.read()).select(
        "store", "date", "step", "forecast", "refreshed"
    )


def forecast_reported_stores(
    history: DataFrame, reports: DataFrame, horizon: int
) -> DataFrame:
    """Return the baseline forecast for each store with a report, or null if the store no longer has a series.

    Series are built only for those stores.
    """
    reported_stores = reports.filter(has_store_day_key()).select("store").distinct()
    affected_history = lookup_join(
        history, reported_stores, ["store"], ["date"], "inner"
    )
    return reported_stores.join(
        _forecast_baseline(
            apply_reports(with_null_report_metadata(affected_history), reports), horizon
        ),
        "store",
        "left",
    )


def sales_history(folder: OutputFolder) -> MergeOnReadTable:
    """Return the saved sales history table.

    Reported rows retain their report metadata, so an older report cannot overwrite them even after compaction.
    """
    return get_monthly_table(
        folder, "sales_history", DAY_REPORT_SCHEMA, apply_reports, STORE_DAY_KEY
    )


def quarantine_reports(folder: OutputFolder, reports: DataFrame) -> None:
    """Append reports with a null store or date to ``report_quarantine``, skipping duplicates."""
    path = folder.path("report_quarantine")
    invalid_reports = reports.filter(~has_store_day_key()).distinct()
    if Location(folder.spark, path).exists():
        invalid_reports = invalid_reports.join(
            folder.spark.read.schema(reports.schema).parquet(path),
            "report_id",
            "left_anti",
        )
    invalid_reports.write.mode("append").parquet(path)


def _ingest_reports(
    folder: OutputFolder, data_dir: str, batches: int
) -> MergeOnReadTable:
    history = sales_history(folder)
    reports = read_table(folder.spark, data_dir, "day_reports")

    def upsert() -> None:
        if not history.exists():
            history.create(
                with_month(
                    with_null_report_metadata(
                        read_table(folder.spark, data_dir, "store_days")
                    )
                )
            )
        for batch in range(batches):
            history.append(
                with_month(
                    get_latest_reports(
                        reports.filter(pmod("report_id", lit(batches)) == batch)
                    )
                )
            )

    run_concurrently(
        folder.spark, [upsert, partial(quarantine_reports, folder, reports)]
    )
    return history


def _forecast_baseline(store_days: DataFrame, horizon: int) -> DataFrame:
    forecasts = SeasonalNaive().forecast(
        with_horizon(pack(build_daily_series(store_days, "stores")), horizon)
    )
    return forecasts.select("store", "last_date", "horizon", "forecast")
