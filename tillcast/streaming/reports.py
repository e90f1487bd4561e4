"""Streaming jobs for daily reports, which may be late, out of order or duplicated."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from tillcast.functions.metrics import ERROR_SUMS, METRICS, error_measures
from tillcast.functions.retail import has_sales
from tillcast.operators.features import FEATURES, enrich
from tillcast.operators.reports import (
    STORE_DAY_KEY,
    has_store_day_key,
    get_latest_reports,
)
from tillcast.operators.scoring import sum_errors
from tillcast.plans.inputs import read_planner_forecasts
from tillcast.plans.updates import quarantine_reports
from tillcast.schemas import DAY_REPORT_SCHEMA, STORE_DAY_SCHEMA
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import (
    BatchTable,
    get_upsert_table,
    get_monthly_table,
    with_month,
)
from tillcast.sources.tables import read_table
from tillcast.streaming.runner import run_available_now, read_stream

MONTHLY_ERRORS = {"year_month": "int", "model": "string", **ERROR_SUMS}
ID_RANGES = 32


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest report for each store and date. A late-arriving older report never overwrites a newer one.

    Maintains ``latest_reports`` and ``report_quarantine``.
    """
    folder = OutputFolder(spark, output_dir)
    table = get_monthly_table(
        folder, "latest_reports", DAY_REPORT_SCHEMA, _upsert_reports, STORE_DAY_KEY
    )

    def upsert(reports: DataFrame, batch_id: int) -> None:
        latest = with_month(get_latest_reports(reports))
        run_concurrently(
            spark,
            [
                partial(table.append, latest, batch_id),
                partial(quarantine_reports, folder, reports),
            ],
        )

    run_available_now(
        read_stream(spark, data_dir, "day_reports", files_per_batch),
        folder,
        "latest_reports",
        upsert,
    )
    return table.read().select(*STORE_DAY_SCHEMA, "report_id")


def stream_enrich_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate reports and add store attributes and derived features. Null competitor distances are not imputed.

    Appends to ``enriched_reports`` and maintains ``report_quarantine``.
    """
    folder = OutputFolder(spark, output_dir)
    stores = read_table(spark, data_dir, "stores")
    table = BatchTable(folder, "enriched_reports", {"report_id": "bigint", **FEATURES})

    def append_new(reports: DataFrame, batch_id: int) -> None:
        existing = table.read(before_batch=batch_id).filter(in_id_ranges(reports))
        new_reports = (
            reports.filter(has_store_day_key())
            .distinct()
            .join(existing, "report_id", "left_anti")
        )
        table.append(enrich(new_reports, stores), batch_id)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            [
                partial(append_new, reports, batch_id),
                partial(quarantine_reports, folder, reports),
            ],
        )

    run_available_now(
        read_stream(spark, data_dir, "day_reports", files_per_batch),
        folder,
        "enriched_reports",
        process_batch,
    )
    return table.read()


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each forecast model against the latest reported sales across all stores.

    Maintains ``reported_actuals``, ``monthly_errors`` and ``forecast_scores``. Each batch recomputes only the months
    it has reports for, so a correction also retracts the error contributed by the report it supersedes.
    """
    folder = OutputFolder(spark, output_dir)
    forecasts = with_month(
        read_planner_forecasts(spark, data_dir).filter(isnotnull("forecast"))
    )
    actuals_table = get_monthly_table(
        folder, "reported_actuals", DAY_REPORT_SCHEMA, _upsert_reports, STORE_DAY_KEY
    )
    errors_table = get_upsert_table(
        folder, "monthly_errors", MONTHLY_ERRORS, "year_month", "model"
    )

    def compute_scores() -> DataFrame:
        by_model = errors_table.read().groupBy("model")
        totals = by_model.agg(*(F.sum(name).alias(name) for name in ERROR_SUMS))
        return totals.withColumns(error_measures()).select("model", "n_days", *METRICS)

    def rescore(reports: DataFrame, batch_id: int) -> None:
        latest = with_month(get_latest_reports(reports))
        actuals_table.append(latest, batch_id)
        month_filter = (
            actuals_table.touched_by(latest) if errors_table.exists() else lit(True)
        )
        current_reports = actuals_table.read().filter(month_filter)
        tombstones = current_reports.select("year_month").distinct()
        actuals = current_reports.filter(has_sales()).select(
            *STORE_DAY_KEY, col("sales").alias("actual")
        )
        errors = sum_errors(
            forecasts.filter(month_filter).join(actuals, list(STORE_DAY_KEY)),
            ["year_month", "model"],
        )
        # A tombstone (null model) ensures that a month is replaced even if its last scored day was retracted.
        errors_table.append(
            errors.unionByName(tombstones, allowMissingColumns=True), batch_id
        )
        folder.save("forecast_scores", compute_scores())

    run_available_now(
        read_stream(spark, data_dir, "day_reports", files_per_batch),
        folder,
        "forecast_scores",
        rescore,
    )
    return compute_scores()


def in_id_ranges(reports: DataFrame) -> Column:
    """Build a ``report_id`` filter from a few narrow ranges that together cover the IDs in ``reports``.

    IDs are assigned in arrival order, so the filter lets a scan skip most files. A resent old report gets its own range.
    """
    min_max_exprs = F.min("report_id"), F.max("report_id")
    min_id, max_id = reports.agg(*min_max_exprs).first()
    if min_id is None:
        return lit(False)
    id_ranges = reports.groupBy(
        expr(f"report_id DIV {(max_id - min_id) // ID_RANGES + 1}")
    ).agg(*min_max_exprs)
    return reduce(
        or_,
        (
            col("report_id").between(lower, upper)
            for _, lower, upper in id_ranges.collect()
        ),
    )


def _upsert_reports(saved: DataFrame, new: DataFrame) -> DataFrame:
    return get_latest_reports(saved.unionByName(new))
