"""Jobs that persist a fitted model per series, reuse it for daily forecasts, and refit it when stale.

Each model's fits are stored in the ``fits_<model>`` table along with their training periods. Updated series are built
by applying the day reports to the store days.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    datediff,
    get,
    isnotnull,
    isnull,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillcast.functions.arrays import tail
from tillcast.functions.forecasts import floor_at_zero
from tillcast.models import BUILT_IN, HoltWinters
from tillcast.models.base import FittedForecaster
from tillcast.models.holt_winters import PARAMETER_FIELDS
from tillcast.models.runner import get_required_covariates
from tillcast.operators.histories import (
    last_date,
    with_horizon,
    n_days,
    pack,
    sales,
    unpack,
)
from tillcast.operators.reports import apply_reports, with_null_report_metadata
from tillcast.operators.scoring import explode_forecasts
from tillcast.operators.series import join_series, with_series_id, build_daily_series
from tillcast.options import FUTURE_DAYS_RANGE, HOLDOUT_DAYS, DAYS_PER_WEEK
from tillcast.plans.inputs import read_histories
from tillcast.schemas import to_ddl
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import MergeOnReadTable, get_upsert_table
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_table

SAVED_MODELS = ("holt_winters", "sarima", "trend_seasonal")
# A fit is stale when its RMSPE exceeds the baseline's by more than this many percentage points.
STALE_MARGIN = 1e-6


def forecast_saved_fits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = SAVED_MODELS,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Run the daily job: forecast each series from its latest reported days using its saved fits.

    Models with no fits in ``output_dir`` are fitted on the store days first. See :func:`forecast_from_fits`.
    """
    folder = OutputFolder(spark, output_dir)
    save_missing_fits(folder, data_dir, models)
    return forecast_from_fits(folder, data_dir, models, horizon)


def refit_stale_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the saved Holt-Winters fits on newly reported days and refit only those the baseline outperforms.

    ``action`` is ``too_short``, ``new``, ``refitted`` (also when a series' start date changed) or ``kept``. Fits are
    deleted for series that no longer exist or became too short. The parameters are read back from the updated table.
    """
    folder = OutputFolder(spark, output_dir)
    model = HoltWinters()
    save_missing_fits(folder, data_dir, [model.name])
    table = get_fits_table(folder, model)
    series = materialize(
        join_series(
            _read_updated_histories(spark, data_dir, ["is_imputed"]),
            table.read(),
            "left",
        )
    )
    action = (
        when(n_days() < model.min_days, "too_short")
        .when(isnull("fit"), "new")
        .when(col("first_date") != col("fitted_from"), "refitted")
        .when(col("saved_rmspe") > col("naive_rmspe") + STALE_MARGIN, "refitted")
        .otherwise("kept")
    )
    evaluated = join_series(
        series, materialize(_score_since_fit(series, model)), "left"
    ).withColumn("action", action)
    new_fits = _fit_histories(
        evaluated.filter(col("action").isin("new", "refitted")), model
    )
    tombstones = join_series(
        table.read().select("store"),
        series.filter(n_days() >= model.min_days),
        "left_anti",
    )
    table.append(new_fits.unionByName(tombstones, allowMissingColumns=True))

    refit_summary = evaluated.select(
        "store", "n_new", "saved_rmspe", "naive_rmspe", "action"
    ).fillna({"n_new": 0})
    n_fitted_days = (datediff("fitted_until", "fitted_from") + 1).alias("n_days")
    fits = table.read().select(
        "store", n_fitted_days, *(f"fit.{name}" for name in PARAMETER_FIELDS)
    )
    return with_series_id(join_series(refit_summary, fits, "left"))


def fit_warnings(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = SAVED_MODELS,
    horizon: int = FUTURE_DAYS_RANGE[1],
    max_peak_ratio: float = 3.0,
) -> DataFrame:
    """Return fits that hit the iteration limit before converging or that produce an explosive forecast.

    ``peak_ratio`` is the maximum absolute prediction within ``horizon`` days divided by the maximum absolute daily
    sales in the history. Other jobs publish forecasts without these checks, so validate them against this list.
    """
    forecasters = _resolve_fitted_models(models)
    histories = materialize(
        with_horizon(
            read_histories(
                spark, data_dir, "all", get_required_covariates(forecasters)
            ),
            horizon,
        )
    )
    peaks = (
        array_max(transform(values, lambda value: F.abs(value)))
        for values in ("prediction", sales())
    )
    peak_ratio = try_divide(*peaks).alias("peak_ratio")

    def compute_diagnostics(model: FittedForecaster) -> DataFrame:
        predictions = model.resume(
            model.fit(histories.filter(n_days() >= model.min_days))
        )
        return with_series_id(
            predictions,
            lit(model.name).alias("model"),
            n_days().alias("n_days"),
            "fit.settled",
            peak_ratio,
        )

    diagnostics = reduce(DataFrame.unionByName, map(compute_diagnostics, forecasters))
    flagged = diagnostics.withColumn(
        "explosive", (col("peak_ratio") > max_peak_ratio).eqNullSafe(True)
    )
    return flagged.filter(col("explosive") | ~col("settled").eqNullSafe(True))


def get_fits_table(folder: OutputFolder, model: FittedForecaster) -> MergeOnReadTable:
    """Return the model's fits table, with one row per fitted series.

    ``last_week`` stores the final week of training sales so the baseline can be scored from the same forecast origin.
    """
    metadata_schema = {
        "store": "bigint",
        "fitted_from": "date",
        "fitted_until": "date",
        "last_week": "array<double>",
    }
    return get_upsert_table(
        folder,
        f"fits_{model.name}",
        metadata_schema | {"fit": f"struct<{to_ddl(model.fields)}>"},
        "store",
        "fit",
    )


def save_missing_fits(
    folder: OutputFolder, data_dir: str, models: Sequence[str] = SAVED_MODELS
) -> None:
    """Fit and save each model without a complete fits table, using every store-day series with enough history."""
    missing_models = [
        model
        for model in _resolve_fitted_models(models)
        if not get_fits_table(folder, model).exists()
    ]
    if missing_models:
        histories = materialize(
            read_histories(
                folder.spark, data_dir, "all", get_required_covariates(missing_models)
            )
        )
        write_tasks = (
            partial(
                get_fits_table(folder, model).create, _fit_histories(histories, model)
            )
            for model in missing_models
        )
        run_concurrently(folder.spark, write_tasks)


def forecast_from_fits(
    folder: OutputFolder,
    data_dir: str,
    models: Sequence[str] = SAVED_MODELS,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Forecast each series from its saved fits without re-estimating parameters.

    The forecast is null unless ``status`` is ``ok``. The other statuses are ``no_model``, ``outdated`` (the series'
    start date changed or it became too short) and ``diverged``. A failed model job raises an exception.
    """
    forecasters = _resolve_fitted_models(models)
    updated_histories = _read_updated_histories(
        folder.spark, data_dir, get_required_covariates(forecasters)
    )
    histories = materialize(with_horizon(updated_histories, horizon))

    def forecast_with_model(model: FittedForecaster) -> DataFrame:
        predictions = model.checked(
            model.resume(
                join_series(histories, get_fits_table(folder, model).read(), "left")
            )
        )
        status = (
            when(isnull("fit"), "no_model")
            .when(
                (col("first_date") != col("fitted_from")) | (n_days() < model.min_days),
                "outdated",
            )
            .when(isnotnull("error"), "diverged")
            .otherwise("ok")
        )
        daily_forecasts = explode_forecasts(predictions.withColumn("status", status))
        forecast = when(col("status") == "ok", col("forecast")).alias("forecast")
        return with_series_id(
            daily_forecasts, "model", "date", "step", "fitted_until", "status", forecast
        )

    return reduce(DataFrame.unionByName, map(forecast_with_model, forecasters))


def _resolve_fitted_models(names: Sequence[str]) -> list[FittedForecaster]:
    models = BUILT_IN.create_all(names)
    if not all(isinstance(model, FittedForecaster) for model in models):
        raise ValueError(f"only {', '.join(SAVED_MODELS)} have a fit per series")
    return models


def _read_updated_histories(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    store_days, reports = (
        read_table(spark, data_dir, name) for name in ("store_days", "day_reports")
    )
    covariates = [name for name in columns if name != "is_imputed"]
    return pack(
        build_daily_series(
            apply_reports(with_null_report_metadata(store_days), reports),
            "all",
            covariates,
        ),
        ["sales", *columns],
    )


def _fit_histories(histories: DataFrame, model: FittedForecaster) -> DataFrame:
    fitted = model.fit(histories.filter(n_days() >= model.min_days)).filter(
        isnull("fit.error")
    )
    period_columns = col("first_date").alias("fitted_from"), last_date().alias(
        "fitted_until"
    )
    return fitted.select(
        "store", *period_columns, tail(sales(), DAYS_PER_WEEK).alias("last_week"), "fit"
    )


def _score_since_fit(series: DataFrame, model: HoltWinters) -> DataFrame:
    """Compute the RMSPE of the saved fit and the baseline on observed, non-zero sales after the training period."""
    step = datediff("date", "fitted_until")
    n_fitted_days = datediff("fitted_until", "fitted_from") + 1
    days = unpack(series, ["store", "fitted_from", "fitted_until", "last_week", "fit"])
    new_days = days.filter((step > 0) & ~col("is_imputed") & (col("sales") != 0))
    forecasts = {
        "saved_rmspe": floor_at_zero(
            model.value_ahead(col("fit"), n_fitted_days, step)
        ),
        "naive_rmspe": get("last_week", (step - 1) % DAYS_PER_WEEK),
    }
    rmspe_exprs = (
        (100 * sqrt(avg(F.pow((col("sales") - forecast) / col("sales"), 2)))).alias(
            name
        )
        for name, forecast in forecasts.items()
    )
    return new_days.groupBy("store").agg(
        count("*").cast("int").alias("n_new"), *rmspe_exprs
    )
