"""Jobs that fit a single model type to each series and generate forecasts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillcast.functions.forecasts import floor_at_zero
from tillcast.models import (
    BUILT_IN,
    BoostedTrees,
    Forecaster,
    HoltWinters,
    Sarima,
    SeasonalNaive,
    TrendSeasonal,
)
from tillcast.models.custom import ForecastFunction, recent_mean
from tillcast.models.holt_winters import PARAMETER_FIELDS
from tillcast.models.sarima import TERMS
from tillcast.operators.histories import split_holdout, last_date, with_horizon, n_days
from tillcast.operators.scoring import explode_forecasts
from tillcast.operators.series import (
    Scope,
    ScopeChoice,
    join_series,
    with_series_id,
    filter_requested,
    series_id,
)
from tillcast.operators.sizing import lookup_join
from tillcast.options import HOLDOUT_DAYS, DAYS_PER_WEEK
from tillcast.plans.inputs import read_histories, read_model_inputs
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_table


def forecast_seasonal_naive(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Forecast each series by repeating its last week. This is the baseline for all other models."""
    return with_series_id(
        _forecast_future(spark, data_dir, SeasonalNaive(), scope, horizon),
        "date",
        "step",
        "forecast",
    )


def holt_winters_given_weights(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    alpha: float = 0.2,
    beta: float = 0.01,
    gamma: float = 0.1,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each series using Holt-Winters with fixed smoothing weights, skipping parameter optimization."""
    model = HoltWinters(period, weights=(alpha, beta, gamma))
    return with_series_id(
        _forecast_future(spark, data_dir, model, scope, horizon),
        "date",
        "step",
        "forecast",
    )


def fit_holt_winters(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Fit the smoothing weights and initial state that minimize each series' sum of squared errors, ``sse``."""
    model = HoltWinters(period)
    fitted = model.fit(
        _filter_min_history(read_histories(spark, data_dir, scope), model)
    )
    return with_series_id(
        fitted, n_days().alias("n_days"), *(f"fit.{name}" for name in PARAMETER_FIELDS)
    )


def forecast_holt_winters(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return each series' holdout actuals and forecasts from a Holt-Winters model fitted on the preceding days."""
    return _backtest_model(spark, data_dir, HoltWinters(period), scope, horizon)


def sarima_given_coefficients(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    ar: float = 0.2,
    ma: float = -0.8,
    sar: float = 0.1,
    sma: float = -0.9,
) -> DataFrame:
    """Forecast each series using a weekly seasonal ARIMA model with fixed coefficients."""
    model = Sarima(coefficients=(ar, ma, sar, sma))
    return with_series_id(
        _forecast_future(spark, data_dir, model, scope, horizon),
        "date",
        "step",
        "forecast",
    )


def fit_sarima(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Fit the four coefficients of a weekly SARIMA(1,1,1)(1,1,1) model per series by minimizing squared residuals."""
    model = Sarima()
    fitted = model.fit(
        _filter_min_history(read_histories(spark, data_dir, scope), model)
    )
    coefficients = (col("fit")[term][0].alias(term) for term in TERMS)
    return with_series_id(fitted, n_days().alias("n_days"), *coefficients, "fit.sse")


def forecast_sarima(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    order: Sequence[int] = (1, 1, 1),
    seasonal_order: Sequence[int] = (1, 1, 1),
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return holdout actuals and forecasts from a SARIMA model per series. Forecasts are null if it diverges."""
    return _backtest_model(
        spark, data_dir, Sarima(order, seasonal_order, period), scope, horizon
    )


def fit_trend_seasonal(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Fit the trend-seasonal model to each series and return its coefficients in sales units.

    These cover trend changes, weekly and yearly seasonality, and promotion and school holiday effects.
    """
    model = TrendSeasonal()
    return with_series_id(
        model.coefficients(read_histories(spark, data_dir, scope, model.covariates))
    )


def forecast_trend_seasonal(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    regressors: Sequence[str] = TrendSeasonal.covariates,
) -> DataFrame:
    """Return each series' holdout actuals and forecasts, with their trend, seasonal and regressor components."""
    model = TrendSeasonal()
    fitted = model.fit(
        _filter_min_history(
            split_holdout(read_histories(spark, data_dir, scope, regressors), horizon),
            model,
        )
    )
    holdout_days = explode_forecasts(fitted.withColumn("last_date", last_date()))
    components = model.parts(fitted, col("date"))
    forecast = floor_at_zero(reduce(add, map(col, components)))
    return with_series_id(
        holdout_days.withColumns(components),
        "date",
        "step",
        "actual",
        *components,
        forecast.alias("forecast"),
    )


def forecast_planned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each planned day using its scheduled promotion and school holiday flags instead of typical values.

    ``status`` is ``closed`` (forecast is 0), ``no_model`` (insufficient history, or the date is not after the
    training period) or ``ok``.
    """
    model = TrendSeasonal()
    planned_days = read_table(spark, data_dir, "planned_days")
    histories = read_histories(spark, data_dir, "stores", model.covariates)
    fitted = model.fit(
        _filter_min_history(histories, model).join(
            planned_days.select("store").distinct(), "store", "left_semi"
        )
    )
    store_models = fitted.withColumn("last_date", last_date()).drop("history")
    has_model = isnull("fit.error") & (col("date") > col("last_date"))
    status = (
        when(col("open") == 0, "closed").when(has_model, "ok").otherwise("no_model")
    )
    prediction = model.value_on(
        fitted, col("date"), {name: col(name) for name in model.covariates}
    )
    raw_forecast = when(status == "closed", 0.0).when(status == "ok", prediction)
    daily_forecasts = lookup_join(
        planned_days, store_models, ["store"], ["plan_id"]
    ).withColumns({"status": status, "raw": raw_forecast})
    return daily_forecasts.select(
        "plan_id",
        "store",
        "date",
        "status",
        floor_at_zero(col("raw")).alias("forecast"),
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    **tree_options: Any,
) -> DataFrame:
    """Train boosted trees on the days before the holdout, save them, and return the saved models' in-sample fit.

    ``tree_options`` are passed to :class:`BoostedTrees`, e.g. ``trees``, ``depth`` and ``learning_rate``. Writes
    ``tree_models``, with each pool's trees and feature names, and ``tree_pools``, with each series' pool and scale.
    """
    model = BoostedTrees(**tree_options)
    scope = Scope.of(scope)
    holdouts = materialize(_read_holdouts(spark, data_dir, model, scope, horizon))
    training_rows, tree_models = _train_and_save_trees(
        OutputFolder(spark, output_dir), model, holdouts
    )
    return with_series_id(
        model.apply(filter_requested(scope.mark_wanted(training_rows)), tree_models),
        "date",
        "sales",
        "fitted",
    )


def forecast_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    **tree_options: Any,
) -> DataFrame:
    """Return each series' holdout actuals and recursive multi-step forecasts from boosted trees.

    ``tree_options`` are passed to :class:`BoostedTrees`.
    """
    model = BoostedTrees(**tree_options)
    return _forecast_with_actuals(
        model, materialize(_read_holdouts(spark, data_dir, model, scope, horizon))
    )


def forecast_trees_per_series(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    **tree_options: Any,
) -> DataFrame:
    """Run :func:`forecast_boosted_trees` with a separate model per series, which is several times more expensive.

    Each store's results are independent of other stores. A series with no complete training row gets no model and
    is omitted from the output.
    """
    daily_forecasts = forecast_boosted_trees(
        spark, data_dir, scope, horizon, pool_size=1, **tree_options
    )
    return daily_forecasts.filter(isnotnull("forecast"))


def forecast_saved_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Forecast from each series' latest data using the models that :func:`fit_boosted_trees` saved in ``output_dir``.

    Models are trained first, on all series, only if none are saved, so this suits daily inference between retrainings.
    ``status`` is ``ok``, or ``no_model`` with a null forecast for a series that the saved models cannot forecast.
    """
    model = BoostedTrees()
    folder = OutputFolder(spark, output_dir)
    histories = read_histories(spark, data_dir, scope, model.covariates)
    if not (folder.has("tree_models") and folder.has("tree_pools")):
        all_histories = materialize(
            read_histories(spark, data_dir, "all", model.covariates)
        )
        _train_and_save_trees(
            folder,
            model,
            _filter_min_history(split_holdout(all_histories, HOLDOUT_DAYS), model),
        )
        histories = all_histories if Scope.of(scope) == Scope() else histories
    histories = with_horizon(histories, horizon)
    # Give each unseen series its own pool to avoid skew: null pool keys would all be processed by one task.
    pool = coalesce("pool", series_id())
    pooled = join_series(histories, folder.read("tree_pools"), "left").withColumn(
        "pool", pool
    )
    daily_forecasts = explode_forecasts(
        model.checked(model.roll_forward(pooled, folder.read("tree_models")))
    )
    status = when(isnull("error"), "ok").otherwise("no_model").alias("status")
    return with_series_id(daily_forecasts, "date", "step", status, "forecast")


def forecast_custom_model(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    function: ForecastFunction | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register a user-defined forecast function under its own name and apply it to each series.

    ``function`` defaults to the example ``recent_mean`` with a four-week window. If it raises for a series, that
    series is marked ``failed`` and the exception message is returned in ``error``.
    """
    if function is None:
        function = recent_mean
        options = {"window": 4 * DAYS_PER_WEEK, **(options or {})}
    model = BUILT_IN.with_function(function.__name__, function).create(
        function.__name__, options
    )
    daily_forecasts = _forecast_future(spark, data_dir, model, scope, horizon)
    return with_series_id(
        daily_forecasts,
        "date",
        "model",
        "step",
        "forecast",
        isnotnull("error").alias("failed"),
        "error",
    )


def _filter_min_history(histories: DataFrame, model: Forecaster) -> DataFrame:
    return histories.filter(n_days() >= model.min_days)


def _forecast_future(
    spark: SparkSession,
    data_dir: str,
    model: Forecaster,
    scope: ScopeChoice,
    horizon: int,
) -> DataFrame:
    histories = with_horizon(
        read_histories(spark, data_dir, scope, model.covariates), horizon
    )
    return explode_forecasts(model.forecast(_filter_min_history(histories, model)))


def _backtest_model(
    spark: SparkSession,
    data_dir: str,
    model: Forecaster,
    scope: ScopeChoice,
    horizon: int,
) -> DataFrame:
    return _forecast_with_actuals(
        model, _read_holdouts(spark, data_dir, model, scope, horizon)
    )


def _read_holdouts(
    spark: SparkSession,
    data_dir: str,
    model: Forecaster,
    scope: ScopeChoice,
    horizon: int,
) -> DataFrame:
    return _filter_min_history(
        split_holdout(read_model_inputs(spark, data_dir, scope, [model]), horizon),
        model,
    )


def _forecast_with_actuals(model: Forecaster, holdouts: DataFrame) -> DataFrame:
    return with_series_id(
        explode_forecasts(model.forecast(holdouts)),
        "date",
        "step",
        "actual",
        "forecast",
    )


def _train_and_save_trees(
    folder: OutputFolder, model: BoostedTrees, holdouts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Train and save tree models from materialized holdout splits. Return the training rows and reloaded models."""
    pooled = model.pool(holdouts)
    training_rows = model.training_rows(pooled)
    pool_members = model.members(pooled)
    saved = folder.save_all(
        tree_models=model.fit(pooled).hint("rebalance"),
        tree_pools=pool_members.hint("rebalance"),
    )
    return training_rows, saved["tree_models"]
