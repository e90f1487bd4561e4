"""Backtest jobs that measure out-of-sample forecast accuracy."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    when,
    zip_with,
)

from tillcast.functions.arrays import quantile, tail
from tillcast.functions.calendar import flag
from tillcast.functions.forecasts import floor_at_zero, release_columns
from tillcast.functions.metrics import METRICS, error_measures, error_sums
from tillcast.models import BUILT_IN, Registry, SeasonalNaive
from tillcast.operators.histories import (
    split_history,
    build_expanding_folds,
    split_holdout,
    split_observed_holdout,
    with_horizon,
    n_days,
    pack,
)
from tillcast.operators.scoring import (
    explode_forecasts,
    forecast_trace,
    history_traces,
    score_days,
    score_forecasts,
    explode_traces,
)
from tillcast.operators.series import (
    SERIES_KEYS,
    ScopeChoice,
    join_series,
    with_series_id,
    build_group_series,
)
from tillcast.operators.summaries import SEGMENT, store_segments
from tillcast.options import FOLDS, HOLDOUT_DAYS, DAYS_PER_WEEK, validate_int_range
from tillcast.plans.inputs import read_baseline_holdouts, read_model_inputs, read_series
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_table


def naive_backtest(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Score the seasonal naive baseline on the holdout period of the network and of each store."""
    forecasts = read_baseline_holdouts(spark, data_dir, scope, horizon)
    return with_series_id(
        score_forecasts(forecasts, [*SERIES_KEYS, "model", "n_train"])
    )


def leak_free_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the baseline per store without scoring imputed days or leaking holdout values into training."""
    histories = pack(read_series(spark, data_dir, "stores"), ["sales", "is_imputed"])
    daily_forecasts = explode_forecasts(
        SeasonalNaive().forecast(split_observed_holdout(histories, horizon))
    )
    scores = score_days(
        daily_forecasts.withColumnRenamed("last_date", "train_end"),
        ["store", "train_end"],
    )
    return scores.withColumn("n_days", col("n_days").cast("int"))


def segment_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the baseline on total sales by store type and assortment, the level between store and network."""
    segments = store_segments(read_table(spark, data_dir, "stores"))
    histories = pack(
        build_group_series(read_table(spark, data_dir, "store_days"), segments),
        keys=SEGMENT,
    )
    forecasts = SeasonalNaive().forecast(
        split_holdout(histories.filter(n_days() > horizon), horizon), SEGMENT
    )
    return score_days(explode_forecasts(forecasts), SEGMENT).drop("n_days")


def error_by_step(
    spark: SparkSession, data_dir: str, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute the baseline's error metrics for each forecast step, aggregated over all stores."""
    forecasts = read_baseline_holdouts(spark, data_dir, "stores", horizon).filter(
        col("n_train") > 0
    )
    return score_days(explode_forecasts(forecasts), ["step"]).withColumnRenamed(
        "n_days", "n_stores"
    )


def forecast_overlay(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return the last training days, holdout actuals and baseline forecast in long format for charting."""
    forecasts = read_baseline_holdouts(spark, data_dir, scope, horizon).filter(
        col("n_train") > 0
    )
    return with_series_id(
        explode_traces(
            forecasts, array_append(history_traces(forecasts), forecast_trace())
        )
    )


def walk_forward_eval(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    model: str = SeasonalNaive.name,
    model_options: Mapping[str, Any] | None = None,
    horizon: int = HOLDOUT_DAYS,
    folds: int = FOLDS,
    registry: Registry = BUILT_IN,
) -> DataFrame:
    """Cross-validate one forecaster on expanding windows, refitting and scoring it for each series and fold."""
    forecaster = registry.create(model, model_options)
    splits = build_expanding_folds(
        read_model_inputs(spark, data_dir, scope, [forecaster]), horizon, folds
    )
    forecasts = forecaster.forecast(splits).withColumn(
        "test_start", date_add("last_date", 1)
    )
    return with_series_id(
        score_forecasts(
            forecasts, [*SERIES_KEYS, "fold", "model", "n_train", "test_start"]
        )
    )


def backtest_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: ScopeChoice = "all",
    model: str = "holt_winters",
    model_options: Mapping[str, Any] | None = None,
    horizon: int = HOLDOUT_DAYS,
    registry: Registry = BUILT_IN,
) -> DataFrame:
    """Score one model on a holdout, then refit it on the full series and forecast the next ``horizon`` days.

    Every row includes its series' holdout metrics. Writes ``unscored_series``, which lists the series that could
    not be scored and the reason for each.
    """
    forecaster = registry.create(model, model_options)
    histories = read_model_inputs(spark, data_dir, scope, [forecaster])
    # Represent the two fits as folds: fold 0 excludes the holdout and fold 1 trains on the full history.
    is_backtest = col("fold") == 0
    n_holdout = when(
        is_backtest, least(n_days(), lit(validate_int_range("horizon", horizon)))
    ).otherwise(0)
    splits = split_history(
        histories.withColumn("fold", explode(lit([0, 1]))),
        n_days() - n_holdout,
        lit(horizon),
    )
    forecasts = materialize(forecaster.forecast(splits).drop("history"))

    unscored = forecasts.filter(is_backtest & isnotnull("error"))
    OutputFolder(spark, output_dir).save(
        "unscored_series", with_series_id(unscored, "model", "n_train", "error")
    )

    series_window = Window.partitionBy(*SERIES_KEYS)
    with_min_train = forecasts.withColumn(
        "shortest", F.min("n_train").over(series_window)
    )
    daily_forecasts = explode_forecasts(
        with_min_train.filter(col("shortest") >= forecaster.min_days)
    )
    scored = daily_forecasts.withColumns(
        {name: total.over(series_window) for name, total in error_sums().items()}
    )
    phase = when(is_backtest, "backtest").otherwise("future").alias("phase")
    return with_series_id(
        scored.withColumns(error_measures()),
        "date",
        phase,
        "step",
        "actual",
        "forecast",
        *METRICS,
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: ScopeChoice = "all",
    model: str = "holt_winters",
    model_options: Mapping[str, Any] | None = None,
    level: float = 0.8,
    horizon: int = HOLDOUT_DAYS,
    folds: int = FOLDS,
    registry: Registry = BUILT_IN,
) -> DataFrame:
    """Forecast each series with a prediction interval covering the fraction ``level`` of its walk-forward errors.

    ``n_errors`` counts the errors on non-imputed test days across all folds. If it is 0, the interval is null. The
    interval may exclude the point forecast, since a model can be biased. Writes ``forecast_intervals``.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level!r}")
    forecaster = registry.create(model, model_options)
    histories = read_model_inputs(spark, data_dir, scope, [forecaster], ["is_imputed"])
    histories = materialize(histories.filter(n_days() >= forecaster.min_days))

    splits = build_expanding_folds(
        histories.withColumn("filled", col("history.is_imputed")), horizon, folds
    )
    step_errors = zip_with(
        "actual", "forecast", lambda actual, forecast: actual - forecast
    )
    observed_errors = array_compact(
        F.filter(step_errors, lambda _, i: ~get("filled", col("n_train") + i))
    )
    by_series = forecaster.forecast(splits).groupBy(*SERIES_KEYS)
    errors = by_series.agg(
        sort_array(flatten(collect_list(observed_errors))).alias("errors")
    )
    quantile_levels = {"lower": (1 - level) / 2, "upper": (1 + level) / 2}
    offsets = errors.withColumns(
        {bound: quantile(col("errors"), q) for bound, q in quantile_levels.items()}
    )
    offsets = offsets.select(
        "store", size("errors").alias("n_errors"), *quantile_levels
    )

    daily_forecasts = explode_forecasts(
        join_series(
            forecaster.forecast(with_horizon(histories, horizon)), offsets, "left"
        )
    )
    bounds = (
        floor_at_zero(col("forecast") + col(bound)).alias(bound)
        for bound in quantile_levels
    )
    intervals = with_series_id(
        daily_forecasts.fillna({"n_errors": 0}),
        "date",
        "step",
        "n_errors",
        "forecast",
        *bounds,
    )
    return OutputFolder(spark, output_dir).save("forecast_intervals", intervals)


def band_coverage(
    spark: SparkSession,
    data_dir: str,
    model: str = "holt_winters",
    model_options: Mapping[str, Any] | None = None,
    horizon: int = HOLDOUT_DAYS,
    registry: Registry = BUILT_IN,
) -> DataFrame:
    """Compute the fraction of observed holdout days below, inside and above the published band.

    Results are aggregated over all stores by forecast week. The band is a fixed 10% margin rather than a prediction
    interval, so its coverage can only be measured by backtesting.
    """
    forecaster = registry.create(model, model_options)
    series = read_series(spark, data_dir, "stores", forecaster.covariates)
    histories = pack(series, ["sales", *forecaster.covariates, "is_imputed"])
    holdouts = split_holdout(
        histories.withColumn("filled", tail(col("history.is_imputed"), horizon)),
        horizon,
    )
    daily_forecasts = explode_forecasts(forecaster.forecast(holdouts))
    observed = daily_forecasts.filter(
        isnotnull("forecast") & ~get("filled", col("step") - 1)
    )
    actual = col("actual")
    band = release_columns(col("forecast"))
    return observed.groupBy(
        ceil(col("step") / DAYS_PER_WEEK).cast("int").alias("week")
    ).agg(
        count("*").alias("n_days"),
        avg(flag(actual < band["lower"])).alias("below"),
        avg(flag(actual.between(band["lower"], band["upper"]))).alias("inside"),
        avg(flag(actual > greatest(band["lower"], band["upper"]))).alias("above"),
    )
