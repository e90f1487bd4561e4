"""Score forecasts against actual sales, rank the models, and reshape the results for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    struct,
)

from tillcast.functions.arrays import tail
from tillcast.functions.metrics import METRICS, error_measures, error_sums
from tillcast.operators.histories import last_date, n_days, sales, horizon_steps
from tillcast.operators.series import SERIES_KEYS
from tillcast.options import BACKTEST_CONTEXT_DAYS


def explode_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode forecasts to one row per ``step`` and ``date``, with scalar ``forecast`` and, if present, ``actual``."""
    exploded = forecasts.withColumn("step", explode(horizon_steps()))
    values = {
        name: get(name, col("step") - 1)
        for name in ("actual", "forecast")
        if name in forecasts.columns
    }
    return exploded.withColumns({"date": date_add("last_date", "step"), **values})


def sum_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the error sums per group from the ``actual`` and ``forecast`` columns."""
    return predictions.groupBy(*keys).agg(
        *(total.alias(name) for name, total in error_sums().items())
    )


def score_days(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_days`` and the four error metrics per group from daily ``actual`` and ``forecast`` values."""
    return (
        sum_errors(predictions, keys)
        .withColumns(error_measures())
        .select(*keys, "n_days", *METRICS)
    )


def score_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, the error metrics and ``error`` for each holdout or fold forecast."""
    return score_days(explode_forecasts(forecasts), [*keys, "error"]).select(
        *keys, *METRICS, "error"
    )


def with_rank(
    scores: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Add ``rank`` within each group, ordered by RMSPE with nulls last and ties broken by model name.

    If ``decimals`` is set, scores are rounded to that many places before they are compared.
    """
    rmspe = col("rmspe") if decimals is None else F.round("rmspe", decimals)
    rank_window = Window.partitionBy(*keys).orderBy(rmspe.asc_nulls_last(), "model")
    return scores.withColumn("rank", row_number().over(rank_window))


def build_leaderboard(
    forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Score and rank the models for each series, or for each fold of a series."""
    scores = score_forecasts(forecasts.repartition(*keys), [*keys, "model"])
    return with_rank(scores, keys).select(*keys, "model", "rank", *METRICS, "error")


def build_forecast_overlay(
    histories: DataFrame,
    forecasts: DataFrame,
    context_days: int = BACKTEST_CONTEXT_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return ``trace``, ``date`` and ``value`` for the last training days, any actuals, and each model's forecast."""
    history_points = explode_traces(
        histories.filter(n_days() > 0), history_traces(histories, context_days), keys
    )
    return history_points.unionByName(
        explode_traces(forecasts, array(forecast_trace()), keys)
    )


def history_traces(
    histories: DataFrame, context_days: int = BACKTEST_CONTEXT_DAYS
) -> Column:
    """Build the chart traces for a history row: ``train``, plus ``actual`` if there is a holdout."""
    n_context_days = least(n_days(), lit(context_days))
    traces = [
        _build_trace(
            lit("train"),
            date_sub(last_date(), n_context_days),
            tail(sales(), context_days),
        )
    ]
    if "actual" in histories.columns:
        traces.append(_build_trace(lit("actual"), last_date(), col("actual")))
    return array(*traces)


def forecast_trace() -> Column:
    """Build the chart trace for a forecast row, named after its model."""
    return _build_trace(col("model"), col("last_date"), col("forecast"))


def explode_traces(
    df: DataFrame, traces: Column, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode the ``traces`` array to one row per trace and date."""
    trace_rows = df.select(*keys, inline(traces))
    points = trace_rows.select(
        *keys, "trace", "day_before", posexplode("values").alias("position", "value")
    )
    return points.select(
        *keys,
        "trace",
        date_add("day_before", col("position") + 1).alias("date"),
        "value"
    )


def _build_trace(name: Column, day_before: Column, values: Column) -> Column:
    return struct(
        name.alias("trace"), day_before.alias("day_before"), values.alias("values")
    )
