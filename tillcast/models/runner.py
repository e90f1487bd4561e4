"""Run multiple forecasters concurrently, each as a separate Spark job.

The histories are read once or twice per model, so they should be materialized.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tillcast.models.base import Forecaster
from tillcast.operators.per_series import format_error
from tillcast.operators.series import (
    SERIES_KEYS,
    REQUESTED_COLUMN,
    join_series,
    filter_requested,
    pool_start_id,
)
from tillcast.session import run_concurrently
from tillcast.sources.storage import materialize

log = logging.getLogger(__name__)


def get_required_covariates(models: Sequence[Forecaster]) -> list[str]:
    """Return the distinct covariates used by the models."""
    return list(dict.fromkeys(name for model in models for name in model.covariates))


def run_models(
    histories: DataFrame,
    models: Sequence[Forecaster],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return all models' forecasts without ``history``. If a model's job fails, all its rows report the error."""

    def forecast_safely(model: Forecaster) -> DataFrame:
        try:
            return materialize(model.forecast(histories, keys).drop("history"))
        except Exception as exc:
            log.exception("model %s failed", model.name)
            return model.outcome(
                filter_requested(histories), lit(None), lit(format_error(exc))
            ).drop("history")

    return _run_models_concurrently(histories, models, forecast_safely)


def run_forecast_requests(
    histories: DataFrame, orders: DataFrame, models: Sequence[Forecaster]
) -> DataFrame:
    """Forecast each (``store``, ``model``, ``horizon``) request in ``orders``. Raises if a model's job fails."""

    def forecast_requested(model: Forecaster) -> DataFrame:
        requests_df = orders.filter(col("model") == model.name).drop("model")
        pools_df = requests_df.select(
            pool_start_id(model.pool_size).alias("ordered_pool")
        )
        pool_histories = histories.join(
            pools_df,
            pool_start_id(model.pool_size).eqNullSafe(col("ordered_pool")),
            "left_semi",
        )
        request_columns = {
            REQUESTED_COLUMN: isnotnull("horizon"),
            "horizon": coalesce("horizon", lit(1)),
        }
        return materialize(
            model.forecast(
                join_series(pool_histories, requests_df, "left").withColumns(
                    request_columns
                )
            ).drop("history")
        )

    return _run_models_concurrently(histories, models, forecast_requested)


def _run_models_concurrently(
    df: DataFrame, models: Sequence[Forecaster], job: Callable[[Forecaster], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, (partial(job, model) for model in models)),
    )
