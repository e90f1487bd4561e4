"""Input readers shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.forecasts import nan_to_null
from tillcast.models import Forecaster, SeasonalNaive
from tillcast.models.runner import get_required_covariates
from tillcast.operators.histories import split_holdout, pack
from tillcast.operators.series import Scope, ScopeChoice, build_daily_series
from tillcast.sources.tables import read_table


def read_series(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    covariates: Sequence[str] = (),
) -> DataFrame:
    """Build the gap-filled daily series from the tables in ``data_dir``."""
    stores = (
        read_table(spark, data_dir, "stores") if "promo2_active" in covariates else None
    )
    return build_daily_series(
        read_table(spark, data_dir, "store_days"), scope, covariates, stores
    )


def read_histories(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    covariates: Sequence[str] = (),
) -> DataFrame:
    """Read the daily series, packed into one row per series."""
    return pack(read_series(spark, data_dir, scope, covariates), ["sales", *covariates])


def read_model_inputs(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice,
    models: Sequence[Forecaster],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the histories the models need to forecast ``scope``, including complete pools and any ``extra_columns``."""
    scope = Scope.of(scope)
    covariates = get_required_covariates(models)
    series = read_series(
        spark,
        data_dir,
        scope.with_pools(model.pool_size for model in models),
        covariates,
    )
    return scope.mark_wanted(pack(series, ["sales", *covariates, *extra_columns]))


def read_baseline_holdouts(
    spark: SparkSession, data_dir: str, scope: ScopeChoice, horizon: int
) -> DataFrame:
    """Return one row per series with its holdout sales and their seasonal naive forecast."""
    return SeasonalNaive().forecast(
        split_holdout(read_histories(spark, data_dir, scope), horizon)
    )


def read_planner_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planner forecasts, replacing NaN with null and dropping duplicate rows."""
    forecasts = read_table(spark, data_dir, "planner_forecasts")
    return forecasts.withColumn("forecast", nan_to_null(col("forecast"))).distinct()
