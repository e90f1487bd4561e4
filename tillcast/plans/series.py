"""Jobs that build the gap-filled daily series and derive model inputs from them.

``scope`` is ``"all"``, ``"network"``, ``"stores"`` or a list of store ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators import histories as packed
from tillcast.operators.covariates import build_future_days, explode_weekday_medians
from tillcast.operators.quality import summarize_coverage
from tillcast.operators.reports import STORE_DAY_KEY
from tillcast.operators.series import (
    COVARIATES,
    Scope,
    ScopeChoice,
    with_series_id,
    build_store_calendars,
)
from tillcast.operators.windows import (
    LAG_FEATURES,
    changes,
    build_training_rows,
    with_lag_features,
    with_rolling_stats,
)
from tillcast.options import (
    FOLDS,
    FUTURE_DAYS,
    HOLDOUT_DAYS,
    ROLLING_DAYS,
    validate_int_range,
)
from tillcast.plans.inputs import read_histories, read_series
from tillcast.sources.tables import read_table


def store_series(
    spark: SparkSession, data_dir: str, stores: Sequence[int] | None = None
) -> DataFrame:
    """Return daily sales and four covariates per store, linearly interpolating and flagging closed and missing days."""
    return with_series_id(
        read_series(spark, data_dir, Scope(network=False, store_ids=stores), COVARIATES)
    )


def network_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network daily sales and four covariate shares, linearly interpolating and flagging non-trading days."""
    return with_series_id(read_series(spark, data_dir, "network", COVARIATES))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each store to a daily calendar from its first to last date, linearly interpolating sales and customers."""
    return build_store_calendars(
        read_table(spark, data_dir, "store_days"), ["sales", "customers"]
    )


def series_coverage(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Summarize how much of each series is imputed, which indicates how reliable its scores are."""
    return with_series_id(summarize_coverage(read_series(spark, data_dir, scope)))


def rolling_stats(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    window: int = ROLLING_DAYS,
) -> DataFrame:
    """Return each series with its trailing mean and standard deviation."""
    return with_series_id(
        with_rolling_stats(read_series(spark, data_dir, scope), window).drop(
            "is_imputed"
        )
    )


def supervised_features(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Return each series with the lag and rolling features used by the tree model."""
    return with_series_id(
        with_lag_features(read_series(spark, data_dir, scope)).drop("is_imputed")
    )


def training_rows(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    covariates: Sequence[str] = COVARIATES,
) -> DataFrame:
    """Return the rows before the holdout where the target and all tree model features are non-null."""
    train_df = build_training_rows(
        read_series(spark, data_dir, scope, covariates),
        held_out=validate_int_range("horizon", horizon),
    )
    return with_series_id(train_df, "date", "sales", *LAG_FEATURES, *covariates)


def series_differences(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Return the first differences and log differences of each series."""
    return with_series_id(
        changes(read_series(spark, data_dir, scope)), "variant", "date", "value"
    )


def next_step_features(
    spark: SparkSession, data_dir: str, scope: ScopeChoice = "all"
) -> DataFrame:
    """Return the lag features for the day after each series ends."""
    return with_series_id(
        packed.with_next_day_features(read_histories(spark, data_dir, scope)),
        "date",
        *LAG_FEATURES
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Flag the last ``horizon`` days of each series as its test set."""
    return with_series_id(
        packed.explode_splits(
            packed.split_holdout(read_histories(spark, data_dir, scope), horizon)
        )
    )


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
    folds: int = FOLDS,
) -> DataFrame:
    """Return the training and test days of each expanding-window fold, for use with any forecaster."""
    splits = packed.build_expanding_folds(
        read_histories(spark, data_dir, scope), horizon, folds
    )
    return with_series_id(
        packed.explode_splits(splits, ["store", "fold"]).drop("day_no")
    )


def weekday_covariate_medians(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Compute the median promotion and holiday covariates per weekday from the days before the holdout."""
    return with_series_id(
        explode_weekday_medians(
            packed.split_holdout(
                read_histories(spark, data_dir, scope, COVARIATES), horizon
            )
        )
    )


def future_covariates(
    spark: SparkSession,
    data_dir: str,
    scope: ScopeChoice = "all",
    horizon: int = FUTURE_DAYS,
) -> DataFrame:
    """Generate future dates for each series, with calendar features and weekday-median covariates."""
    return with_series_id(
        build_future_days(
            packed.with_horizon(
                read_histories(spark, data_dir, scope, COVARIATES), horizon
            )
        )
    )


def date_offset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1, 7, 14 and 28-day sales lags to each planned day, falling back to the store's latest sales if missing."""
    planned_days = read_table(spark, data_dir, "planned_days").select(
        "plan_id", *STORE_DAY_KEY
    )
    lags = packed.build_lag_columns(col("date"))
    days_with_history = (
        planned_days.select(*STORE_DAY_KEY)
        .distinct()
        .join(read_histories(spark, data_dir, "stores").hint("merge"), "store")
    )
    return planned_days.join(
        days_with_history.withColumns(lags), list(STORE_DAY_KEY), "left"
    ).select(*planned_days.columns, *lags)
