"""Pack each series into a single row, the format used by train/test splits and forecasters.

A history row has the series keys, its ``first_date`` and a ``history`` struct with one array per column and one
element per day. Row size is bounded by the date range. Holdouts and folds are array slices, and the held-out
``actual`` values are stored on the same row as the forecast, so fitting and scoring need no further join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillcast.functions import arrays
from tillcast.operators.series import SERIES_KEYS
from tillcast.operators.windows import LAGS, ROLLING_WINDOW_SIZES
from tillcast.options import FOLDS, HOLDOUT_DAYS, validate_int_range

# A fold is scored only if its training period is longer than this many horizons.
MIN_FOLD_HORIZONS = 4


def sales() -> Column:
    """Return the history's daily sales as an array column."""
    return col("history.sales")


def n_days() -> Column:
    """Return the length of the history in days."""
    return expr("size(history.sales)")


def last_date() -> Column:
    """Return the history's last date, or the day before ``first_date`` if the history is empty."""
    return expr("date_add(first_date, size(history.sales) - 1)")


def horizon_steps() -> Column:
    """Return the forecast steps from 1 to the row's ``horizon``, in days after :func:`last_date`."""
    return expr("sequence(1, horizon)")


def get_packed_columns(histories: DataFrame) -> list[str]:
    """Return the names of the daily columns in the ``history`` struct."""
    return histories.schema["history"].dataType.fieldNames()


def pack(
    series: DataFrame,
    columns: Sequence[str] = ("sales",),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Aggregate each gap-free daily series into one history row."""
    collected_df = series.groupBy(*keys).agg(
        sort_array(collect_list(struct("date", *columns))).alias("days")
    )
    history = struct(*(expr(f"days.{name} AS {name}") for name in columns))
    return collected_df.select(
        *keys, expr("days[0].date AS first_date"), history.alias("history")
    )


def unpack(histories: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Explode histories back into one row per series and day."""
    daily_values = arrays_zip(
        *(expr(f"history.{name} AS {name}") for name in get_packed_columns(histories))
    )
    exploded_df = histories.select(
        *keys, "first_date", posexplode(daily_values).alias("position", "values")
    )
    return exploded_df.select(
        *keys, date_add("first_date", "position").alias("date"), "values.*"
    )


def with_horizon(histories: DataFrame, horizon: int) -> DataFrame:
    """Add a ``horizon`` column with the number of days to forecast after each full history."""
    return histories.withColumn("horizon", lit(validate_int_range("horizon", horizon)))


def split_history(histories: DataFrame, n_train: Column, horizon: Column) -> DataFrame:
    """Keep the first ``n_train`` days as the history, and the sales of the next ``horizon`` days as ``actual``."""
    sized_df = histories.withColumns({"n_train": n_train, "horizon": horizon})
    train_slices = (
        expr(f"slice(history.{name}, 1, n_train) AS {name}")
        for name in get_packed_columns(histories)
    )
    actual = F.slice(sales(), col("n_train") + 1, col("horizon"))
    return sized_df.withColumns(
        {"history": struct(*train_slices), "actual": actual}
    ).drop("n_train")


def split_holdout(histories: DataFrame, horizon: int = HOLDOUT_DAYS) -> DataFrame:
    """Hold out the last ``horizon`` days of each series. A series no longer than that gets an empty history."""
    validate_int_range("horizon", horizon)
    return split_history(histories, greatest(n_days() - horizon, lit(0)), lit(horizon))


def split_observed_holdout(
    histories: DataFrame, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Split off a holdout that is scored on observed days only. The histories must include ``is_imputed``.

    Training ends on the last observed day before the holdout, because later imputed days would leak held-out values.
    ``actual`` is null except on the observed days of the holdout. Series with no training data are dropped.
    """
    validate_int_range("horizon", horizon)
    eligible_df = histories.filter(n_days() > horizon).withColumns(
        {"imputed": col("history.is_imputed"), "holdout_at": n_days() - horizon}
    )
    n_trailing_imputed = (
        array_position(reverse(F.slice("imputed", 1, col("holdout_at"))), False).cast(
            "int"
        )
        - 1
    )
    split_df = split_history(
        eligible_df,
        col("holdout_at") - n_trailing_imputed,
        n_trailing_imputed + horizon,
    )

    def mask_unscored(value: Column, step: Column) -> Column:
        position = n_days() + step
        return when((position >= col("holdout_at")) & ~get("imputed", position), value)

    return split_df.withColumn("actual", transform("actual", mask_unscored)).drop(
        "imputed", "holdout_at"
    )


def build_expanding_folds(
    histories: DataFrame, horizon: int = HOLDOUT_DAYS, folds: int = FOLDS
) -> DataFrame:
    """Return one row per series and ``fold``, expanding the training window by one horizon per fold.

    The last fold tests on the series' final days. Folds with too little training data are dropped.
    """
    validate_int_range("horizon", horizon)
    validate_int_range("folds", folds)
    n_train = n_days() - (folds - col("fold")) * horizon
    folds_df = histories.withColumn("fold", explode(sequence(lit(0), lit(folds - 1))))
    return split_history(
        folds_df.filter(n_train > MIN_FOLD_HORIZONS * horizon), n_train, lit(horizon)
    )


def explode_splits(splits: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Explode holdouts or folds into one row per day, with ``day_no`` and ``is_test``."""
    exploded_df = splits.select(
        *keys,
        "first_date",
        n_days().alias("n_train"),
        concat(sales(), "actual").alias("days"),
    ).select(
        *keys,
        "first_date",
        "n_train",
        posexplode_outer("days").alias("position", "sales"),
    )
    return exploded_df.select(
        *keys,
        date_add("first_date", "position").alias("date"),
        (col("position") + 1).alias("day_no"),
        "sales",
        (col("position") >= col("n_train")).alias("is_test"),
    )


def build_lag_columns(date: Column) -> dict[str, Column]:
    """Return sales lagged by calendar days from ``date``, using the latest sales for days outside the history."""
    position = datediff(date, "first_date")
    return {
        f"lag_{lag}": arrays.element_at_or_last(sales(), position - lag) for lag in LAGS
    }


def with_next_day_features(histories: DataFrame) -> DataFrame:
    """Add the ``date`` after each history with its lag and rolling features. Short histories use partial windows."""
    windows = {size: arrays.tail(sales(), size) for size in ROLLING_WINDOW_SIZES}
    rolling_means = {
        f"roll_mean_{size}": arrays.mean(values) for size, values in windows.items()
    }
    rolling_stds = {
        f"roll_std_{size}": arrays.sample_std(values, col(f"roll_mean_{size}"))
        for size, values in windows.items()
    }
    next_day_df = histories.withColumn("date", date_add(last_date(), 1))
    return next_day_df.withColumns(
        {**build_lag_columns(col("date")), **rolling_means}
    ).withColumns(rolling_stds)
