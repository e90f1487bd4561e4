"""Impute future promotion and holiday covariates from their historical weekday medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    sequence,
    transform,
    weekday,
)

from tillcast.functions.calendar import CALENDAR_FEATURES, calendar_feature, iso_weekday
from tillcast.operators.histories import (
    last_date,
    n_days,
    get_packed_columns,
    horizon_steps,
)
from tillcast.operators.series import COVARIATES, SERIES_KEYS
from tillcast.options import DAYS_PER_WEEK


def get_available_covariates(
    histories: DataFrame, candidates: Sequence[str] = COVARIATES
) -> list[str]:
    """Return the candidate covariates that are present in the histories."""
    return [name for name in candidates if name in get_packed_columns(histories)]


def with_weekday_medians(histories: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Add ``typical_<covariate>``: an array of seven exact medians, Monday first, null for weekdays without values."""
    offset_sql = f"pmod(weekday - weekday(first_date), {DAYS_PER_WEEK})"
    positions_sql = (
        f"sequence({offset_sql}, {offset_sql} + size(history.sales), {DAYS_PER_WEEK})"
    )
    median_sql = (
        "(get(known, (size(known) - 1) DIV 2) + get(known, size(known) DIV 2)) / 2"
    )

    def compute_medians(name: str) -> Column:
        sorted_values_sql = f"sort_array(array_compact(transform({positions_sql}, day -> get(history.{name}, day))))"
        by_weekday_sql = f"transform(sequence(0, {DAYS_PER_WEEK - 1}), weekday -> {sorted_values_sql})"
        return expr(f"transform({by_weekday_sql}, known -> {median_sql})")

    return histories.withColumns(
        {f"typical_{name}": compute_medians(name) for name in covariates}
    )


def weekday_median_on(date: Column, name: str) -> Column:
    """Return the covariate's median for the date's weekday, or 0 if it is null."""
    return coalesce(get(f"typical_{name}", weekday(date)), lit(0.0))


def future_weekday_medians(name: str) -> Column:
    """Return an array of :func:`weekday_median_on` values, one per day of the history's ``horizon``."""
    medians = transform(f"typical_{name}", lambda value: coalesce(value, lit(0.0)))
    repeated_medians = flatten(
        array_repeat(medians, (col("horizon") / DAYS_PER_WEEK).cast("int") + 2)
    )
    return F.slice(repeated_medians, iso_weekday(last_date()) + 1, col("horizon"))


def explode_weekday_medians(
    histories: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the covariate medians as one row per series and weekday present in its history."""
    covariates = get_available_covariates(histories)
    medians_df = with_weekday_medians(histories.filter(n_days() > 0), covariates)
    first_week = sequence(
        "first_date", least(date_add("first_date", DAYS_PER_WEEK - 1), last_date())
    )
    return medians_df.withColumn("date", explode(first_week)).select(
        *keys,
        iso_weekday("date").alias("day_of_week"),
        *(get(f"typical_{name}", weekday("date")).alias(name) for name in covariates),
    )


def build_future_days(
    histories: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per ``step`` of each history's ``horizon``, with calendar features and imputed covariates."""
    covariates = get_available_covariates(histories)
    medians_df = with_weekday_medians(histories, covariates).withColumn(
        "last_date", last_date()
    )
    steps_df = medians_df.withColumn("step", explode(horizon_steps()))
    features = {name: calendar_feature(name, "date") for name in CALENDAR_FEATURES}
    features |= {name: weekday_median_on(col("date"), name) for name in covariates}
    future_df = steps_df.withColumn("date", date_add("last_date", "step"))
    return future_df.withColumns(features).select(*keys, "date", "step", *features)
