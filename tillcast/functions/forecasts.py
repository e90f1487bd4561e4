"""Post-processing of raw predictions into published forecasts."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, rint, when

# The published band is a fixed +/-10% around the forecast, not a prediction interval.
BAND_LOWER, BAND_UPPER = 0.9, 1.1


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(value), value)


def floor_at_zero(value: Column) -> Column:
    """Clip at zero, since sales cannot be negative. Null forecasts stay null instead of becoming 0."""
    return when(value <= 0, 0.0).otherwise(value)


def release_columns(forecast: Column) -> dict[str, Column]:
    """Return the band's lower and upper bounds and the forecast rounded half-even to whole currency units."""
    return {
        "lower": forecast * BAND_LOWER,
        "upper": forecast * BAND_UPPER,
        "rounded": rint(forecast),
    }
