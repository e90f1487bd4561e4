"""Arithmetic on array columns that hold one value per day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    get,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)


def tail(values: Column, length: int) -> Column:
    """Return the last ``length`` values, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - length + 1, lit(1)), length)


def array_sum(values: Column) -> Column:
    """Return the sum of the values, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    """Return the mean of the values, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def sample_std(values: Column, mean_value: Column) -> Column:
    """Return the sample standard deviation given a precomputed mean, or null for a single value."""
    squared_deviations = transform(values, lambda x: F.pow(x - mean_value, 2))
    return sqrt(try_divide(array_sum(squared_deviations), size(values) - 1))


def quantile(sorted_values: Column, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = probability * (size(sorted_values) - 1)
    lower, upper = (
        get(sorted_values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return lower + (position - floor(position)) * (upper - lower)


def differences(values: Column) -> Column:
    """Return the differences between consecutive values."""
    length = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 2, length),
        F.slice(values, 1, length),
        lambda curr, prev: curr - prev,
    )


def element_at_or_last(values: Column, index: Column) -> Column:
    """Return the value at a zero-based index, or the last value if the index is out of bounds."""
    return get(
        values,
        when(index.between(0, size(values) - 1), index).otherwise(size(values) - 1),
    )
