"""Deterministic fixed-size sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillcast.options import validate_int_range
from tillcast.sources.storage import materialize

# Number of largest groups whose exact sizes are collected. The smallest of these is an upper bound for all other groups.
MAX_LARGE_GROUPS = 64


def sample_rows(
    df: DataFrame, size: int, seed: int = 0, group: str | None = None
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, independently of input order and partitioning.

    Each row gets an exponential arrival time from a hash of its values, and the earliest arrivals are selected.
    Duplicate rows must be separate candidates, but numbering them would send all duplicates to one task. They are
    counted instead: among c duplicates the first arrives at c times the rate of a single row, the next at c - 1 times
    that rate, and so on.

    Passing a ``group`` column gives the same sample with a much smaller shuffle; see :func:`filter_sample_candidates`.
    """
    validate_int_range("size", size)
    if group is None:
        return _take_earliest_arrivals(df, size, seed).drop("arrival")
    group_counts = materialize(df.groupBy(group).count())
    total_rows = group_counts.agg(F.sum("count")).first()[0] or 0
    top_groups = group_counts.orderBy(desc("count")).limit(MAX_LARGE_GROUPS).collect()
    threshold = 1.25 * size / max(total_rows, 1)
    while threshold < 1:
        sample = materialize(
            _take_earliest_arrivals(
                filter_sample_candidates(df, seed, group, top_groups, threshold),
                size,
                seed,
            )
        )
        if sample.filter(col("arrival") <= threshold).count() == size:
            return sample.drop("arrival")
        threshold *= 4
    return _take_earliest_arrivals(df, size, seed).drop("arrival")


def filter_sample_candidates(
    df: DataFrame, seed: int, group: str, top_groups: list[tuple], threshold: float
) -> DataFrame:
    """Keep rows whose arrival time could be at most ``threshold``, using group size to bound their duplicate count."""
    size_cases = (
        when(col(group).eqNullSafe(key), count)
        for key, count in top_groups
        if count > top_groups[-1][1]
    )
    return df.filter(
        _exponential_wait_time(df, seed, lit(1))
        / coalesce(*size_cases, lit(top_groups[-1][1]))
        <= threshold
    )


def _exponential_wait_time(df: DataFrame, seed: int, copy_index: Column) -> Column:
    row_hash = xxhash64(
        lit(seed),
        copy_index.cast("long"),
        *df.columns,
        *(isnull(name) for name in df.columns)
    )
    return -log((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52)


def _take_earliest_arrivals(df: DataFrame, size: int, seed: int) -> DataFrame:
    def interarrival_time(copy_index: Column) -> Column:
        return _exponential_wait_time(df, seed, copy_index) / (
            col("copies") - copy_index + 1
        )

    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    candidates = (
        row_counts.withColumn("arrival", interarrival_time(lit(1)))
        .orderBy("arrival", *columns)
        .limit(size)
    )
    exploded = candidates.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(size))))
    )
    arrival = F.sum(interarrival_time(col("copy"))).over(
        Window.partitionBy(*columns).orderBy("copy")
    )
    return (
        exploded.withColumn("arrival", arrival)
        .orderBy("arrival", *columns)
        .limit(size)
        .select(*columns, "arrival")
    )
