"""Chain-wide aggregates by day, week and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    last_day,
    least,
    lit,
    when,
)

from tillcast.functions.bitsets import bit_mask, word_index
from tillcast.functions.calendar import period_end, week_end
from tillcast.functions.retail import is_open
from tillcast.operators.gaps import expand_to_daily_grid

TOTAL_COLUMNS = ("sales", "customers", "stores_open")
# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8% and are exact for small counts.
HLL_LG_CONFIG_K = 14


def sum_or_zero(name: str) -> Column:
    """Sum a column and keep its name, returning 0 if all values are null."""
    return coalesce(F.sum(name), lit(0)).alias(name)


def aggregate_store_blocks(store_days: DataFrame) -> DataFrame:
    """Aggregate open days by date and block of 64 store ids, with the open ``stores`` as a bitset."""
    store = col("store")
    return merge_store_blocks(
        store_days.filter(is_open()).withColumns(
            {"block": word_index(store), "stores": bit_mask(store)}
        )
    )


def merge_store_blocks(blocks: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_store_blocks`. A store present in several is counted once."""
    aggregations = [
        sum_or_zero("sales"),
        sum_or_zero("customers"),
        bit_or("stores").alias("stores"),
    ]
    return blocks.groupBy("date", "block").agg(*aggregations)


def sum_blocks_by_date(blocks: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_store_blocks` to one row per date."""
    return (
        blocks.withColumn("stores_open", bit_count("stores"))
        .groupBy("date")
        .agg(*map(sum_or_zero, TOTAL_COLUMNS))
    )


def compute_daily_totals(store_days: DataFrame) -> DataFrame:
    """Return total sales, customers and the exact open store count for each date with at least one open store."""
    return sum_blocks_by_date(aggregate_store_blocks(store_days))


def resample(daily_totals: DataFrame, freqs: Sequence[str] = ("W", "M")) -> DataFrame:
    """Sum :func:`compute_daily_totals` per period, zero-filling empty periods. ``stores_open`` becomes store-days."""
    grid_df = expand_to_daily_grid(_explode_freqs(daily_totals, freqs), ["freq"])
    masked_df = grid_df.withColumns(
        {name: when(col("offset") == 0, col(name)) for name in TOTAL_COLUMNS}
    )
    return masked_df.groupBy("freq", _period_end()).agg(
        *map(sum_or_zero, TOTAL_COLUMNS)
    )


def estimate_open_stores(
    store_days: DataFrame, freqs: Sequence[str] = ("W", "M", "Y")
) -> DataFrame:
    """Return the number of open store-day rows and the approximate distinct store count per period.

    Rows are bucketed by week, split at month boundaries, so each row updates only one HyperLogLog sketch. Every period
    is a union of these buckets.
    """
    bucket_end = least(week_end("date"), last_day("date")).alias("date")
    buckets_df = (
        store_days.filter(is_open())
        .groupBy(bucket_end)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("store", HLL_LG_CONFIG_K).alias("stores"),
        )
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the result deterministic.
    sketch = hll_union_agg("stores")
    estimate = hll_sketch_estimate(hll_union(sketch, sketch)).alias("stores_open")
    return (
        _explode_freqs(buckets_df, freqs)
        .groupBy("freq", _period_end())
        .agg(sum_or_zero("n_rows"), estimate)
    )


def _explode_freqs(df: DataFrame, freqs: Sequence[str]) -> DataFrame:
    if not freqs or not set(freqs) <= {"W", "M", "Y"}:
        raise ValueError(f"freqs must be among W, M and Y, not {freqs!r}")
    return df.withColumn("freq", explode(lit(sorted(set(freqs)))))


def _period_end() -> Column:
    return period_end(col("freq"), "date").alias("period_end")
