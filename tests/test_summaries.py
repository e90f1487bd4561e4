import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tests.support import day, make_df, run_sql
from tillcast.operators.network import (
    compute_daily_totals,
    estimate_open_stores,
    resample,
)
from tillcast.operators.sampling import sample_rows
from tillcast.plans import exploration


def test_resample_fills_empty_week_with_zero_sales(spark):
    rows = [
        day(1, dt.date(2015, 1, day_of_month), sales)
        for day_of_month, sales in ((3, 1), (4, 2), (5, 4), (20, 8))
    ]
    periods = resample(
        compute_daily_totals(make_df(spark, "store_days", rows))
    ).collect()
    expected = {("W", 4): 3, ("W", 11): 4, ("W", 18): 0, ("W", 25): 8, ("M", 31): 15}
    assert {(row.freq, row.period_end.day): row.sales for row in periods} == expected


def test_list_stores_is_sorted_and_distinct(spark, awkward_dir):
    stores = [
        row.store for row in exploration.list_stores(spark, awkward_dir).collect()
    ]
    assert stores == sorted(set(stores))


def test_sample_is_representative_of_open_days(spark, medium_dir):
    sample = exploration.sales_customers_sample(spark, medium_dir).toArrow()
    population = run_sql(
        medium_dir,
        "SELECT store, date, customers, sales, promo FROM store_days WHERE open = 1",
    )
    sample_counts, population_counts = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (sample, population)
    )
    assert len(sample) == 5000 and sample_counts <= population_counts
    sample, population = sample.to_pandas(), population.to_pandas()
    most_frequent_store = population.store.mode()[0]
    for metric in (
        lambda pdf: pdf.sales,
        lambda pdf: pdf.promo == 1,
        lambda pdf: pdf.store == most_frequent_store,
    ):
        assert (
            abs(metric(sample).mean() - metric(population).mean())
            < 4 * metric(population).std() / 5000**0.5
        )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    duplicate_count = sample_rows(df, 3000).where(isnull("value")).count()
    assert abs(duplicate_count - 1000) < 4 * math.sqrt(3000 * 2 / 9)


def test_sample_depends_on_seed_not_on_partitioning(spark):
    df = spark.range(2000).select((col("id") % 700).alias("value"))
    shuffled_df = df.orderBy(F.hash("value")).repartition(5)
    baseline, repartitioned, reseeded = (
        sorted(sample_rows(input_df, 99, seed).collect())
        for input_df, seed in ((df, 0), (shuffled_df, 0), (df, 1))
    )
    assert baseline == repartitioned != reseeded
    assert sorted(sample_rows(df, 5000).collect()) == sorted(df.collect())


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_store_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_sql(
        data_dir,
        """
        SELECT freq, period_end, count(*) AS n_rows, count(DISTINCT store) AS stores FROM (
            SELECT store, unnest(['W', 'M', 'Y']) AS freq,
                unnest([date + (7 - isodow(date))::INT, last_day(date), make_date(year(date), 12, 31)]) AS period_end
            FROM store_days WHERE open = 1
        ) GROUP BY freq, period_end ORDER BY freq, period_end
        """,
    )
    estimates = sorted(exploration.approx_open_stores(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact_counts.to_pylist(), strict=True):
        assert estimate[:3] == (
            expected["freq"],
            expected["period_end"],
            expected["n_rows"],
        )
        assert abs(estimate.stores_open - expected["stores"]) <= max(
            2, 0.05 * expected["stores"]
        )


def test_approx_store_count_ignores_duplicates_at_high_cardinality(spark):
    columns = (
        "id % 40000 * 7 AS store",
        "1 AS open",
        "date '2021-03-30' + int(id % 9) AS date",
    )
    df = spark.range(60_000).selectExpr(*columns)
    input_dfs = (df.coalesce(1), df.union(df).repartition(7))
    baseline, duplicated = (
        sorted(estimate_open_stores(input_df).collect()) for input_df in input_dfs
    )
    assert [row.stores_open for row in baseline] == [
        row.stores_open for row in duplicated
    ]
    assert baseline[-1].stores_open == pytest.approx(40_000, rel=0.05)
