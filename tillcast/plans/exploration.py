"""Exploratory analysis of the sales history: totals, distributions, and promotion and holiday effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillcast.functions.retail import has_sales, is_open
from tillcast.operators import network, summaries
from tillcast.operators.day_sets import number_days
from tillcast.operators.quality import LONG_CLOSURE_DAYS, find_long_closures
from tillcast.operators.sampling import sample_rows
from tillcast.operators.series import is_selected_store, compute_network_shares
from tillcast.operators.windows import with_rolling_stats
from tillcast.options import ROLLING_DAYS
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table


def overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row profile of the sales history with its size, date range and key metrics.

    Writes ``profile`` and ``network_daily``.
    """
    store_days = _read_store_days(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    return folder.save_all(
        profile=summaries.profile(store_days),
        network_daily=network.compute_daily_totals(store_days),
    )["profile"]


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = ROLLING_DAYS,
) -> DataFrame:
    """Return exact box plot statistics of open-day sales by weekday, month and promotion.

    Writes the tables used for charting: ``sales_box``, ``network_daily``, ``network_rolling_stats``,
    ``sales_by_store_segment`` and ``sales_customers_sample``.
    """
    folder = OutputFolder(spark, output_dir)
    saved = folder.save_all(
        sales_box=summaries.sales_box_by_cut(_read_store_days(spark, data_dir)),
        network_daily=network_daily(spark, data_dir),
        sales_by_store_segment=sales_by_store_segment(spark, data_dir),
        sales_customers_sample=sales_customers_sample(spark, data_dir),
    )
    folder.save(
        "network_rolling_stats",
        _with_network_rolling_stats(saved["network_daily"], window),
    )
    return saved["sales_box"]


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stores in the sales history, in ascending order."""
    return _read_store_days(spark, data_dir).select("store").distinct().orderBy("store")


def store_daily(
    spark: SparkSession,
    data_dir: str,
    stores: Sequence[int] | None = None,
    keep_closed: bool = False,
) -> DataFrame:
    """Return the trading days of the selected stores (default: all), numbered by date. Gaps are not filled."""
    store_days = _read_store_days(spark, data_dir).filter(is_selected_store(stores))
    return number_days(store_days if keep_closed else store_days.filter(is_open()))


def network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network sales, customers and the number of open stores by date."""
    return network.compute_daily_totals(_read_store_days(spark, data_dir))


def network_resample(
    spark: SparkSession, data_dir: str, freqs: Sequence[str] = ("W", "M")
) -> DataFrame:
    """Resample network totals by week and month, including empty periods. ``stores_open`` counts store-days."""
    return network.resample(network_daily(spark, data_dir), freqs)


def network_rolling_stats(
    spark: SparkSession, data_dir: str, window: int = ROLLING_DAYS
) -> DataFrame:
    """Return daily network sales with their trailing mean and standard deviation over ``window`` trading dates."""
    return _with_network_rolling_stats(
        _read_store_days(spark, data_dir)
        .filter(is_open())
        .groupBy("date")
        .agg(network.sum_or_zero("sales")),
        window,
    )


def covariate_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the network on promotion or on holiday for each trading date."""
    return compute_network_shares(
        _read_store_days(spark, data_dir), read_table(spark, data_dir, "stores")
    )


def sales_by_store_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open-day sales by store type and assortment."""
    return summaries.segment_means(
        _read_store_days(spark, data_dir), read_table(spark, data_dir, "stores")
    )


def sales_customers_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of trading days, small enough for a scatter plot of sales against customers."""
    open_days = (
        _read_store_days(spark, data_dir)
        .filter(is_open())
        .select("store", "date", "customers", "sales", "promo")
    )
    return sample_rows(open_days, size, seed, group="store")


def sales_customers_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on customer counts over all trading days, separately with and without promotion."""
    return summaries.customer_regression(_read_store_days(spark, data_dir))


def promo_effect_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's uplift in median sales on promotion days."""
    return summaries.promo_uplift(_read_store_days(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of open days and mean sales by state and school holiday."""
    return summaries.holiday_means(_read_store_days(spark, data_dir))


def closure_spells(
    spark: SparkSession, data_dir: str, min_days: int = LONG_CLOSURE_DAYS
) -> DataFrame:
    """Find long closures, such as refurbishments and outages, where gap filling would impute weeks of sales."""
    return find_long_closures(_read_store_days(spark, data_dir), min_days)


def approx_sales_box(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate box plot statistics of open-day sales by weekday, month and promotion in one pass."""
    return summaries.sales_box_by_cut(_read_store_days(spark, data_dir), rank_error)


def approx_store_weekday_box(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute box plot statistics of sales by store and weekday, using approximate quartiles."""
    sales_days = _read_store_days(spark, data_dir).filter(
        has_sales() & isnotnull("day_of_week")
    )
    return summaries.sales_box(sales_days, ["store", "day_of_week"], rank_error)


def approx_open_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of open stores per week, month and year, as daily counts are not additive."""
    return network.estimate_open_stores(_read_store_days(spark, data_dir))


def _read_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_days")


def _with_network_rolling_stats(daily_totals: DataFrame, window: int) -> DataFrame:
    """Add rolling statistics to the network's daily sales.

    An unpartitioned window is safe here because the input has one row per date, regardless of the number of stores.
    """
    return with_rolling_stats(daily_totals.select("date", "sales"), window, keys=())
