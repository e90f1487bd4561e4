"""Streaming aggregations and lag features over daily store records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    date_sub,
    inline,
    lead,
    lit,
    struct,
    when,
)

from tillcast.functions.calendar import flag, week_end
from tillcast.functions.retail import has_sales, is_open
from tillcast.operators.gaps import fill_gaps, date_ordered_window
from tillcast.operators.histories import pack, with_next_day_features
from tillcast.operators.network import (
    TOTAL_COLUMNS,
    merge_store_blocks,
    aggregate_store_blocks,
    sum_or_zero,
    sum_blocks_by_date,
)
from tillcast.operators.series import SERIES_KEYS
from tillcast.operators.windows import LAG_FEATURES, LOOKBACK_DAYS
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import (
    get_upsert_table,
    get_monthly_table,
    with_month,
)
from tillcast.streaming.runner import run_available_now, read_stream

STORE_BLOCK = {
    "date": "date",
    **dict.fromkeys(("block", "sales", "customers", "stores"), "bigint"),
}
NETWORK_DAY = {"date": "date", **dict.fromkeys(TOTAL_COLUMNS, "bigint")}
WEEKLY_SUMS = ("n_rows", "promo_rows", "sales", "customers")
STORE_WEEK = {
    "store": "bigint",
    "week_end": "date",
    **dict.fromkeys(WEEKLY_SUMS, "bigint"),
}
NEXT_DAY = {"store": "bigint", "date": "date", **dict.fromkeys(LAG_FEATURES, "double")}
RECENT_DAYS = {"recent": "array<struct<date: date, total: double, n_rows: bigint>>"}


def stream_network_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate daily totals across all stores, including arbitrarily late data.

    Maintains ``running_totals`` and ``network_blocks``, whose bitmaps track which stores have already been counted.
    """

    def merge_blocks(base: DataFrame, changes: DataFrame) -> DataFrame:
        return with_month(merge_store_blocks(base.unionByName(changes)))

    folder = OutputFolder(spark, output_dir)
    blocks = get_monthly_table(folder, "network_blocks", STORE_BLOCK, merge_blocks)
    totals = get_upsert_table(folder, "running_totals", NETWORK_DAY, "date", "sales")

    def process_batch(store_days: DataFrame, batch_id: int) -> None:
        blocks.append(with_month(aggregate_store_blocks(store_days)), batch_id)
        month_filter = (
            blocks.touched_by(with_month(store_days)) if totals.exists() else lit(True)
        )
        totals.append(sum_blocks_by_date(blocks.read().filter(month_filter)), batch_id)

    run_available_now(
        read_stream(spark, data_dir, "store_days", files_per_batch),
        folder,
        "network_daily",
        process_batch,
    )
    if not totals.exists():
        totals.create(sum_blocks_by_date(blocks.read()))
    return totals.read().select(*NETWORK_DAY)


def stream_store_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate weekly (Monday to Sunday) totals per store, including arbitrarily late data.

    Maintains ``store_weekly``.
    """

    def sum_by_week(df: DataFrame) -> DataFrame:
        return df.groupBy("year_month", "store", "week_end").agg(
            *map(sum_or_zero, WEEKLY_SUMS)
        )

    folder = OutputFolder(spark, output_dir)
    sort_by = ["store", "week_end"]
    table = get_monthly_table(
        folder,
        "store_weekly",
        STORE_WEEK,
        lambda base, changes: sum_by_week(base.unionByName(changes)),
        sort_by,
    )
    store_days = read_stream(spark, data_dir, "store_days", files_per_batch).filter(
        is_open()
    )
    derived_columns = {
        "week_end": week_end("date"),
        "n_rows": lit(1),
        "promo_rows": flag(col("promo") == 1),
    }
    partial_sums = with_month(
        store_days.withColumns(derived_columns).select(*STORE_WEEK), "week_end"
    )
    run_available_now(
        partial_sums,
        folder,
        "store_weekly",
        lambda batch, batch_id: table.append(sum_by_week(batch), batch_id),
    )
    return table.read().select(*STORE_WEEK)


def stream_next_step_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute each store's lag features for the day after its latest, including arbitrarily late data.

    Maintains ``next_step_features``. Each store's row also holds up to 28 ``recent`` days as state for later batches.
    """
    folder = OutputFolder(spark, output_dir)
    table = get_upsert_table(
        folder, "next_step_features", NEXT_DAY | RECENT_DAYS, "store", "recent"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = table.read().join(
            batch.select("store").distinct(), "store", "left_semi"
        )
        table.append(
            _compute_features_and_lookback(
                state.select("store", inline("recent")).unionByName(batch)
            ),
            batch_id,
        )

    store_days = read_stream(spark, data_dir, "store_days", files_per_batch).filter(
        has_sales()
    )
    partial_sums = store_days.select(
        "store", "date", col("sales").alias("total"), lit(1).alias("n_rows")
    )
    run_available_now(partial_sums, folder, "next_step_features", process_batch)
    return table.read().select(*NEXT_DAY)


def _compute_features_and_lookback(partial_sums: DataFrame) -> DataFrame:
    """Compute lag features from partial daily sums, along with the daily history they depend on.

    The history covers the lookback window and, if the window starts with a gap, the last observed day before it.
    A store's latest date never decreases, so older days can safely be dropped.
    """
    window = date_ordered_window(SERIES_KEYS)
    daily = partial_sums.groupBy("store", "date").agg(
        F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows")
    )
    max_date = F.max("date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_superseded = lead("date").over(window) <= date_sub(max_date, LOOKBACK_DAYS - 1)
    lookback = daily.withColumn("superseded", is_superseded.eqNullSafe(True)).filter(
        ~col("superseded")
    )
    observed = lookback.withColumn("sales", col("total") / col("n_rows"))
    series = fill_gaps(observed, SERIES_KEYS, ["sales"], complete=["sales"])
    observed_sums = when(~col("is_imputed"), struct("date", "total", "n_rows"))
    features = with_next_day_features(
        pack(series.withColumn("sums", observed_sums), ["sales", "sums"])
    )
    return features.select(*NEXT_DAY, array_compact("history.sums").alias("recent"))
