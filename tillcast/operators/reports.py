"""Upsert daily reports. Each report covers a full store day and replaces all existing rows for that day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, max_by, struct

from tillcast.operators.day_sets import day_set, without_days
from tillcast.schemas import REPORT_METADATA_SCHEMA

STORE_DAY_KEY = ("store", "date")


def has_store_day_key() -> Column:
    """Return a predicate that is true when both ``store`` and ``date`` are non-null."""
    return isnotnull("store") & isnotnull("date")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Using an aggregate allows deduplication before the shuffle."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(value_struct, struct(*order_by)).alias("last")
    )
    return latest.select(*keys, "last.*").select(*df.columns)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per store day by ``sent_at``, breaking ties by the highest ``report_id``."""
    return get_latest_per_key(
        reports.filter(has_store_day_key()), STORE_DAY_KEY, ["sent_at", "report_id"]
    )


def with_null_report_metadata(store_days: DataFrame) -> DataFrame:
    """Add null report metadata columns to history rows, so that any report takes precedence over them."""
    return store_days.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in REPORT_METADATA_SCHEMA.items()}
    )


def apply_reports(saved: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports: replace all rows of each reported store day with its latest report, and insert new days.

    Rows from earlier reports keep their metadata and are deduplicated together with the new reports. The upsert is
    therefore idempotent and independent of report order and batching.
    """
    history = saved.filter(isnull("report_id"))
    previous_reports = saved.filter(isnotnull("report_id"))
    unchanged = without_days(history, day_set(reports.filter(has_store_day_key())))
    return unchanged.unionByName(
        get_latest_reports(previous_reports.unionByName(reports))
    )
