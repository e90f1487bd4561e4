"""Data quality checks on the sales history."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_position,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    initcap,
    inline,
    isnull,
    lag,
    least,
    lit,
    month,
    nullifzero,
    row_number,
    split,
    struct,
    substring,
    trim,
    when,
)

from tillcast.functions.calendar import flag, iso_weekday
from tillcast.functions.retail import MONTH_NAMES, is_open, promo2_months
from tillcast.operators.day_sets import BLOCK_KEY, day_set, in_day_set, with_day_set
from tillcast.operators.gaps import date_ordered_window
from tillcast.operators.reports import STORE_DAY_KEY
from tillcast.operators.series import SERIES_KEYS

# No holiday, public holiday, Easter and Christmas.
HOLIDAY_CODES = ("0", "a", "b", "c")
LONG_CLOSURE_DAYS = 14


def _build_quality_rules() -> dict[str, Column]:
    flags_are_binary = (
        col("open").isin(0, 1)
        & col("promo").isin(0, 1)
        & col("school_holiday").isin(0, 1)
    )
    return {
        "repeated_key": in_day_set(),
        "unlisted_store": col("unlisted"),
        "wrong_weekday": ~col("day_of_week").eqNullSafe(iso_weekday("date")),
        "bad_flag": ~flags_are_binary.eqNullSafe(True),
        "bad_holiday_code": ~col("state_holiday").isin(*HOLIDAY_CODES),
        "missing_sales": is_open() & isnull("sales"),
        "negative_amount": least("sales", "customers") < 0,
        "sales_while_closed": (col("open") == 0) & (col("sales") != 0),
    }


def find_rule_violations(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows that violate any quality rule, with the violated rule names in ``rules``."""
    duplicate_keys = day_set(
        store_days.groupBy(*STORE_DAY_KEY).count().filter(col("count") > 1)
    )
    unlisted_keys = (
        day_set(store_days)
        .join(stores, "store", "left_anti")
        .select(*BLOCK_KEY, lit(True).alias("unlisted"))
    )
    key_violations = duplicate_keys.unionByName(
        unlisted_keys, allowMissingColumns=True
    ).groupBy(*BLOCK_KEY)
    flagged = with_day_set(
        store_days,
        key_violations.agg(
            *(F.max(name).alias(name) for name in ("dates", "unlisted"))
        ),
    )
    rules = _build_quality_rules()
    violated_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return flagged.filter(reduce(or_, rules.values())).select(
        *store_days.columns, violated_rules.alias("rules")
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count rows and stores per rule in the output of :func:`find_rule_violations`, including zero counts."""
    rules = list(_build_quality_rules())
    per_store = violations.groupBy("store").agg(
        *(count_if(array_contains("rules", r)).alias(r) for r in rules)
    )
    totals = (
        struct(
            lit(rule).alias("rule"),
            coalesce(F.sum(rule), lit(0)).alias("n_rows"),
            count_if(col(rule) > 0).alias("n_stores"),
        )
        for rule in rules
    )
    return per_store.agg(array(*totals).alias("totals")).select(inline("totals"))


def find_long_closures(
    store_days: DataFrame, min_days: int = LONG_CLOSURE_DAYS
) -> DataFrame:
    """Find gaps of at least ``min_days`` between a store's open dates; ``n_absent`` counts the days with no row."""
    date_window = Window.partitionBy("store").orderBy("date")
    dates = store_days.groupBy(*STORE_DAY_KEY).agg(
        F.max(flag(is_open())).alias("trades")
    )
    open_dates = dates.withColumn("row_no", row_number().over(date_window)).filter(
        col("trades") == 1
    )
    n_days = datediff("date", lag("date").over(date_window)) - 1
    n_present = col("row_no") - lag("row_no").over(date_window) - 1
    closures = open_dates.withColumns(
        {"n_days": n_days, "n_present": n_present}
    ).filter(col("n_days") >= min_days)
    return closures.select(
        "store",
        date_sub("date", "n_days").alias("first_day"),
        date_sub("date", 1).alias("last_day"),
        "n_days",
        (col("n_days") - col("n_present")).alias("n_absent"),
    )


def summarize_coverage(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the date range, number of imputed days and longest imputed run of each gap-filled series."""
    cumulative_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_observed_date = F.max(when(~col("is_imputed"), col("date"))).over(
        cumulative_window
    )
    return (
        series.withColumn("run", datediff("date", last_observed_date))
        .groupBy(*keys)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            count_if("is_imputed").cast("int").alias("n_imputed"),
            F.max("run").alias("longest_gap"),
        )
    )


def find_misspelled_promo_months(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Find invalid month names in the ``promo_interval`` of enrolled stores and infer the intended ``month``.

    ``n_rows`` counts those stores' open rows in that month that lack the promotion flag because of the misspelling.
    """
    month_names = lit(list(MONTH_NAMES))
    invalid_names = array_except(
        split("promo_interval", ","), array_append(month_names, "")
    )
    inferred_month = nullifzero(
        array_position(month_names, initcap(substring(trim("spelling"), 1, 3)))
    ).cast("int")
    misspelled = (
        stores.filter(col("promo2") == 1)
        .select(
            "store",
            promo2_months().alias("flagged"),
            explode(invalid_names).alias("spelling"),
        )
        .withColumn("month", inferred_month)
    )
    open_counts = (
        store_days.filter(is_open())
        .groupBy("store", month("date").alias("month"))
        .agg(count("*").alias("n_rows"))
    )
    n_unflagged = F.sum(when(bit_get("flagged", "month") == 0, col("n_rows")))
    return (
        misspelled.join(open_counts, ["store", "month"], "left")
        .groupBy("spelling", "month")
        .agg(
            count("*").alias("n_stores"), coalesce(n_unflagged, lit(0)).alias("n_rows")
        )
    )
