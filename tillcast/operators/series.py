"""Gap-filled daily time series for individual stores and the whole network.

A series is keyed by ``store``, which is null for the network; :func:`with_series_id` converts the key to a readable ID
for publishing. Rows are averaged per store and date before any grouping by store, so a series has at most one row per
calendar day regardless of how many input rows the store has.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from tillcast.functions import retail
from tillcast.functions.calendar import CALENDAR_FEATURES, calendar_feature
from tillcast.operators.gaps import fill_gaps
from tillcast.operators.sizing import lookup_join, partition, estimate_num_tasks
from tillcast.sources.storage import materialize

SERIES_KEYS = ("store",)
COVARIATES = ("promo", "school_holiday", "state_holiday_flag", "promo2_active")
NON_NULL_COLUMNS = ("sales", "state_holiday_flag", "promo2_active")
# Optional column on histories. False for series that are included only to train a pooled model.
REQUESTED_COLUMN = "wanted"


@dataclass(frozen=True)
class Scope:
    """Selection of series to build: network, stores or both. ``store_ids`` filters the stores."""

    network: bool = True
    stores: bool = True
    store_ids: Sequence[int] | None = None

    def __post_init__(self):
        if not (self.network or self.stores):
            raise ValueError("a scope needs the network, stores or both")

    @classmethod
    def of(cls, scope: "ScopeChoice") -> "Scope":
        """Create a scope from ``"all"``, ``"network"``, ``"stores"`` or a list of store IDs."""
        if isinstance(scope, Scope):
            return scope
        if not isinstance(scope, str):
            return cls(network=False, store_ids=tuple(scope))
        if scope not in ("all", "network", "stores"):
            raise ValueError(
                f"scope must be all, network, stores or a list of store ids, not {scope!r}"
            )
        return cls(network=scope != "stores", stores=scope != "network")

    def with_pools(self, pool_sizes: Iterable[int]) -> "Scope":
        """Expand the scope to all stores that share a pool with a selected store, for any of the given pool sizes."""
        if self.store_ids is None:
            return self
        pools = {
            (store - store % size, size)
            for size in pool_sizes
            for store in self.store_ids
        }
        return replace(
            self,
            store_ids=sorted(
                {start + offset for start, size in pools for offset in range(size)}
            ),
        )

    def mark_wanted(self, df: DataFrame) -> DataFrame:
        """Flag the requested series to distinguish them from those added by :meth:`with_pools`."""
        is_requested = isnull("store") | is_selected_store(self.store_ids)
        return (
            df
            if self.store_ids is None
            else df.withColumn(REQUESTED_COLUMN, is_requested)
        )


ScopeChoice = Scope | str | Sequence[int]


def is_selected_store(store_ids: Sequence[int] | None) -> Column:
    """Return a predicate that matches the given stores, or all rows if ``store_ids`` is None."""
    return lit(True) if store_ids is None else col("store").isin(list(store_ids))


def pool_start_id(pool_size: int) -> Column:
    """Return the first ID in the store's pool of ``pool_size`` consecutive IDs; null for the network."""
    return col("store") - pmod("store", lit(pool_size))


def filter_requested(df: DataFrame) -> DataFrame:
    """Drop the rows that were included only to train a pooled model."""
    return (
        df.filter(REQUESTED_COLUMN).drop(REQUESTED_COLUMN)
        if REQUESTED_COLUMN in df.columns
        else df
    )


def series_id() -> Column:
    """Return the series ID: ``network`` or ``store_<id>``."""
    return expr("coalesce('store_' || store, 'network')")


def with_series_id(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Replace ``store`` with ``series_id``, followed by ``columns`` (default: all remaining columns)."""
    return df.select(
        series_id().alias("series_id"), *(columns or df.drop("store").columns)
    )


def join_series(
    histories: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``store`` with null-safe equality, so that the network's null key also matches."""
    join_condition = col("store").eqNullSafe(col("other_store"))
    return histories.join(
        other.withColumnRenamed("store", "other_store"), join_condition, how
    ).drop("other_store")


def build_daily_series(
    store_days: DataFrame,
    scope: ScopeChoice = "all",
    covariates: Sequence[str] = (),
    stores: DataFrame | None = None,
) -> DataFrame:
    """Build daily series with ``store``, ``date``, ``sales``, the covariates and ``is_imputed``.

    A day is observed if at least one open row has sales. Those rows are averaged for a store and summed for the
    network. Gaps between observed days, including closed days, are linearly interpolated.

    ``store_days`` may be raw data or the feature table. Raw data requires ``stores`` to derive ``promo2_active``.
    ``covariates`` may include calendar features, which are computed from the date rather than interpolated.
    """
    observed_cols = [name for name in covariates if name not in CALENDAR_FEATURES]
    observations = _prepare_observations(
        store_days, Scope.of(scope), observed_cols, stores
    ).select("store", "date", "sales", *observed_cols)
    # A cheap radix sort on store alone clusters each series' rows, improving locality for the window's comparison sort.
    clustered = observations.sortWithinPartitions(*SERIES_KEYS)
    series = fill_gaps(
        clustered, SERIES_KEYS, ["sales", *observed_cols], complete=NON_NULL_COLUMNS
    )
    return series.withColumns(
        {
            name: calendar_feature(name, "date")
            for name in covariates
            if name not in observed_cols
        }
    )


def compute_network_shares(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the share of the network on promotion or holiday for each date with at least one open store."""
    flagged = _with_promo2(store_days, stores).withColumn(
        "state_holiday_flag", retail.state_holiday_flag()
    )
    shares = flagged.groupBy("date").agg(
        bool_or(retail.is_open()).alias("trades"), *map(_covariate_mean, COVARIATES)
    )
    return shares.filter("trades").drop("trades")


def build_group_series(store_days: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a gap-filled series of total sales per store group. ``groups`` maps ``store`` to the grouping columns."""
    keys = groups.drop("store").columns
    joined = lookup_join(
        store_days.filter(retail.has_sales()),
        groups,
        ["store"],
        ["date", "sales"],
        "inner",
    )
    daily_totals = joined.groupBy(*keys, "date").agg(
        F.sum(col("sales").cast("double")).alias("sales")
    )
    return fill_gaps(daily_totals, keys, ["sales"], complete=NON_NULL_COLUMNS)


def build_store_calendars(store_days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build each store's full date range, including closed days, with gap-filled open-day means of ``columns``."""
    means = (avg(when(retail.is_open(), col(name))).alias(name) for name in columns)
    filled = fill_gaps(
        store_days.groupBy("store", "date").agg(*means), SERIES_KEYS, columns
    )
    return filled.select(
        "store", "date", (~col("is_imputed")).alias("has_row"), *columns
    )


def _prepare_observations(
    store_days: DataFrame,
    scope: Scope,
    covariates: Sequence[str],
    stores: DataFrame | None,
) -> DataFrame:
    """Derive covariates missing from raw data, run :func:`_aggregate_observations` and partition by series.

    For large inputs the network series is aggregated first, map-side in the scan tasks. Computing it from the store
    shuffle would send all stores for a date to one task, whose size would then grow with the number of stores.
    """
    num_tasks, network_series = (
        estimate_num_tasks(store_days) if scope.stores else None
    ), None
    if num_tasks and scope.network:
        network_series = materialize(
            _prepare_observations(
                store_days, Scope(stores=False), covariates, stores
            ).coalesce(1)
        )
        store_days, scope = store_days.filter(isnotnull("store")), replace(
            scope, network=False
        )
    if (
        "state_holiday_flag" in covariates
        and "state_holiday_flag" not in store_days.columns
    ):
        store_days = store_days.withColumn(
            "state_holiday_flag", retail.state_holiday_flag()
        )

    def aggregate_and_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        aggregated = _aggregate_observations(df, scope, columns, num_tasks)
        return partition(
            (
                aggregated
                if network_series is None
                else aggregated.unionByName(network_series, allowMissingColumns=True)
            ),
            num_tasks,
            *SERIES_KEYS,
        )

    if "promo2_active" not in covariates or "promo2_active" in store_days.columns:
        return aggregate_and_partition(store_days, covariates)
    if stores is None:
        raise ValueError("promo2_active needs the stores table")
    if scope.network:
        return aggregate_and_partition(_with_promo2(store_days, stores), covariates)
    # For store series, defer the lookup join so it reuses the shuffle by store that gap filling already requires.
    observations = aggregate_and_partition(
        store_days, [name for name in covariates if name != "promo2_active"]
    )
    promo2_active = (
        retail.promo2_active()
        if network_series is None
        else coalesce("promo2_active", retail.promo2_active())
    )
    return observations.join(_promo2_months(stores), "store", "left").withColumn(
        "promo2_active", promo2_active
    )


def _aggregate_observations(
    store_days: DataFrame,
    scope: Scope,
    covariates: Sequence[str],
    num_tasks: int | None,
) -> DataFrame:
    """Aggregate to one row per series and observed date. A single scan feeds both the store and network series.

    If ``num_tasks`` is set, a stores-only scope is repartitioned before aggregation: most (store, date) keys are
    unique, so map-side aggregation would make each scan task hold its entire split.
    """
    store_filter = retail.has_sales() & is_selected_store(scope.store_ids)
    network_df = store_days if covariates else store_days.filter(retail.has_sales())
    if not scope.network:
        df = (
            store_days.filter(store_filter).repartition(num_tasks, "store", "date")
            if num_tasks
            else store_days.filter(store_filter)
        )
    elif not scope.stores:
        df = network_df.withColumn("store", lit(None).cast("long"))
    else:
        df = network_df.withColumn("store", expr("stack(2, store, NULL)")).filter(
            isnull("store") | store_filter
        )
    sales_expr = "sum(double(sales)) FILTER (WHERE open = 1) / IF(store IS NULL, 1, count(*)) AS sales"
    means = (
        _covariate_mean(name, if_none="IF(store IS NULL, 0, NULL)")
        for name in covariates
    )
    return (
        df.groupBy("store", "date")
        .agg(expr(sales_expr), *means)
        .filter(isnotnull("sales"))
    )


def _covariate_mean(covariate: str, if_none: str = "0") -> Column:
    """Average a covariate. ``promo`` applies only to open stores; holidays and enrolment also apply to closed ones."""
    filter_clause = "FILTER (WHERE open = 1)" if covariate == "promo" else ""
    return expr(f"coalesce(avg({covariate}) {filter_clause}, {if_none}) AS {covariate}")


def _promo2_months(stores: DataFrame) -> DataFrame:
    return stores.filter(col("promo2") == 1).select(
        "store", retail.promo2_months().alias("promo2_months")
    )


def _with_promo2(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    joined = lookup_join(store_days, _promo2_months(stores), ["store"], ["date"])
    return joined.withColumn("promo2_active", retail.promo2_active())
