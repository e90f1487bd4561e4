"""Gradient-boosted regression trees on lag features, with recursive day-by-day forecasting.

Stores with consecutive ids form a pool, and each pool gets one model of sales normalised by each series' level. A pool
fits in one task and the number of pools scales with the data, so training takes a single pass over all rows. A single
global model would need a cluster-wide pass for every level of every tree.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    date_add,
    exists,
    isnan,
    isnotnull,
    lit,
    nullifzero,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tillcast.functions.arrays import mean
from tillcast.functions.calendar import CALENDAR_FEATURES, calendar_feature
from tillcast.models.base import Forecaster
from tillcast.models.batch_boosting import Pool, boost_all
from tillcast.models.boosting import NUM_BINS, Ensemble
from tillcast.operators.covariates import (
    get_available_covariates,
    future_weekday_medians,
    with_weekday_medians,
)
from tillcast.operators.histories import (
    last_date,
    n_days,
    get_packed_columns,
    sales,
    horizon_steps,
    unpack,
)
from tillcast.operators.series import (
    COVARIATES,
    SERIES_KEYS,
    REQUESTED_COLUMN,
    pool_start_id,
)
from tillcast.operators.sizing import partition_into_batches, hash_partition_groups
from tillcast.operators.windows import (
    LAG_FEATURES,
    LAGS,
    LOOKBACK_DAYS,
    ROLLING_WINDOW_SIZES,
    build_training_rows,
)
from tillcast.options import validate_int_range
from tillcast.schemas import to_ddl

PoolRoutine = Callable[[pa.Table, pa.Table], pa.Array]
Learner = Callable[[Sequence[Pool]], list[Ensemble]]

MODEL_SCHEMA = {
    "pool": "string",
    "feature_names": "array<string>",
    "base": "double",
    "features": "array<array<int>>",
    "thresholds": "array<array<double>>",
    "leaves": "array<array<double>>",
}
PREDICTION_FIELD = StructField("prediction", ArrayType(DoubleType()))
MAX_DEPTH, MAX_BINS = 12, 256


class BoostedTrees(Forecaster):
    """Boosted trees trained on lag features and any covariates and calendar features present in the histories.

    A pool is a block of ``pool_size`` consecutive store ids, so 1 trains a separate model per series. Each feature is
    discretised into ``bins`` quantile bins, and training is deterministic. If ``calendar`` is set, jobs add the
    calendar features to the histories they build for this model.
    """

    name = "boosted_trees"
    min_days = LOOKBACK_DAYS + 1

    def __init__(
        self,
        trees: int = 400,
        depth: int = 6,
        learning_rate: float = 0.05,
        bins: int = NUM_BINS,
        pool_size: int = 64,
        calendar: bool = False,
    ):
        if not 0 < learning_rate <= 1:
            raise ValueError(
                f"learning_rate must be above 0 and at most 1, not {learning_rate!r}"
            )
        self.trees = validate_int_range("trees", trees)
        self.depth = validate_int_range("depth", depth, 1, MAX_DEPTH)
        self.learning_rate = learning_rate
        self.bins = validate_int_range("bins", bins, 2, MAX_BINS)
        self.pool_size = validate_int_range("pool_size", pool_size)
        self.covariates = COVARIATES + CALENDAR_FEATURES if calendar else COVARIATES

    def pool(
        self, histories: DataFrame, keys: Sequence[str] = SERIES_KEYS
    ) -> DataFrame:
        """Add the ``pool`` and ``scale`` columns, and repartition so that each pool is in a single partition.

        The pool is derived from the series key alone. The network-level series behaves unlike any store and gets its own
        pool, as does any series not keyed by store. Folds never share a pool, to prevent leakage: a later fold trains on
        an earlier fold's test days.
        """
        return hash_partition_groups(self._with_pools(histories, keys), "pool")

    def training_rows(
        self, pooled: DataFrame, keys: Sequence[str] = SERIES_KEYS
    ) -> DataFrame:
        """Return each pool's complete training rows, unpacked within the pool's partition to avoid a shuffle.

        Series containing an infinite value are excluded, since they would corrupt the model for the whole pool.
        """
        passthrough_cols = [*({"batch"} & set(pooled.columns)), "pool", *keys, "scale"]
        return build_training_rows(
            unpack(pooled.where(col("scale") < math.inf), passthrough_cols),
            passthrough_cols,
        )

    def members(
        self, pooled: DataFrame, keys: Sequence[str] = SERIES_KEYS
    ) -> DataFrame:
        """Return the ``pool`` and ``scale`` of each series that has :meth:`training_rows`, without building the rows.

        A regular series has sales for every day, so any day after the lookback qualifies if no other value is missing.
        """

        def is_complete(day: Column) -> Column:
            return reduce(
                and_,
                (
                    isnotnull(day[name]) & ~isnan(day[name])
                    for name in get_packed_columns(pooled)
                ),
            )

        # Zip the values into per-day structs. Otherwise Spark would re-slice a holdout's history for every day.
        days = arrays_zip(
            *(col("history")[name].alias(name) for name in get_packed_columns(pooled))
        )
        has_rows = exists(F.slice(days, LOOKBACK_DAYS + 1, n_days()), is_complete)
        return pooled.where((col("scale") < math.inf) & has_rows).select(
            *keys, "pool", "scale"
        )

    def fit(self, pooled: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
        """Train the models and return a persistable table with one row of trees and feature names per pool."""
        feature_names = _get_feature_names(pooled)
        learner = self._learner()
        pools = self.training_rows(pooled, keys).groupBy("pool")
        return pools.applyInArrow(
            lambda rows: _train_pool(rows, keys, feature_names, learner),
            to_ddl(MODEL_SCHEMA),
        )

    def apply(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Add ``fitted``, the prediction for each feature row. Missing feature columns default to 0."""
        return _apply_pool_models(
            rows, models, _score_rows, StructField("fitted", DoubleType())
        )

    def roll_forward(self, pooled: DataFrame, models: DataFrame) -> DataFrame:
        """Add ``prediction``, feeding unclipped predictions back as lags and using weekday medians for covariates."""
        return _apply_pool_models(
            _with_forecast_inputs(pooled),
            models,
            _forecast_with_saved_model,
            PREDICTION_FIELD,
        ).drop("recent", "ahead")

    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Train and forecast in the same task to avoid shuffling models, which are much larger than the series.

        All series in a pool are used for training, but only the requested ones are forecast and returned.
        """
        pooled = partition_into_batches(self._with_pools(histories, keys), "pool")
        requested = (
            pooled.where(REQUESTED_COLUMN)
            if REQUESTED_COLUMN in pooled.columns
            else pooled
        )
        rows = self.training_rows(pooled, keys)
        inputs = _with_forecast_inputs(requested)
        feature_names = _get_feature_names(pooled)
        learner = self._learner()

        def train_and_forecast(members: pa.Table, training: pa.Table) -> pa.Table:
            datasets = {
                pool: _build_training_set(group, keys, feature_names)
                for pool, group in _group_by_pool(training)
            }
            models = dict(zip(datasets, learner(list(datasets.values()))))
            forecasts = (
                (group, _forecast_recursively(group, feature_names, models.get(pool)))
                for pool, group in _group_by_pool(members)
            )
            return pa.concat_tables(
                group.append_column(PREDICTION_FIELD.name, values)
                for group, values in forecasts
            )

        # Alias the columns, or Spark would prune every column that the training rows share with the inputs.
        aliased = rows.select(*(col(name).alias(name) for name in rows.columns))
        batches = inputs.groupBy("batch").cogroup(aliased.groupBy("batch"))
        predicted = batches.applyInArrow(
            train_and_forecast, StructType([*inputs.schema, PREDICTION_FIELD])
        )
        return predicted.select(*histories.columns, PREDICTION_FIELD.name)

    def _with_pools(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        level = mean(transform(sales(), lambda value: F.abs(value)))
        pool_keys = (
            [pool_start_id(self.pool_size).alias("first_store")]
            if tuple(keys) == SERIES_KEYS
            else keys
        )
        pool = to_json(struct(*pool_keys, *({"fold"} & set(histories.columns))))
        return histories.withColumns(
            {"pool": pool, "scale": coalesce(nullifzero(level), lit(1.0))}
        )

    def _learner(self) -> Learner:
        return partial(
            boost_all,
            trees=self.trees,
            depth=self.depth,
            learning_rate=self.learning_rate,
            n_bins=self.bins,
        )


def _get_feature_names(histories: DataFrame) -> list[str]:
    return [
        *LAG_FEATURES,
        *get_available_covariates(histories, COVARIATES + CALENDAR_FEATURES),
    ]


def _with_forecast_inputs(pooled: DataFrame) -> DataFrame:
    """Add ``recent`` (lookback sales, null for short histories) and ``ahead`` (future covariate and calendar values)."""
    covariates = get_available_covariates(pooled)

    def future_calendar_feature(name: str) -> Column:
        return transform(
            horizon_steps(),
            lambda step: calendar_feature(name, date_add(last_date(), step)),
        )

    future_features = {name: future_weekday_medians(name) for name in covariates}
    future_features |= {
        name: future_calendar_feature(name) for name in CALENDAR_FEATURES
    }
    return with_weekday_medians(pooled, covariates).select(
        *pooled.columns,
        when(
            n_days() >= BoostedTrees.min_days,
            F.slice(sales(), -LOOKBACK_DAYS, LOOKBACK_DAYS),
        ).alias("recent"),
        struct(*(values.alias(name) for name, values in future_features.items())).alias(
            "ahead"
        ),
    )


def _apply_pool_models(
    rows: DataFrame,
    models: DataFrame,
    predict_fn: PoolRoutine,
    output_field: StructField,
) -> DataFrame:
    """Cogroup rows and models by pool, and append the column returned by ``predict_fn(rows, model)``."""

    def append_predictions(members: pa.Table, model: pa.Table) -> pa.Table:
        return members.append_column(output_field.name, predict_fn(members, model))

    pools = rows.groupBy("pool").cogroup(
        models.withColumnRenamed("pool", "model_pool").groupBy("model_pool")
    )
    return pools.applyInArrow(
        append_predictions, StructType([*rows.schema, output_field])
    )


def _group_by_pool(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    indices_by_pool = rows.select(["pool"]).to_pandas().groupby("pool").indices
    combined = rows.combine_chunks()
    return ((pool, combined.take(indices)) for pool, indices in indices_by_pool.items())


def _build_training_set(
    rows: pa.Table, keys: Sequence[str], feature_names: Sequence[str]
) -> Pool:
    """Return one pool's features and targets. Rows are sorted so that a retried task produces the same trees."""
    rows = rows.sort_by([(name, "ascending") for name in (*keys, "date")])
    return (
        _build_feature_matrix(rows, feature_names),
        rows["sales"].to_numpy() / rows["scale"].to_numpy(),
    )


def _train_pool(
    rows: pa.Table, keys: Sequence[str], feature_names: Sequence[str], learner: Learner
) -> pa.Table:
    """Train one pool and return its row of the model table."""
    (model,) = learner([_build_training_set(rows, keys, feature_names)])
    trees = (model.features.astype(np.int32), model.thresholds, model.leaves)
    return pa.table(
        [
            rows["pool"][:1],
            [feature_names],
            [model.base],
            *([list(part)] for part in trees),
        ],
        list(MODEL_SCHEMA),
    )


def _build_feature_matrix(rows: pa.Table, feature_names: Sequence[str]) -> np.ndarray:
    scale = rows["scale"].to_numpy()
    columns = (
        rows[name].to_numpy() if name in rows.column_names else np.zeros(len(rows))
        for name in feature_names
    )
    return np.column_stack(
        [
            column / scale if name in LAG_FEATURES else column
            for name, column in zip(feature_names, columns)
        ]
    )


def _load_model(model: pa.Table) -> tuple[list[str], Ensemble]:
    (row,) = model.to_pandas().itertuples()
    return list(row.feature_names), Ensemble(
        row.base, *map(np.stack, (row.features, row.thresholds, row.leaves))
    )


def _score_rows(rows: pa.Table, model: pa.Table) -> pa.Array:
    if not (len(rows) and len(model)):
        return pa.nulls(len(rows), pa.float64())
    feature_names, ensemble = _load_model(model)
    return pa.array(
        ensemble.predict(_build_feature_matrix(rows, feature_names))
        * rows["scale"].to_numpy()
    )


def _forecast_with_saved_model(members: pa.Table, model: pa.Table) -> pa.Array:
    feature_names, ensemble = (
        _load_model(model) if len(members) and len(model) else ([], None)
    )
    return _forecast_recursively(members, feature_names, ensemble)


def _forecast_recursively(
    members: pa.Table, feature_names: Sequence[str], ensemble: Ensemble | None
) -> pa.Array:
    """Forecast one day at a time over the horizon, vectorised across all series in a pool."""
    is_eligible = members["recent"].is_valid()
    eligible = members.filter(is_eligible)
    if not (len(eligible) and ensemble):
        return pa.nulls(len(members), pa.list_(pa.float64()))
    scale = eligible["scale"].to_numpy()[:, None]
    horizons = eligible["horizon"].to_numpy()
    horizon_mask = np.arange(horizons.max()) < horizons[:, None]
    future_features = eligible["ahead"].combine_chunks()
    features = np.zeros((*horizon_mask.shape, len(feature_names)))
    for column, name in enumerate(feature_names):
        if name in future_features.type.names:
            features[horizon_mask, column] = future_features.field(name).flatten()

    series = np.hstack(
        [np.stack(eligible["recent"].to_numpy()) / scale, np.zeros(horizon_mask.shape)]
    )
    lag_columns = [feature_names.index(name) for name in LAG_FEATURES]
    predict = ensemble.predictor()
    for step in range(horizon_mask.shape[1]):
        features[:, step, lag_columns] = _compute_lag_features(
            series[:, step : step + LOOKBACK_DAYS]
        )
        series[:, step + LOOKBACK_DAYS] = predict(features[:, step])
    predictions = (
        values[:horizon]
        for values, horizon in zip(series[:, LOOKBACK_DAYS:] * scale, horizons)
    )
    return pa.array(
        [next(predictions) if flag else None for flag in is_eligible.to_pylist()],
        pa.list_(pa.float64()),
    )


def _compute_lag_features(recent_sales: np.ndarray) -> np.ndarray:
    """Compute the next day's lag features from one row of recent sales per series."""
    windows = [recent_sales[:, -width:] for width in ROLLING_WINDOW_SIZES]
    rolling = [
        statistic
        for window in windows
        for statistic in (window.mean(axis=1), window.std(axis=1, ddof=1))
    ]
    return np.column_stack([*(recent_sales[:, -lag] for lag in LAGS), *rolling])
