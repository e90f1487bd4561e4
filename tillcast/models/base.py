"""Abstract base classes for forecasters."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, isnull, lit, transform, when

from tillcast.functions.forecasts import floor_at_zero
from tillcast.operators.histories import last_date, n_days
from tillcast.operators.series import SERIES_KEYS, filter_requested
from tillcast.schemas import Schema


class Forecaster(ABC):
    """Base class for models that forecast daily time series.

    ``min_days`` is the minimum history length, ``covariates`` lists the columns used when present in the history, and
    ``floored`` controls whether negative predictions are clipped to 0. Stores whose ids fall in the same block of
    ``pool_size`` share a model, so forecasting any one of them requires the histories of the whole pool.
    """

    name: str
    min_days: int = 1
    covariates: Sequence[str] = ()
    floored: bool = True
    pool_size: int = 1

    def forecast(
        self, histories: DataFrame, keys: Sequence[str] = SERIES_KEYS
    ) -> DataFrame:
        """Fit each history and predict the next ``horizon`` days.

        Return every requested row with ``model``, ``n_train``, ``last_date``, the ``forecast`` array and ``error``
        added. Exactly one of the last two is null. ``keys`` identify a series; no data leaks between its folds.
        """
        required_histories = (
            histories if self.pool_size > 1 else filter_requested(histories)
        )
        return filter_requested(self.checked(self.predict(required_histories, keys)))

    @abstractmethod
    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the raw ``prediction`` array, null if unavailable, and optionally an ``error`` column with the reason."""

    def checked(self, predictions: DataFrame) -> DataFrame:
        """Validate each raw prediction and convert it to either a forecast or an error."""
        prediction = col("prediction")
        is_finite = forall(prediction, lambda value: F.abs(value) < float("inf"))
        error = coalesce(
            when(
                n_days() < self.min_days,
                f"too short: needs {self.min_days} or more training days",
            ),
            col("error") if "error" in predictions.columns else lit(None),
            when(~is_finite.eqNullSafe(True), "the model gave no finite forecast"),
        )
        values = transform(prediction, floor_at_zero) if self.floored else prediction
        return self.outcome(predictions, values, error).drop("prediction")

    def outcome(self, histories: DataFrame, values: Column, error: Column) -> DataFrame:
        """Add the output columns of :meth:`forecast`, using the given ``values`` and ``error``."""
        metadata_columns = {
            "model": lit(self.name),
            "n_train": n_days(),
            "last_date": last_date(),
            "error": error,
        }
        forecast = when(isnull("error"), values).cast("array<double>")
        return histories.withColumns(metadata_columns).withColumn("forecast", forecast)


class FittedForecaster(Forecaster):
    """A forecaster whose fitted parameters for a series (``fields``) can be saved and reused on a longer history.

    The ``settled`` field is false if the optimizer stopped at ``max_iterations`` before converging to its tolerance.
    """

    fields: Schema

    @abstractmethod
    def fit(self, histories: DataFrame) -> DataFrame:
        """Add a ``fit`` struct column containing the ``fields``."""

    @abstractmethod
    def resume(self, fitted: DataFrame) -> DataFrame:
        """Add ``prediction`` using an earlier ``fit`` of a history with the same start date; null if there is none."""
