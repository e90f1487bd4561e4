"""Seasonal naive forecaster, the baseline for all other models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform

from tillcast.functions.arrays import element_at_or_last
from tillcast.models.base import Forecaster
from tillcast.operators.histories import n_days, sales, horizon_steps
from tillcast.options import DAYS_PER_WEEK, validate_int_range


class SeasonalNaive(Forecaster):
    """Repeat the last ``period`` days. If the history is shorter, missing days fall back to its last value."""

    name = "seasonal_naive"
    floored = False

    def __init__(self, period: int = DAYS_PER_WEEK):
        self.period = validate_int_range("period", period)

    def predict(self, histories: DataFrame, keys: Sequence[str]) -> DataFrame:
        def predict_step(step: Column) -> Column:
            return element_at_or_last(
                sales(), n_days() - self.period + (step - 1) % self.period
            )

        return histories.withColumn(
            "prediction", transform(horizon_steps(), predict_step)
        )
