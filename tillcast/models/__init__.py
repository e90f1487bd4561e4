"""Forecasting models. Each takes a DataFrame of histories and forecasts all of them in one Spark job."""

from tillcast.models.base import Forecaster
from tillcast.models.boosted_trees import BoostedTrees
from tillcast.models.holt_winters import HoltWinters
from tillcast.models.sarima import Sarima
from tillcast.models.seasonal_naive import SeasonalNaive
from tillcast.models.trend_seasonal import TrendSeasonal

__all__ = [
    "BoostedTrees",
    "Forecaster",
    "HoltWinters",
    "Sarima",
    "SeasonalNaive",
    "TrendSeasonal",
]
