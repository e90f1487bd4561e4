"""Registry for looking up forecasters by name."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tillcast.models.base import Forecaster
from tillcast.models.boosted_trees import BoostedTrees
from tillcast.models.holt_winters import HoltWinters
from tillcast.models.sarima import Sarima
from tillcast.models.seasonal_naive import SeasonalNaive
from tillcast.models.trend_seasonal import TrendSeasonal
