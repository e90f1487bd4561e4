"""Rolling statistics, lags and differences for each series."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    last,
    lead,
    lit,
    log,
    stack,
    var_pop,
    when,
)

from tillcast.operators.gaps import date_ordered_window
from tillcast.operators.series import SERIES_KEYS
from tillcast.options import (
    ROLLING_DAYS,
    ROLLING_DAYS_RANGE,
    DAYS_PER_WEEK,
    validate_int_range,
)

# Lag offsets and rolling window sizes, in days, for the tree model's features.
LAGS = (1, 7, 14, 28)
ROLLING_WINDOW_SIZES = (7, 14, 28)
LOOKBACK_DAYS = max(*LAGS, *ROLLING_WINDOW_SIZES)
LAG_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"roll_{statistic}_{width}"
        for width in ROLLING_WINDOW_SIZES
        for statistic in ("mean", "std")
    ),
)

# Labels for the series variants that are tested for stationarity.
ORIGINAL = "Original"
DIFFERENCED = "1st diff"
LOG_DIFFERENCED = "log + 1st diff"


def with_rolling_stats(
    series: DataFrame, window: int = ROLLING_DAYS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``roll_mean`` and ``roll_std`` of sales over the last ``window`` rows, including the current row."""
    validate_int_range("window", window, *ROLLING_DAYS_RANGE)
    return _with_rolling(series, keys, {"": window}, last_row=0)


def with_lag_features(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add lag and rolling sales features. They use only earlier days, which avoids target leakage."""
    date_window = date_ordered_window(keys)
    lagged = series.withColumns(
        {f"lag_{lag}": F.lag("sales", lag).over(date_window) for lag in LAGS}
    )
    return _with_rolling(
        lagged,
        keys,
        {f"_{width}": width for width in ROLLING_WINDOW_SIZES},
        last_row=-1,
    )


def build_training_rows(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS, held_out: int = 0
) -> DataFrame:
    """Return rows with non-null sales, covariates and lag features, excluding each series' last ``held_out`` days."""
    df = (
        series.withColumn(
            "later_day", lead("date", held_out).over(date_ordered_window(keys))
        )
        if held_out
        else series
    )
    df = with_lag_features(df, keys)
    return df.dropna(subset=[name for name in df.columns if name not in keys]).drop(
        "later_day"
    )


def changes(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return first and log differences as ``variant`` and ``value``. Log differences skip days without positive sales."""
    date_window = date_ordered_window(keys)
    log_sales = when(col("sales") > 0, log("sales"))
    previous_log = last(log_sales, ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    wide = series.withColumns(
        {
            "change": col("sales") - F.lag("sales").over(date_window),
            "log_change": log_sales - previous_log,
        }
    )
    variants = stack(
        lit(2), lit(DIFFERENCED), "change", lit(LOG_DIFFERENCED), "log_change"
    )
    return wide.select(*keys, "date", variants.alias("variant", "value")).filter(
        isnotnull("value")
    )


def _with_rolling(
    series: DataFrame, keys: Sequence[str], widths: Mapping[str, int], last_row: int
) -> DataFrame:
    """Add ``roll_mean`` and sample standard deviation ``roll_std``, suffixed per width; null unless the frame is full.

    Spark recomputes a sliding frame for every row, so only frames of up to a week are aggregated directly. Longer
    frames are merged from those segments (Chan, Golub and LeVeque 1979), which avoids the precision loss of a running
    sum of squares.
    """
    date_window = date_ordered_window(keys)
    segments = sorted(
        {segment for width in widths.values() for segment in _split_frame(width)}
    )
    base_stats, lagged_stats = {}, {}
    for size in sorted({segment.size for segment in segments}):
        frame = date_window.rowsBetween(last_row - size + 1, last_row)
        base_stats[_FrameSegment(size).mean] = when(
            count("sales").over(frame) == size, avg("sales").over(frame)
        )
        base_stats[_FrameSegment(size).variance] = var_pop("sales").over(frame)
    for segment in segments:
        if segment.rows_back:
            lagged_stats[segment.mean] = F.lag(
                _FrameSegment(segment.size).mean, segment.rows_back
            ).over(date_window)
            lagged_stats[segment.variance] = F.lag(
                _FrameSegment(segment.size).variance, segment.rows_back
            ).over(date_window)
    merged_exprs = (
        expr
        for suffix, width in widths.items()
        for expr in _merge_segment_stats(width, suffix)
    )
    return (
        series.withColumns(base_stats)
        .withColumns(lagged_stats)
        .selectExpr(*series.columns, *merged_exprs)
    )


class _FrameSegment(NamedTuple):
    """A segment of a rolling frame, with the names of its mean and variance columns."""

    size: int
    rows_back: int = 0

    @property
    def mean(self) -> str:
        return f"mean_{self.size}_{self.rows_back}"

    @property
    def variance(self) -> str:
        return f"variance_{self.size}_{self.rows_back}"


def _split_frame(width: int) -> list[_FrameSegment]:
    return [
        _FrameSegment(min(DAYS_PER_WEEK, width - rows_back), rows_back)
        for rows_back in range(0, width, DAYS_PER_WEEK)
    ]


def _merge_segment_stats(width: int, suffix: str) -> tuple[str, str]:
    """Build SQL for a frame's mean and standard deviation, combining within- and between-segment sums of squares."""
    segments = _split_frame(width)
    mean = (
        "("
        + " + ".join(f"{segment.size} * {segment.mean}" for segment in segments)
        + f") / {width}"
    )
    sum_of_squares = " + ".join(
        f"{segment.size} * ({segment.variance} + pow({segment.mean} - {mean}, 2))"
        for segment in segments
    )
    return (
        f"{mean} AS roll_mean{suffix}",
        f"sqrt(({sum_of_squares}) / {width - 1}) AS roll_std{suffix}",
    )
