"""Default analysis settings and validation for numeric options."""

DAYS_PER_WEEK = 7
HOLDOUT_DAYS = 28
FOLDS = 3
FUTURE_DAYS = 60
ROLLING_DAYS = 30
SEASONAL_PERIODS = (7, 14, 30, 90, 365)

# Inclusive (min, max) bounds for user-supplied values.
FUTURE_DAYS_RANGE = (7, 180)
ROLLING_DAYS_RANGE = (7, 90)

# Days of history shown in backtest and future forecast charts.
BACKTEST_CONTEXT_DAYS = 90
FUTURE_CONTEXT_DAYS = 180


def validate_int_range(
    name: str, value: int, low: int = 1, high: int | None = None
) -> int:
    """Return ``value`` if it is an integer within the inclusive bounds, otherwise raise ``ValueError``."""
    if not isinstance(value, int) or value < low or (high is not None and value > high):
        bounds = f"of at least {low}" if high is None else f"from {low} to {high}"
        raise ValueError(f"{name} must be a whole number {bounds}, not {value!r}")
    return value
