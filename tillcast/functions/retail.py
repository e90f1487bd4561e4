"""Business rules for daily store records: open status, promotions, holidays and competition."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillcast.functions.calendar import flag

# Month abbreviations recognized in ``promo_interval``, a store's list of recurring promotion months.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
NO_HOLIDAY = "0"
INT_MAX = 2**31 - 1


def is_open() -> Column:
    """Return true if the store was open, regardless of sales."""
    return expr("open = 1")


def has_sales() -> Column:
    """Return true if the store was open and ``sales`` is not null."""
    return expr("open = 1 AND sales IS NOT NULL")


def promo_label(promo_col: str = "promo") -> Column:
    """Map the promotion flag to ``Promo`` (1) or ``No Promo`` (0), and any other value to null."""
    return when(col(promo_col) == 0, "No Promo").when(col(promo_col) == 1, "Promo")


def holiday_code() -> Column:
    """Return the state holiday code, treating null as no holiday."""
    return coalesce("state_holiday", lit(NO_HOLIDAY))


def state_holiday_flag() -> Column:
    """Return 1 for any non-null state holiday code other than ``NO_HOLIDAY``, otherwise 0."""
    return flag(col("state_holiday") != NO_HOLIDAY)


def competition_open_months() -> Column:
    """Return the number of months since the nearest competitor opened, clipped at zero.

    A null opening year or month defaults to the year or month of the row's date.
    """
    year_diff = "coalesce(year(date) - bigint(competition_open_since_year), 0)"
    month_diff = "coalesce(month(date) - bigint(competition_open_since_month), 0)"
    return expr(f"int(least(greatest(12 * {year_diff} + {month_diff}, 0), {INT_MAX}))")


def promo2_months() -> Column:
    """Encode a store's recurring promotion months as a bitmask, with bit 1 for January; null if not enrolled.

    Names must match exactly, so ``Sept`` and `` May`` are ignored. The list is parsed once per store, so each daily
    row needs only a single bit test.
    """
    month_bit = f"shiftleft(1, find_in_set(name, '{','.join(MONTH_NAMES)}'))"
    month_mask = f"aggregate(split(promo_interval, ','), 0, (months, name) -> months | {month_bit})"
    return expr(f"IF(promo2 = 1, {month_mask}, NULL)")


def promo2_active() -> Column:
    """Return 1 if the date's month is set in the :func:`promo2_months` bitmask column, otherwise 0."""
    return expr("IF(bit_get(promo2_months, month(date)) = 1, 1, 0)")
