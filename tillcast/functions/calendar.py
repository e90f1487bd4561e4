"""Column expressions for calendar features and period boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

CALENDAR_FEATURES = ("day_of_week", "month", "week_of_year", "day", "is_weekend")
SATURDAY = 6


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_end(date: Column | str) -> Column:
    """Return the last day (Sunday) of the date's week."""
    return date_add(date, 6 - weekday(date))


def year_end(date: Column | str) -> Column:
    """Return 31 December of the date's year."""
    return make_date(year(date), lit(12), lit(31))


def period_end(freq: Column, date: Column | str) -> Column:
    """Return the last day of the date's week (``W``), month (``M``) or year (``Y``)."""
    return (
        when(freq == "W", week_end(date))
        .when(freq == "M", last_day(date))
        .when(freq == "Y", year_end(date))
    )


def year_month(date: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer, such as 202109. This is the partition key of daily tables."""
    return year(date) * 100 + month(date)


def calendar_parts(date: Column, day_of_week: Column) -> dict[str, Column]:
    """Return the calendar columns for a date. ``is_weekend`` uses the reported ``day_of_week``, not the date."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "week_of_year": weekofyear(date),
        "quarter": quarter(date),
        "is_weekend": flag(day_of_week >= SATURDAY),
        "is_month_start": flag(dayofmonth(date) == 1),
        "is_month_end": flag(date == last_day(date)),
    }


def calendar_feature(name: str, date: Column | str) -> Column:
    """Return the named calendar feature for a forecasting model, derived from the date alone."""
    if name == "is_weekend":
        return flag(iso_weekday(date) >= SATURDAY)
    return {
        "day_of_week": iso_weekday,
        "month": month,
        "week_of_year": weekofyear,
        "day": dayofmonth,
    }[name](date)
