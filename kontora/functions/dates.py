"""Calendar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Week numbering follows a calendar whose weeks start on
Sunday and whose week 1 holds 1 January.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's default calendar: thirty whole years from 2000-01-01.
DEFAULT_START_YEAR = 2000
DEFAULT_YEARS = 30
CALENDAR_START = _dt.date(2000, 1, 1)
CALENDAR_END = _dt.date(2029, 12, 31)

# Names of the quarters, in order, as the calendar dimension spells them.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def calendar_bounds(start_year: int = DEFAULT_START_YEAR, years: int = DEFAULT_YEARS):
    return _dt.date(start_year, 1, 1), _dt.date(start_year + years - 1, 12, 31)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def day_suffix(day_of_month: Column) -> Column:
    last = day_of_month % 10
    return (
        F.when((day_of_month >= 10) & (day_of_month <= 19), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def week_of_year_sunday(d: Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January (1-54)."""
    return F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1


def week_of_month_sunday(d: Column) -> Column:
    """Rank of the Sunday-started week within the month (1-6)."""
    return F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7) + 1


def weekday_in_month(d: Column) -> Column:
    """Which occurrence of its weekday the day is within its month."""
    return F.floor((F.dayofmonth(d) - 1) / 7) + 1


def iso_week_start(d: Column) -> Column:
    """The Monday of the ISO 8601 week holding the day."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3))


def quarter_name(q: Column) -> Column:
    expr = F.when(q == 1, F.lit(QUARTER_NAMES[0]))
    for i, name in enumerate(QUARTER_NAMES[1:], start=2):
        expr = expr.when(q == i, F.lit(name))
    return expr


def calendar_columns(d: Column) -> dict[str, Column]:
    """The 27 attribute columns of the calendar dimension for day ``d``.

    Month, quarter and year boundaries come from date arithmetic, not from
    windows over the calendar, so generating the calendar never shuffles.
    """
    first_of_month = F.trunc(d, "month")
    first_of_quarter = F.trunc(d, "quarter")
    first_of_year = F.trunc(d, "year")
    dow = F.dayofweek(d)
    return {
        "Day": F.dayofmonth(d).cast("tinyint"),
        "DaySuffix": day_suffix(F.dayofmonth(d)),
        "Weekday": dow.cast("tinyint"),
        "WeekDayName": F.date_format(d, "EEEE"),
        "IsWeekend": dow.isin(1, 7),
        "IsHoliday": F.lit(False),
        "HolidayText": F.lit(None).cast("string"),
        "DOWInMonth": weekday_in_month(d).cast("tinyint"),
        "DayOfYear": F.dayofyear(d).cast("smallint"),
        "WeekOfMonth": week_of_month_sunday(d).cast("tinyint"),
        "WeekOfYear": week_of_year_sunday(d).cast("tinyint"),
        "ISOWeekOfYear": F.weekofyear(d).cast("tinyint"),
        "Month": F.month(d).cast("tinyint"),
        "MonthName": F.date_format(d, "MMMM"),
        "Quarter": F.quarter(d).cast("tinyint"),
        "QuarterName": quarter_name(F.quarter(d)),
        "Year": F.year(d).cast("int"),
        "MMYYYY": F.date_format(d, "MMyyyy"),
        "MonthYear": F.date_format(d, "MMMyyyy"),
        "FirstDayOfMonth": first_of_month,
        "LastDayOfMonth": F.last_day(d),
        "FirstDayOfQuarter": first_of_quarter,
        "LastDayOfQuarter": F.last_day(F.add_months(first_of_quarter, 2)),
        "FirstDayOfYear": first_of_year,
        "LastDayOfYear": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "FirstDayOfNextMonth": F.add_months(first_of_month, 1),
        "FirstDayOfNextYear": F.add_months(first_of_year, 12),
    }


def in_calendar(d: Column, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    return d.between(F.lit(start), F.lit(end))
