"""Calendar column functions. All take and return ``Column`` objects and stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(d) - 1


def is_weekday(d: Column) -> Column:
    """1 for Monday to Friday, else 0."""
    return (F.weekday(d) < 5).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``, as a date."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would return a timestamp)."""
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
