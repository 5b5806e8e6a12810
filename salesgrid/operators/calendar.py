"""The reporting calendar and the working-day counts derived from it.

The calendar has one row per day between two dates, so its size is fixed by the chosen range
(about 365 rows a year) and never by the data; that bound is what makes broadcasting it safe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.functions import dates as D


def build_calendar(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """One row per day from ``calendar_start`` to ``calendar_end`` inclusive."""
    return calendar_between(spark, settings.calendar_start, settings.calendar_end)


def calendar_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    n_days = (end - start).days + 1
    if n_days <= 0:
        raise ValueError(f"empty calendar: {start} to {end}")
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n_days, numPartitions=1).select(day.alias("date")).select(
        "date",
        D.day_of_week(F.col("date")).alias("day_of_week_num"),
        D.is_weekday(F.col("date")).alias("is_business_day"),
        D.week_start(F.col("date")).alias("week_start_date"),
        D.month_start(F.col("date")).alias("month_start_date"),
        D.month_end(F.col("date")).alias("month_end_date"),
        D.year_month(F.col("date")).alias("year_month"),
    )


def holiday_calendar(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar whose business-day flag is also cleared on company holidays.

    A date listed twice or under two names still marks one day; holidays outside the range are
    ignored by the left join. The holiday list is a small fixed table, so it is broadcast.
    """
    days_off = holidays.select(F.col("holiday_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    flagged = calendar.join(F.broadcast(days_off.withColumn("is_holiday", F.lit(1))), "date", "left")
    is_holiday = F.coalesce(F.col("is_holiday"), F.lit(0))
    return flagged.select(
        "date",
        "day_of_week_num",
        is_holiday.alias("is_holiday"),
        F.when(is_holiday == 1, F.lit(0)).otherwise(F.col("is_business_day")).alias("is_business_day"),
        "week_start_date",
        "month_start_date",
    )


def working_days_by(calendar: DataFrame, period_col: str) -> DataFrame:
    """Business days per period of the calendar (weeks cut by the range ends count only their days)."""
    return calendar.groupBy(period_col).agg(F.sum("is_business_day").cast("long").alias("working_days"))


def month_list(settings: Settings = DEFAULT) -> list[date]:
    """The calendar's month starts, computed on the driver from the two range ends only."""
    months = []
    y, m = settings.calendar_start.year, settings.calendar_start.month
    while date(y, m, 1) <= settings.calendar_end:
        months.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def week_list(settings: Settings = DEFAULT) -> list[date]:
    """The calendar's Monday week starts, the first possibly before ``calendar_start``."""
    from datetime import timedelta

    first = settings.calendar_start - timedelta(days=settings.calendar_start.weekday())
    weeks = []
    current = first
    while current <= settings.calendar_end:
        weeks.append(current)
        current += timedelta(days=7)
    return weeks
