"""Report measures evaluated for every cell of a report matrix in one grouped aggregation.

A cell is a slice of the tiered monthly fact: one value of the row attribute (home branch or
region) and either one calendar month or, for the total row, every calendar month. Measures are
recomputed from additive sums at each cell, never summed across cells, because ratios and distinct
counts do not add up.

Plan: the fact is first reduced to one row per (attribute, month, rep) with additive sums, which
shrinks it by the number of series per rep; ``rollup`` then produces the month cells and the total
cells in a single aggregation, and ``grouping_id`` drops the grand total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.functions.ratios import safe_ratio
from salesgrid.operators.calendar import month_list
from salesgrid.operators.kpis import _add_months, weekday_count
from salesgrid.schemas import TOTAL_MONEY

_SUMMED = (
    "booked_sales_dollars",
    "booked_sales_dollars_prior_month",
    "booked_sales_dollars_last3months",
    "booked_sales_direct_margin",
    "issued_quote_count",
    "accepted_quote_count",
)


def month_working_days(settings: Settings = DEFAULT) -> dict[date, int]:
    """Monday-Friday days of each calendar month, counting only days inside the calendar."""
    out = {}
    for m in month_list(settings):
        start = max(m, settings.calendar_start)
        end = min(_add_months(m, 1), date.fromordinal(settings.calendar_end.toordinal() + 1))
        out[m] = weekday_count(start, end)
    return out


def _guarded(col: Column, months_selected: Column) -> Column:
    """A stored per-month value only means something when exactly one month is selected."""
    return F.when(months_selected == 1, col)


def measure_matrix(
    fact: DataFrame, row_attr: str, settings: Settings = DEFAULT, project_type_ids: list[int] | None = None
) -> DataFrame:
    """All report measures for each (``row_attr``, month) cell and each ``row_attr`` total.

    ``project_type_ids`` restricts every cell to those project types. Total rows carry a NULL month.
    """
    rows = fact
    if project_type_ids is not None:
        rows = rows.where(F.col("project_type_id").isin(list(project_type_ids)))
    per_rep = rows.groupBy(row_attr, "month_start_date", "rep_id").agg(*[F.sum(c).alias(c) for c in _SUMMED])
    cells = per_rep.rollup(row_attr, "month_start_date").agg(
        *[F.sum(c).alias(c) for c in _SUMMED],
        F.count_distinct("rep_id").alias("reps"),
        F.grouping_id().alias("_level"),
    ).where(F.col("_level") < 3)

    months_in_calendar = len(month_list(settings))
    wd = month_working_days(settings)
    wd_map = F.create_map(*[x for m, n in wd.items() for x in (F.lit(m), F.lit(n))])
    is_total = F.col("_level") == 1
    months_selected = F.when(is_total, F.lit(months_in_calendar)).otherwise(F.lit(1))
    working_days = F.when(is_total, F.lit(sum(wd.values()))).otherwise(wd_map[F.col("month_start_date")])

    booked = _guarded(F.col("booked_sales_dollars"), months_selected).cast(TOTAL_MONEY)
    prior = _guarded(F.col("booked_sales_dollars_prior_month"), months_selected).cast(TOTAL_MONEY)
    last3 = _guarded(F.col("booked_sales_dollars_last3months"), months_selected).cast(TOTAL_MONEY)
    denominator = F.col("reps") * working_days
    return cells.select(
        row_attr,
        F.when(is_total, F.lit(None).cast("date")).otherwise(F.col("month_start_date")).alias("month_start_date"),
        booked.alias("booked_dollars"),
        prior.alias("booked_dollars_prior_month"),
        safe_ratio(booked - prior, prior).alias("booked_vs_prior_month_pct"),
        last3.alias("booked_dollars_last3months"),
        (last3.cast("double") / F.lit(3.0)).alias("booked_last3months_avg"),
        safe_ratio(F.col("accepted_quote_count"), F.col("issued_quote_count"), 0.0).alias("closed_rate"),
        safe_ratio(F.col("booked_sales_direct_margin"), F.col("booked_sales_dollars"), 0.0).alias("direct_margin_pct"),
        safe_ratio(F.col("issued_quote_count"), denominator, 0.0).alias("quotes_per_rep_per_day"),
    )


def branch_matrix(tiered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return measure_matrix(tiered, "home_branch_id", settings)


def region_matrix(
    tiered: DataFrame, branches: DataFrame, settings: Settings = DEFAULT, project_type_ids: list[int] | None = None
) -> DataFrame:
    """The matrix by region (exact text) with the optional project-type selection."""
    regions = F.broadcast(branches.select(F.col("branch_id").alias("home_branch_id"), "region"))
    with_region = tiered.join(regions, "home_branch_id", "left")
    m = measure_matrix(with_region, "region", settings, project_type_ids)
    return m.select(
        "region", "month_start_date", "booked_dollars", "booked_dollars_prior_month", "booked_vs_prior_month_pct",
        "booked_last3months_avg", "closed_rate", "direct_margin_pct", "quotes_per_rep_per_day",
    )


def booked_weekly_per_day(weekly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weekly booked dollars per working day for each home branch.

    Working days of a week count only its Monday-Friday days inside the calendar, so the first and
    last weeks can have fewer than five.
    """
    from salesgrid.operators.calendar import week_list
    from datetime import timedelta

    end_exclusive = settings.calendar_end + timedelta(days=1)
    wd = {w: weekday_count(max(w, settings.calendar_start), min(w + timedelta(days=7), end_exclusive)) for w in week_list(settings)}
    wd_map = F.create_map(*[x for w, n in wd.items() for x in (F.lit(w), F.lit(n))])
    sums = weekly.groupBy("home_branch_id", "week_start_date").agg(
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars")
    )
    working_days = wd_map[F.col("week_start_date")].cast("long")
    return sums.select(
        "home_branch_id",
        "week_start_date",
        "booked_sales_dollars",
        working_days.alias("working_days"),
        safe_ratio(F.col("booked_sales_dollars"), working_days).alias("booked_per_working_day"),
    )


def drill_through_booked(branch_cells: DataFrame, weekly_per_day: DataFrame) -> DataFrame:
    """One booked-dollar card per page of origin, branch and period.

    Monthly shows the month's booked dollars, Quarterly the trailing three-month average, Weekly
    the weekly per-day rate, and Daily is blank.
    """
    months = branch_cells.where(F.col("month_start_date").isNotNull())
    monthly_pages = months.select(
        "home_branch_id",
        F.col("month_start_date").alias("period_start"),
        F.inline(
            F.array(
                F.struct(F.lit("Monthly").alias("origin_page"), F.col("booked_dollars").cast("double").alias("value")),
                F.struct(F.lit("Quarterly").alias("origin_page"), F.col("booked_last3months_avg").alias("value")),
                F.struct(F.lit("Daily").alias("origin_page"), F.lit(None).cast("double").alias("value")),
            )
        ),
    )
    weekly_page = weekly_per_day.select(
        F.lit("Weekly").alias("origin_page"),
        "home_branch_id",
        F.col("week_start_date").alias("period_start"),
        F.col("booked_per_working_day").alias("value"),
    )
    return monthly_pages.select("origin_page", "home_branch_id", "period_start", "value").unionByName(weekly_page)
