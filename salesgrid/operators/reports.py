"""Report pages: hierarchy rollup, per-viewer totals, the company scorecard, drill-through detail
and month-to-date goal pacing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid import config as C
from salesgrid.config import DEFAULT, MEASURES, Settings
from salesgrid.functions import tiers as TR
from salesgrid.functions.ratios import safe_ratio
from salesgrid.operators.kpis import weekday_count
from salesgrid.operators.timeseries import in_calendar
from salesgrid.schemas import FACT_MONEY, TOTAL_MONEY

_ROLLUP_SUMS = ("issued_quote_count", "accepted_quote_count", "booked_sales_dollars", "booked_sales_direct_margin")


def _sum_as(col: str, money=TOTAL_MONEY):
    s = F.sum(col)
    return (s.cast("long") if col.endswith("_count") else s.cast(money)).alias(col)


def org_rollup(tiered: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly totals at branch, region and company level in one grouping-sets aggregation.

    The fact is first reduced to one row per month and branch, so the grouping sets expand a table
    whose size is months times branches, not the fact itself.
    """
    names = F.broadcast(branches.select(F.col("branch_id").alias("home_branch_id"), "region", "branch_name"))
    per_branch = (
        tiered.groupBy("month_start_date", "home_branch_id")
        .agg(*[F.sum(c).alias(c) for c in _ROLLUP_SUMS])
        .join(names, "home_branch_id", "left")
    )
    sets = [["month_start_date", "home_branch_id", "branch_name"], ["month_start_date", "region"], ["month_start_date"]]
    cells = per_branch.groupingSets(sets, "month_start_date", "home_branch_id", "branch_name", "region").agg(
        *[_sum_as(c) for c in _ROLLUP_SUMS],
        F.grouping("home_branch_id").alias("_g_branch"),
        F.grouping("region").alias("_g_region"),
    )
    level = F.when(F.col("_g_branch") == 0, F.lit("branch")).when(F.col("_g_region") == 0, F.lit("region")).otherwise(F.lit("company"))
    return cells.select(
        level.alias("level"), "month_start_date", "region", "home_branch_id", "branch_name", *_ROLLUP_SUMS
    )


def secure_rows(tiered: DataFrame, grants: DataFrame) -> DataFrame:
    """Per viewer and month, totals over the rows of the branches the viewer is granted.

    The fact is reduced to branch-month totals before meeting the grants, so the join is between two
    small tables whatever the fact's size. This is a filter for reports, not an access boundary.
    """
    per_branch = tiered.where(F.col("home_branch_id").isNotNull()).groupBy("home_branch_id", "month_start_date").agg(
        F.sum("booked_sales_dollars").alias("booked_sales_dollars"),
        F.sum("issued_quote_dollars").alias("issued_quote_dollars"),
        F.sum("issued_quote_count").alias("issued_quote_count"),
    )
    access = grants.select("viewer_id", F.col("branch_id").alias("home_branch_id")).where(
        F.col("viewer_id").isNotNull() & F.col("home_branch_id").isNotNull()
    ).distinct()
    visible = per_branch.join(access, "home_branch_id", "inner")
    return visible.groupBy("viewer_id", "month_start_date").agg(
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars"),
        F.sum("issued_quote_dollars").cast(TOTAL_MONEY).alias("issued_quote_dollars"),
        F.sum("issued_quote_count").cast("long").alias("issued_quote_count"),
    )


GRAINS = ("day", "week", "month", "quarter")


def scorecard(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Company totals per day, week, month and quarter, with closed rate and margin percent.

    Daily rows are first summed per calendar day (at most one row per day of the calendar), then
    each day is fanned out to its four periods.
    """
    per_day = in_calendar(daily, settings).groupBy("activity_date").agg(*[F.sum(m).alias(m) for m in MEASURES])
    d = F.col("activity_date")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.trunc(d, "week").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("period_start")),
        F.struct(F.lit("quarter").alias("grain"), F.trunc(d, "quarter").alias("period_start")),
    )
    fanned = per_day.select(*MEASURES, F.inline(periods))
    sums = fanned.groupBy("grain", "period_start").agg(*[F.sum(m).alias(m) for m in MEASURES]).select(
        "grain", "period_start",
        *[(F.coalesce(F.col(m), F.lit(0)).cast("long") if m.endswith("_count")
           else F.coalesce(F.col(m), F.lit(0)).cast(FACT_MONEY)).alias(m) for m in MEASURES],
    )
    return sums.select(
        "grain", "period_start", *MEASURES,
        safe_ratio(F.col("accepted_quote_count"), F.col("issued_quote_count"), 0.0).alias("closed_rate"),
        safe_ratio(F.col("booked_sales_direct_margin"), F.col("booked_sales_dollars"), 0.0).alias("direct_margin_pct"),
    )


def drill_through_rows(
    daily: DataFrame, reps: DataFrame, branches: DataFrame, project_types: DataFrame, customers: DataFrame,
    month: date = date(2026, 3, 1), home_branch_id: int = 1001,
) -> DataFrame:
    """The daily rows behind one branch-month figure, with names attached by id.

    The filter runs first, so only that branch-month's rows meet the dimensions; names stay NULL for
    NULL or unknown ids, and are returned as stored.
    """
    first = date(month.year, month.month, 1)
    next_month = date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    rows = daily.where(
        (F.col("activity_date") >= F.lit(first)) & (F.col("activity_date") < F.lit(next_month))
        & (F.col("home_branch_id") == F.lit(home_branch_id))
    )
    named = (
        rows.join(reps.select("rep_id", "rep_name"), "rep_id", "left")
        .join(F.broadcast(branches.select(F.col("branch_id").alias("home_branch_id"), "branch_name")), "home_branch_id", "left")
        .join(F.broadcast(project_types.select("project_type_id", "project_type")), "project_type_id", "left")
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
    )
    return named.select(*daily.columns, "rep_name", "branch_name", "project_type", "customer_name")


def goal_pacing(
    lines_now: DataFrame, goals: DataFrame, reps: DataFrame, as_of: date = date(2026, 3, 16), settings: Settings = DEFAULT
) -> DataFrame:
    """Month-to-date bookings of each rostered rep with a goal, against the goal pro-rated by the
    business days elapsed, tiered like the budget tier."""
    first = date(as_of.year, as_of.month, 1)
    next_month = date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    elapsed = weekday_count(first, as_of + timedelta(days=1))
    month_days = weekday_count(first, next_month)
    goal_rows = (
        goals.where(F.col("month_start_date") == F.lit(first)).where(F.col("rep_id").isNotNull())
        .dropDuplicates(["rep_id", "month_start_date"]).select("rep_id", "goal_amount")
    )
    rostered = goal_rows.join(reps.where(F.col("rep_id").isNotNull()).select("rep_id", "hire_date"), "rep_id", "inner")
    mtd = (
        lines_now.where((F.col("booked_date") >= F.lit(first)) & (F.col("booked_date") <= F.lit(as_of)) & F.col("rep_id").isNotNull())
        .groupBy("rep_id").agg(F.sum("revenue_amt").alias("mtd_booked"))
    )
    joined = rostered.join(mtd, "rep_id", "left")
    booked = F.coalesce(F.col("mtd_booked"), F.lit(0)).cast(TOTAL_MONEY)
    paced = F.round(F.col("goal_amount") * F.lit(elapsed) / F.lit(month_days), 2).cast(TOTAL_MONEY) if month_days else F.lit(None).cast(TOTAL_MONEY)
    month = F.lit(first)
    hire = F.col("hire_date")
    tier = (
        TR.tenure_guards(month, hire, settings)
        .when(F.col("goal_amount").isNull(), F.lit(C.TIER_NO_GOAL))
        .when(TR.ratio_at_least(F.col("mtd_booked_t"), F.col("paced_goal"), settings.attainment_exceeding), F.lit(C.TIER_EXCEEDING))
        .when(TR.ratio_at_least(F.col("mtd_booked_t"), F.col("paced_goal"), settings.attainment_low_focus), F.lit(C.TIER_LOW_FOCUS))
        .when(TR.ratio_at_least(F.col("mtd_booked_t"), F.col("paced_goal"), settings.attainment_medium_focus), F.lit(C.TIER_MEDIUM_FOCUS))
        .otherwise(F.lit(C.TIER_HIGH_FOCUS))
    )
    staged = joined.select("rep_id", "goal_amount", "hire_date", booked.alias("mtd_booked_t"), paced.alias("paced_goal"))
    return staged.select(
        "rep_id",
        "goal_amount",
        F.col("mtd_booked_t").alias("mtd_booked"),
        F.lit(elapsed).cast("int").alias("elapsed_days"),
        F.lit(month_days).cast("int").alias("month_days"),
        "paced_goal",
        safe_ratio(F.col("mtd_booked_t"), F.col("paced_goal")).alias("pacing_ratio"),
        tier.alias("pacing_tier"),
    )
