"""KPI queries over the tiered monthly fact.

"Latest month" is the calendar's last month: the monthly fact is dense over the whole calendar, so
its maximum month is known from the settings without a global aggregate, and filters on it reach
the scan of a stored fact partitioned by month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.functions.ratios import percent, round_half_away
from salesgrid.functions.tiers import three_month_tier
from salesgrid.operators.calendar import month_list
from salesgrid.schemas import TOTAL_MONEY


def total(col: str) -> Column:
    """Sum of a fact column as a report total: counts stay ``bigint``, money widens to (24,2)."""
    s = F.sum(col)
    return (s.cast("long") if col.endswith("_count") or col.endswith("_count_last3months") else s.cast(TOTAL_MONEY)).alias(col)


def outside_reps(reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rep ids whose job family is exactly the outside-sales text; NULL families are excluded."""
    return reps.where(F.col("job_family_grouping") == F.lit(settings.outside_family)).select("rep_id").distinct()


def latest_month(settings: Settings = DEFAULT) -> date:
    return month_list(settings)[-1]


def weekday_count(start: date, end_exclusive: date) -> int:
    """Monday-Friday days in ``[start, end_exclusive)``; pure calendar arithmetic."""
    from datetime import timedelta

    n, d = 0, start
    while d < end_exclusive:
        n += d.weekday() < 5
        d += timedelta(days=1)
    return n


def booked_vs_prior(tiered: DataFrame) -> DataFrame:
    """Company booked dollars per month against the prior month, with the change in percent."""
    sums = tiered.groupBy("month_start_date").agg(total("booked_sales_dollars"), total("booked_sales_dollars_prior_month"))
    change = percent(F.col("booked_sales_dollars") - F.col("booked_sales_dollars_prior_month"),
                     F.col("booked_sales_dollars_prior_month"))
    return sums.select("*", change.alias("pct_change_vs_prior_month")).orderBy("month_start_date")


def closed_rate(tiered: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Outside reps' accepted over issued quotes per month, repressed months included.

    The fact is summed per rep first, so that only these few rows meet the roster.
    """
    counts = [total("issued_quote_count"), total("accepted_quote_count")]
    by_rep = tiered.groupBy("rep_id", "month_start_date").agg(*counts)
    sums = by_rep.join(outside_reps(reps, settings), "rep_id", "left_semi").groupBy("month_start_date").agg(*counts)
    rate = percent(F.col("accepted_quote_count"), F.col("issued_quote_count"))
    return sums.select("*", rate.alias("closed_rate_pct")).orderBy("month_start_date")


def direct_margin(tiered: DataFrame) -> DataFrame:
    """Company booked direct margin percent per month, house account included."""
    sums = tiered.groupBy("month_start_date").agg(total("booked_sales_dollars"), total("booked_sales_direct_margin"))
    pct = percent(F.col("booked_sales_direct_margin"), F.col("booked_sales_dollars"))
    return sums.select("*", pct.alias("direct_margin_pct")).orderBy("month_start_date")


def quotes_per_working_day(
    fact: DataFrame, labels: DataFrame, reps: DataFrame, branches: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Latest-month leaderboard of active outside reps by quotes per working day over three months.

    The latest month's rows are first summed per rep and home branch, and only that small result
    meets the rep-month labels (for the repress flag), the roster and the branch names. The working
    days of the three months before the latest month are a property of the calendar, so they are
    counted once on the driver from the range ends; no row of data is involved.
    """
    last = latest_month(settings)
    window_months = [m for m in month_list(settings) if _add_months(last, -3) <= m < last]
    if not window_months:
        return _empty_leaderboard(fact)
    w = sum(weekday_count(max(m, settings.calendar_start), min(_add_months(m, 1), last)) for m in window_months)
    per_branch = fact.where(F.col("month_start_date") == F.lit(last)).groupBy("rep_id", "home_branch_id").agg(
        F.sum("issued_quote_count_last3months").alias("issued")
    )
    active = labels.where((F.col("month_start_date") == F.lit(last)) & (F.col("termination_repress") == 0)).select("rep_id")
    outside = reps.where(F.col("job_family_grouping") == F.lit(settings.outside_family)).select("rep_id", "rep_name")
    names = F.broadcast(branches.select(F.col("branch_id").alias("home_branch_id"), "branch_name"))
    rows = per_branch.join(active, "rep_id", "left_semi").join(outside, "rep_id", "inner").join(names, "home_branch_id", "inner")
    sums = rows.groupBy("rep_id", "rep_name", "branch_name").agg(F.sum("issued").cast("long").alias("issued_quotes_last3months"))
    return sums.select(
        "rep_id",
        "rep_name",
        "branch_name",
        "issued_quotes_last3months",
        F.lit(w).cast("long").alias("working_days_last3months"),
        round_half_away(F.col("issued_quotes_last3months").cast("double") / F.lit(float(w)), 2).alias("quotes_per_working_day_last3mo"),
    ).orderBy(F.desc_nulls_last("quotes_per_working_day_last3mo"))


def _empty_leaderboard(fact: DataFrame) -> DataFrame:
    return fact.sparkSession.createDataFrame(
        [], "rep_id bigint, rep_name string, branch_name string, issued_quotes_last3months bigint, "
            "working_days_last3months bigint, quotes_per_working_day_last3mo double"
    )


def _add_months(d: date, n: int) -> date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return date(y, m + 1, 1)


def latest_active_outside(status: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rep-months of the latest month for active outside reps, from the rep-month status."""
    return (
        status.where((F.col("month_start_date") == F.lit(latest_month(settings))) & (F.col("termination_repress") == 0))
        .join(outside_reps(reps, settings), "rep_id", "left_semi")
    )


def tier_distribution(labels: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-month count of active outside reps per budget tier.

    Reads the rep-month labels, which carry exactly the tiers the monthly fact's rows carry, so the
    dense fact is never scanned for a per-rep answer.
    """
    rows = latest_active_outside(labels, reps, settings)
    return rows.groupBy("budget_tier").agg(F.count_distinct("rep_id").alias("rep_count")).orderBy(F.asc_nulls_last("budget_tier"))


def building_type_mix(tiered: DataFrame, project_types: DataFrame) -> DataFrame:
    """Issued quote dollars per month and building type; zero sums are kept."""
    types = F.broadcast(project_types.select("project_type_id", "building_type"))
    rows = tiered.join(types, "project_type_id", "inner")
    return (
        rows.groupBy("month_start_date", "building_type")
        .agg(total("issued_quote_dollars"))
        .orderBy("month_start_date", F.asc_nulls_last("building_type"))
    )


def trailing_tier_distribution(status: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-month three-month tier distribution under the max rule and the summed rule.

    Both come from the rep-month status, whose trailing totals are kept as max and as sum.
    """
    rows = latest_active_outside(status, reps, settings).where(F.col("on_roster"))
    month, hire = F.col("month_start_date"), F.col("hire_date")
    per_rule = rows.select(
        "rep_id",
        F.inline(
            F.array(
                F.struct(F.lit("max").alias("trailing_rule"),
                         three_month_tier(month, hire, F.col("last3_max"), settings).alias("three_month_booked_tier")),
                F.struct(F.lit("sum").alias("trailing_rule"),
                         three_month_tier(month, hire, F.col("last3_sum"), settings).alias("three_month_booked_tier")),
            )
        ),
    )
    return (
        per_rule.groupBy("trailing_rule", "three_month_booked_tier")
        .agg(F.count_distinct("rep_id").alias("rep_count"))
        .orderBy("trailing_rule", F.asc_nulls_last("three_month_booked_tier"))
    )


def active_rep_headcount(status: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month: distinct outside reps with rows, split by the termination repress flag."""
    outside = outside_reps(reps, settings).withColumn("_outside", F.lit(True))
    rows = status.select("rep_id", "month_start_date", "termination_repress").join(outside, "rep_id", "left")
    is_outside = F.coalesce(F.col("_outside"), F.lit(False))
    return rows.groupBy("month_start_date").agg(
        F.count_distinct(F.when(is_outside & (F.col("termination_repress") == 0), F.col("rep_id"))).alias("active_outside_reps"),
        F.count_distinct(F.when(is_outside & (F.col("termination_repress") == 1), F.col("rep_id"))).alias("repressed_outside_reps"),
    ).orderBy("month_start_date")
