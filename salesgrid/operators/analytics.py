"""Analyses for sales managers built on the facts: rankings, shares, cohorts, streaks and audits.

Per-rep questions read the rep-month status (one row per rep and month), never the dense fact
row by row. Windows are only ever partitioned by keys whose groups are bounded: a rep's months
(at most the calendar's length), a month's branches, or a branch-month's reps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid import config as C
from salesgrid.config import DEFAULT, KEYS, Settings
from salesgrid.functions.ratios import safe_ratio
from salesgrid.operators.calendar import month_list
from salesgrid.operators.kpis import latest_month, outside_reps
from salesgrid.schemas import TOTAL_MONEY


def _money_or_zero(col: str):
    return F.coalesce(F.col(col), F.lit(0)).cast(TOTAL_MONEY)


def _months_literal(settings: Settings):
    return F.array(*[F.lit(m) for m in month_list(settings)])


def distinct_goals(goals: DataFrame) -> DataFrame:
    """One goal row per rep and month; rows sharing both keys are copies."""
    return goals.where(F.col("rep_id").isNotNull() & F.col("month_start_date").isNotNull()).dropDuplicates(
        ["rep_id", "month_start_date"]
    ).select("rep_id", "month_start_date", "goal_amount")


def rep_scorecard(status: DataFrame, labels: DataFrame, goals: DataFrame) -> DataFrame:
    """Per rostered rep and month with rows in the monthly fact: bookings, goal, attainment,
    quoting, closed rate, the repress flag and the three tiers."""
    rows = status.where(F.col("on_roster")).select(
        "rep_id", "month_start_date", "booked_sales_dollars", "issued_quote_count", "accepted_quote_count"
    )
    tiers = labels.select("rep_id", "month_start_date", "termination_repress", "budget_tier",
                          "three_month_booked_tier", "twelve_month_booked_tier")
    joined = rows.join(tiers, ["rep_id", "month_start_date"], "inner").join(
        distinct_goals(goals), ["rep_id", "month_start_date"], "left"
    )
    return joined.select(
        "rep_id",
        "month_start_date",
        "booked_sales_dollars",
        "issued_quote_count",
        "accepted_quote_count",
        "goal_amount",
        safe_ratio(F.col("booked_sales_dollars"), F.col("goal_amount")).alias("attainment"),
        safe_ratio(F.col("accepted_quote_count"), F.col("issued_quote_count"), 0.0).alias("closed_rate"),
        "termination_repress",
        "budget_tier",
        "three_month_booked_tier",
        "twelve_month_booked_tier",
    )


def branch_rank_by_booked(tiered: DataFrame) -> DataFrame:
    """Branches ranked by booked dollars within each month (ties share a rank, next rank skips)."""
    sums = tiered.where(F.col("home_branch_id").isNotNull()).groupBy("month_start_date", "home_branch_id").agg(
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars")
    )
    by_month = Window.partitionBy("month_start_date")
    return sums.select(
        "month_start_date",
        "home_branch_id",
        "booked_sales_dollars",
        F.rank().over(by_month.orderBy(F.col("booked_sales_dollars").desc())).cast("int").alias("booked_rank"),
        F.count(F.lit(1)).over(by_month).cast("int").alias("branch_count"),
    )


def house_account_share(tiered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each branch-month's booked dollars that sits on the house account."""
    is_house = F.coalesce(F.col("rep_id") == F.lit(settings.house_rep_id), F.lit(False))
    sums = tiered.groupBy("home_branch_id", "month_start_date").agg(
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars"),
        F.sum(F.when(is_house, F.col("booked_sales_dollars")).otherwise(0)).cast(TOTAL_MONEY).alias("house_booked_dollars"),
        F.sum(F.when(is_house, 0).otherwise(F.col("booked_sales_dollars"))).cast(TOTAL_MONEY).alias("rep_booked_dollars"),
    )
    return sums.select("*", safe_ratio(F.col("house_booked_dollars"), F.col("booked_sales_dollars")).alias("house_share"))


def quote_acceptance_lag(quotes_now: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Issue-month cohorts per project type: accepted share, same-month acceptances and lag days."""
    cohort = quotes_now.where(F.col("issued_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end)))
    issue_month = F.trunc("issued_date", "month")
    accepted = F.col("accepted_date").isNotNull()
    lag = F.datediff("accepted_date", "issued_date")
    sums = cohort.groupBy(issue_month.alias("issue_month"), "project_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("issued_count"),
        F.count_if(accepted).cast("long").alias("accepted_count"),
        F.count_if(accepted & (F.trunc("accepted_date", "month") == issue_month)).cast("long").alias("same_month_accepted"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return sums.select(
        "issue_month", "project_type_id", "issued_count", "accepted_count",
        safe_ratio(F.col("accepted_count"), F.col("issued_count")).alias("cohort_closed_rate"),
        "same_month_accepted", "avg_lag_days", "max_lag_days",
    )


def customer_concentration_top5(lines_now: DataFrame, settings: Settings = DEFAULT, top: int = 5) -> DataFrame:
    """Each rep's top customers by booked dollars over the calendar and their share of the rep.

    ``row_number() <= top`` lets Spark insert a per-task group limit before the exchange, so a rep
    with a vast number of customers (the house account) still ships only ``top`` rows per task.
    The rep totals are a separate two-phase aggregation joined back on the rep.
    """
    rows = lines_now.where(
        F.col("booked_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
        & F.col("rep_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    per_customer = rows.groupBy("rep_id", "customer_id").agg(F.sum("revenue_amt").cast(TOTAL_MONEY).alias("booked_sales_dollars"))
    order = Window.partitionBy("rep_id").orderBy(F.col("booked_sales_dollars").desc(), F.col("customer_id").asc())
    ranked = per_customer.withColumn("customer_rank", F.row_number().over(order)).where(F.col("customer_rank") <= top)
    totals = per_customer.groupBy("rep_id").agg(F.sum("booked_sales_dollars").alias("_rep_total"))
    return ranked.join(totals, "rep_id", "inner").select(
        "rep_id",
        F.col("customer_rank").cast("int").alias("customer_rank"),
        "customer_id",
        "booked_sales_dollars",
        safe_ratio(F.col("booked_sales_dollars"), F.col("_rep_total")).alias("share"),
    )


def new_hire_ramp(status: DataFrame, reps: DataFrame, hired_since: date = date(2024, 1, 1)) -> DataFrame:
    """Booked dollars of recently hired reps by whole months since hire (0 in the hire month)."""
    recent = reps.where(F.col("hire_date") >= F.lit(hired_since)).select("rep_id", "hire_date")
    rows = status.select("rep_id", "month_start_date", "booked_sales_dollars").join(recent, "rep_id", "inner")
    tenure = (F.year("month_start_date") * 12 + F.month("month_start_date")) - (F.year("hire_date") * 12 + F.month("hire_date"))
    sums = rows.where(tenure >= 0).groupBy(tenure.cast("int").alias("tenure_month")).agg(
        F.count_distinct("rep_id").cast("long").alias("rep_count"),
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars"),
    )
    return sums.select("*", safe_ratio(F.col("booked_sales_dollars"), F.col("rep_count")).alias("avg_booked_per_rep"))


def post_termination_activity(quotes_now: DataFrame, lines_now: DataFrame, reps: DataFrame) -> DataFrame:
    """Departed reps with quotes or bookings dated after their termination date.

    Events are first reduced to one row per rep and day, so the roster join sees at most one row per
    rep-day rather than every quote and line.
    """
    departed = reps.where(F.col("termination_date").isNotNull() & F.col("rep_id").isNotNull()).select("rep_id", "termination_date")
    quote_days = quotes_now.where(F.col("rep_id").isNotNull() & F.col("issued_date").isNotNull()).groupBy(
        "rep_id", F.col("issued_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("quotes"), F.lit(0).cast("long").alias("lines"), F.lit(None).cast("decimal(22,2)").alias("revenue"))
    line_days = lines_now.where(F.col("rep_id").isNotNull() & F.col("booked_date").isNotNull()).groupBy(
        "rep_id", F.col("booked_date").alias("day")
    ).agg(F.lit(0).cast("long").alias("quotes"), F.count(F.lit(1)).alias("lines"), F.sum("revenue_amt").alias("revenue"))
    after = quote_days.unionByName(line_days).join(departed, "rep_id", "inner").where(F.col("day") > F.col("termination_date"))
    sums = after.groupBy("rep_id", "termination_date").agg(
        F.sum("quotes").cast("long").alias("quotes_after"),
        F.sum("lines").cast("long").alias("lines_after"),
        F.sum("revenue").cast(TOTAL_MONEY).alias("booked_dollars_after"),
    )
    return sums.where((F.col("quotes_after") > 0) | (F.col("lines_after") > 0))


def goal_coverage(reps: DataFrame, goals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month and job family, employed reps by goal class: none, NULL, zero, positive, negative.

    Each rep is expanded over the calendar's months by ``explode`` of the fixed month list (no join),
    then matched to its goal row on (rep, month).
    """
    per_month = reps.where(F.col("rep_id").isNotNull()).select(
        "rep_id", "job_family_grouping", "hire_date", "termination_date", F.explode(_months_literal(settings)).alias("month_start_date")
    )
    employed = per_month.where(
        (F.col("hire_date").isNull() | (F.col("hire_date") <= F.last_day("month_start_date")))
        & (F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("month_start_date")))
    )
    goal_rows = distinct_goals(goals).withColumn("_has_row", F.lit(True))
    joined = employed.join(goal_rows, ["rep_id", "month_start_date"], "left")
    goal = F.col("goal_amount")
    goal_class = (
        F.when(F.col("_has_row").isNull(), F.lit("no_row"))
        .when(goal.isNull(), F.lit("null_goal"))
        .when(goal == 0, F.lit("zero_goal"))
        .when(goal > 0, F.lit("positive_goal"))
        .otherwise(F.lit("negative_goal"))
    )
    return joined.groupBy("month_start_date", "job_family_grouping", goal_class.alias("goal_class")).agg(
        F.count(F.lit(1)).cast("long").alias("rep_count")
    )


def rep_multi_branch_report(quotes_now: DataFrame, lines_now: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reps whose in-calendar events carry more than one home branch, with first and last branch."""
    def events(df: DataFrame, date_col: str) -> DataFrame:
        return df.where(
            F.col(date_col).between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
            & F.col("rep_id").isNotNull() & F.col("home_branch_id").isNotNull()
        ).select("rep_id", "home_branch_id", F.col(date_col).alias("event_date"))

    per_branch = events(quotes_now, "issued_date").unionByName(events(lines_now, "booked_date")).groupBy(
        "rep_id", "home_branch_id"
    ).agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    per_rep = per_branch.groupBy("rep_id").agg(
        F.count(F.lit(1)).cast("int").alias("branch_count"),
        F.min(F.struct("first_date", "home_branch_id")).alias("_first"),
        F.max(F.struct(F.col("last_date"), (-F.col("home_branch_id")).alias("neg_branch"))).alias("_last"),
    ).where(F.col("branch_count") > 1)
    roster = reps.where(F.col("rep_id").isNotNull()).select("rep_id", F.col("home_branch_id").alias("roster_branch_id"))
    return per_rep.join(roster, "rep_id", "left").select(
        "rep_id",
        "branch_count",
        F.col("_first.home_branch_id").alias("first_branch_id"),
        (-F.col("_last.neg_branch")).alias("last_branch_id"),
        "roster_branch_id",
    )


def reconcile_facts(lines_now: DataFrame, daily: DataFrame, tiered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Booked dollars per calendar month in the current raw lines, the daily fact and the monthly
    fact; a non-zero gap is a defect."""
    months = tiered.sparkSession.range(1).select(F.explode(_months_literal(settings)).alias("month_start_date"))
    in_cal = F.col("d").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
    raw = lines_now.select(F.col("booked_date").alias("d"), "revenue_amt").where(in_cal).groupBy(
        F.trunc("d", "month").alias("month_start_date")
    ).agg(F.sum("revenue_amt").alias("raw_booked"))
    null_key = F.lit(False)
    for k in KEYS:
        null_key = null_key | F.col(k).isNull()
    day = daily.withColumn("d", F.col("activity_date")).where(in_cal).groupBy(F.trunc("d", "month").alias("month_start_date")).agg(
        F.sum("booked_sales_dollars").alias("daily_booked"),
        F.sum(F.when(null_key, F.col("booked_sales_dollars")).otherwise(0)).alias("null_key_booked"),
    )
    mon = tiered.groupBy("month_start_date").agg(F.sum("booked_sales_dollars").alias("monthly_booked"))
    joined = F.broadcast(months).join(raw, "month_start_date", "left").join(day, "month_start_date", "left").join(mon, "month_start_date", "left")
    z = _money_or_zero
    return joined.select(
        "month_start_date", z("raw_booked").alias("raw_booked"), z("daily_booked").alias("daily_booked"),
        z("null_key_booked").alias("null_key_booked"), z("monthly_booked").alias("monthly_booked"),
        (z("daily_booked") - z("null_key_booked") - z("monthly_booked")).cast(TOTAL_MONEY).alias("gap"),
    )


def late_row_restatement(lines: DataFrame, settings: Settings = DEFAULT, close_lag_days: int = 4) -> DataFrame:
    """How much each month's booked dollars moved after the month closed.

    A month closes at 00:00 UTC ``close_lag_days`` days after its last day. The line version in force
    at a close is the latest one extracted before it. Versions are bucketed by the first close they
    precede and reduced to the latest per (line, bucket) in a two-phase aggregation, so a line has at
    most one row per calendar month before the per-line window; the window therefore never holds
    more rows per line than the calendar has months, however many copies a line has.
    """
    months = month_list(settings)
    closes = [F.lit(_close_of(m, close_lag_days)).cast("timestamp") for m in months]
    # Index of the first month whose close comes after the extraction (len(months) if none).
    bucket = F.lit(len(months))
    for i in reversed(range(len(months))):
        bucket = F.when(F.col("extracted_at") < closes[i], F.lit(i)).otherwise(bucket)
    latest_per_bucket = lines.withColumn("_bucket", bucket).groupBy("order_line_id", "_bucket").agg(
        F.max_by(F.struct("booked_date", "revenue_amt"), F.col("extracted_at")).alias("_v"),
        F.min("extracted_at").alias("_first_seen_in_bucket"),
    )
    per_line = Window.partitionBy("order_line_id").orderBy("_bucket")
    month_index = F.months_between(F.trunc(F.col("_v.booked_date"), "month"), F.lit(months[0])).cast("int")
    staged = latest_per_bucket.select(
        "order_line_id", "_bucket", F.col("_v.booked_date").alias("booked_date"), F.col("_v.revenue_amt").alias("revenue_amt"),
        F.lead("_bucket").over(per_line).alias("_next_bucket"),
        F.min("_first_seen_in_bucket").over(per_line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first_seen"),
        month_index.alias("_m"),
    )
    in_cal = F.col("booked_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
    at_close = (F.col("_bucket") <= F.col("_m")) & (F.col("_next_bucket").isNull() | (F.col("_next_bucket") > F.col("_m")))
    is_final = F.col("_next_bucket").isNull()
    close_of_m = F.try_element_at(F.array(*closes), F.col("_m") + 1)
    month_start = F.trunc("booked_date", "month")
    sums = staged.where(in_cal).groupBy(month_start.alias("month_start_date")).agg(
        F.sum(F.when(at_close, F.col("revenue_amt"))).alias("booked_at_close"),
        F.sum(F.when(is_final, F.col("revenue_amt"))).alias("booked_final"),
        F.count_if(is_final & (F.col("_first_seen") >= close_of_m)).cast("long").alias("late_line_count"),
    )
    all_months = lines.sparkSession.range(1).select(F.explode(_months_literal(settings)).alias("month_start_date"))
    z = _money_or_zero
    return F.broadcast(all_months).join(sums, "month_start_date", "left").select(
        "month_start_date", z("booked_at_close").alias("booked_at_close"), z("booked_final").alias("booked_final"),
        (z("booked_final") - z("booked_at_close")).cast(TOTAL_MONEY).alias("restated"),
        F.coalesce(F.col("late_line_count"), F.lit(0)).cast("long").alias("late_line_count"),
    )


def _close_of(month: date, lag_days: int) -> str:
    from datetime import timedelta

    nxt = date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    last_day = nxt - timedelta(days=1)
    return (last_day + timedelta(days=lag_days)).isoformat() + " 00:00:00"


def rep_rank_within_branch(scorecard: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Outside reps ranked by goal attainment within their roster branch and month.

    Equal attainments are counted first. The counts are then added up within bands of one percent and over
    the bands, so no task has to hold all reps of a branch.
    """
    roster = reps.where(
        (F.col("job_family_grouping") == F.lit(settings.outside_family)) & F.col("home_branch_id").isNotNull()
    ).select("rep_id", "home_branch_id")
    rows = scorecard.where((F.col("termination_repress") == 0) & F.col("attainment").isNotNull()).join(roster, "rep_id", "inner")
    cell = ["home_branch_id", "month_start_date"]
    equal = rows.groupBy(*cell, "attainment").agg(F.count(F.lit(1)).alias("_equal")).withColumn("_band", F.floor(F.col("attainment") * 100))
    bands = equal.groupBy(*cell, "_band").agg(F.sum("_equal").alias("_in_band"))

    def above(count: str, value: str, *group: str):
        better = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(better), F.lit(0))

    bands = bands.select(
        *cell, "_band", above("_in_band", "_band", *cell).alias("_above_band"), F.sum("_in_band").over(Window.partitionBy(*cell)).alias("_all")
    )
    ranks = equal.withColumn("_above", above("_equal", "attainment", *cell, "_band")).join(bands, [*cell, "_band"])
    return rows.join(ranks, [*cell, "attainment"]).select(
        *cell, "rep_id", "attainment",
        (F.col("_above_band") + F.col("_above") + 1).cast("int").alias("attainment_rank"),
        F.col("_all").cast("int").alias("reps_ranked"),
    )


def tier_transitions(labels: DataFrame) -> DataFrame:
    """Reps moving between budget tiers from one calendar month to the next.

    The per-rep window holds at most one row per calendar month.
    """
    rows = labels.where(F.col("rep_id").isNotNull()).select("rep_id", "month_start_date", "budget_tier")
    per_rep = Window.partitionBy("rep_id").orderBy("month_start_date")
    staged = rows.select(
        "*", F.lag("month_start_date").over(per_rep).alias("_prev_month"), F.lag("budget_tier").over(per_rep).alias("from_tier")
    )
    moved = staged.where(
        (F.col("_prev_month") == F.add_months("month_start_date", -1)) & F.col("from_tier").isNotNull() & F.col("budget_tier").isNotNull()
    )
    return moved.groupBy("month_start_date", "from_tier", F.col("budget_tier").alias("to_tier")).agg(
        F.count_distinct("rep_id").cast("long").alias("rep_count")
    )


def tier_streaks(labels: DataFrame, settings: Settings = DEFAULT, tier: str = C.TIER_HIGH_FOCUS) -> DataFrame:
    """Reps whose budget tier has been ``tier`` in every month of a run ending in the latest month.

    Gaps and islands: among the rep's months in that tier, consecutive months share
    ``month number - row number``; the island that contains the latest month is the streak.
    """
    last = latest_month(settings)
    rows = labels.where(F.col("rep_id").isNotNull() & (F.col("budget_tier") == F.lit(tier))).select("rep_id", "month_start_date")
    month_no = F.year("month_start_date") * 12 + F.month("month_start_date")
    island = month_no - F.row_number().over(Window.partitionBy("rep_id").orderBy("month_start_date"))
    islands = rows.select("rep_id", "month_start_date", island.alias("_island")).groupBy("rep_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_months"),
        F.min("month_start_date").alias("streak_start"),
        F.max("month_start_date").alias("_end"),
    )
    return islands.where(F.col("_end") == F.lit(last)).select("rep_id", "streak_months", "streak_start")


def branch_goal_attainment(status: DataFrame, goals: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per roster branch and month: reps with a goal, their goal total, their bookings, attainment."""
    in_cal = F.col("month_start_date").isin(month_list(settings))
    with_goal = distinct_goals(goals).where(in_cal & F.col("goal_amount").isNotNull())
    rostered = with_goal.join(reps.where(F.col("rep_id").isNotNull()).select("rep_id", "home_branch_id"), "rep_id", "inner")
    booked = status.select("rep_id", "month_start_date", "booked_sales_dollars")
    joined = rostered.join(booked, ["rep_id", "month_start_date"], "left")
    sums = joined.groupBy("home_branch_id", "month_start_date").agg(
        F.count(F.lit(1)).cast("long").alias("reps_with_goal"),
        F.sum("goal_amount").cast(TOTAL_MONEY).alias("goal_total"),
        F.coalesce(F.sum("booked_sales_dollars"), F.lit(0)).cast(TOTAL_MONEY).alias("booked_total"),
    )
    return sums.select("*", safe_ratio(F.col("booked_total"), F.col("goal_total")).alias("attainment"))


def coaching_candidates(status: DataFrame, labels: DataFrame, goals: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-month active outside reps in the high-focus budget and three-month tiers."""
    last = latest_month(settings)
    flagged = labels.where(
        (F.col("month_start_date") == F.lit(last)) & (F.col("termination_repress") == 0)
        & (F.col("budget_tier") == F.lit(C.TIER_HIGH_FOCUS)) & (F.col("three_month_booked_tier") == F.lit(C.TIER_HIGH_FOCUS))
    ).join(outside_reps(reps, settings), "rep_id", "left_semi")
    booked = status.where(F.col("month_start_date") == F.lit(last)).select("rep_id", "booked_sales_dollars")
    goal = distinct_goals(goals).where(F.col("month_start_date") == F.lit(last)).select("rep_id", "goal_amount")
    roster = reps.select("rep_id", "rep_name", "home_branch_id")
    return (
        flagged.join(booked, "rep_id", "inner").join(roster, "rep_id", "inner").join(goal, "rep_id", "left")
        .select("rep_id", "rep_name", "home_branch_id", "booked_sales_dollars", "goal_amount", "twelve_month_booked_tier")
    )


def approx_distinct_customers(lines_now: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct customers per rep and month (NULL customers ignored).

    Counted exactly: most reps have fewer customers in a month than a sketch has bytes.
    """
    rows = lines_now.where(
        F.col("booked_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end)) & F.col("rep_id").isNotNull()
    )
    return rows.groupBy("rep_id", F.trunc("booked_date", "month").alias("month_start_date")).agg(
        F.count_distinct("customer_id").cast("long").alias("distinct_customers_approx")
    )


def approx_quote_amount_quantiles(quotes_now: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of quote amount per project type."""
    rows = quotes_now.where(
        F.col("issued_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end)) & F.col("quote_amount").isNotNull()
    )
    q = rows.groupBy("project_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("quote_count"),
        F.percentile_approx("quote_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "project_type_id", "quote_count",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("p50_amount", "p90_amount", "p99_amount"))],
    )


def approx_attainment_percentiles(scorecard: DataFrame, reps: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly goal attainment across active outside reps with a goal."""
    rows = scorecard.where((F.col("termination_repress") == 0) & (F.col("goal_amount") > 0)).join(
        outside_reps(reps, settings), "rep_id", "left_semi"
    )
    q = rows.groupBy("month_start_date").agg(
        F.count(F.lit(1)).cast("long").alias("rep_months"),
        F.percentile_approx("attainment", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("month_start_date", "rep_months", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
