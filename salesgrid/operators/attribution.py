"""Which branch a booking belongs to, and which quotes it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.functions.ratios import safe_ratio
from salesgrid.schemas import TOTAL_MONEY


def _in_calendar(day: str, settings: Settings) -> Column:
    return F.col(day).between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))


def _money(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL_MONEY).alias(column)


def booked_by_branch_of_record(lines_now: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Booked dollars per month and branch, by the rep's branch of record and by the branch stamped on the line.

    A rep's history becomes one row with its branches in order of their dates. Each rep, branch and day of bookings
    meets that one row and takes the last branch that was in effect, so the join never multiplies rows and a busy
    rep is summed up before it. Without a branch in effect the stamped one counts.
    """
    booked = lines_now.where(_in_calendar("booked_date", settings)).groupBy("rep_id", "home_branch_id", "booked_date").agg(F.sum("revenue_amt").alias("amount"))
    record = history.groupBy("rep_id").agg(F.array_sort(F.collect_set(F.struct("effective_from", F.col("home_branch_id").alias("branch")))).alias("record"))
    joined = booked.join(record, "rep_id", "left")
    past = joined.withColumn("past", F.filter("record", lambda r: r["effective_from"] <= F.col("booked_date")))
    current = past.withColumn("now", F.get("past", F.size("past") - 1))
    of_record = F.when(F.col("now").isNotNull(), F.col("now.branch")).otherwise(F.col("home_branch_id"))
    zero = F.lit(0).cast(TOTAL_MONEY)

    def credit(branch: Column, of_record: Column, stamped: Column) -> Column:
        return F.struct(branch.alias("home_branch_id"), of_record.alias("booked_of_record"), stamped.alias("booked_as_stamped"))

    amount = F.col("amount").cast(TOTAL_MONEY)
    both = F.array(credit(of_record, amount, zero), credit(F.col("home_branch_id"), zero, amount))
    return current.select(F.trunc("booked_date", "month").alias("month_start_date"), F.inline(both)).groupBy("month_start_date", "home_branch_id").agg(
        _money("booked_of_record"), _money("booked_as_stamped"))


def quote_to_booking_conversion(quotes_now: DataFrame, lines_now: DataFrame, links: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Issued, accepted and booked quotes per issue month and branch, and the dollars of the lines they led to.

    A line may come from several quotes. It is counted once for each month and branch that one of its quotes
    belongs to, so the lines are reduced to that before their dollars are summed.
    """
    quotes = quotes_now.where(_in_calendar("issued_date", settings)).select(
        "quote_id", F.trunc("issued_date", "month").alias("issue_month"), "home_branch_id", F.col("accepted_date").isNotNull().alias("accepted"))
    tied = links.select("quote_id", "order_line_id").distinct().join(lines_now.select("order_line_id", "revenue_amt"), "order_line_id").join(quotes, "quote_id")
    row = ["issue_month", "home_branch_id"]
    booked = tied.select("quote_id").distinct().withColumn("booked", F.lit(True))
    flagged = quotes.join(booked, "quote_id", "left").withColumn("booked", F.coalesce("booked", F.lit(False)))
    counts = flagged.groupBy(*row).agg(
        F.count("*").alias("issued_count"), F.count_if("accepted").alias("accepted_count"), F.count_if("booked").alias("booked_count"),
        F.count_if(F.col("accepted") & ~F.col("booked")).alias("accepted_not_booked"))
    dollars = tied.groupBy(*row, "order_line_id").agg(F.max("revenue_amt").alias("revenue")).groupBy(*row).agg(F.sum("revenue").alias("booked_sales_dollars"))
    names = ["issued_count", "accepted_count", "booked_count", "accepted_not_booked"]
    # NULL branches form a group, so the two sums meet in a union instead of a join
    whole = counts.unionByName(dollars, allowMissingColumns=True).groupBy(*row).agg(*[F.sum(c).alias(c) for c in names], _money("booked_sales_dollars"))
    return whole.select(*row, *names, safe_ratio(F.col("booked_count"), F.col("issued_count")).alias("conversion_rate"), "booked_sales_dollars")
