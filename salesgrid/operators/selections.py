"""Report measures under any selection of months, home branches and reps, as the filters of a report page set them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.functions.ratios import safe_ratio
from salesgrid.operators.calendar import month_list
from salesgrid.operators.measures import month_working_days
from salesgrid.schemas import TOTAL_MONEY

SUMMED = ("booked_sales_dollars", "booked_sales_direct_margin", "issued_quote_count", "accepted_quote_count")


@dataclass(frozen=True)
class Selection:
    """Calendar months and, unless None, the home branches and reps that count."""

    name: str
    months: tuple[date, ...]
    home_branches: tuple[int, ...] | None = None
    reps: tuple[int, ...] | None = None


def latest_periods(settings: Settings = DEFAULT) -> list[Selection]:
    """The calendar's last month, quarter and year, over all branches and reps."""
    months = month_list(settings)
    return [Selection(name, tuple(months[-n:])) for name, n in (("month", 1), ("quarter", 3), ("year", 12))]


def segment_measures(fact: DataFrame, customers: DataFrame, selections: list[Selection], settings: Settings = DEFAULT) -> DataFrame:
    """Measures of each selection and customer segment; all selections are evaluated in one pass.

    ``fact`` is the monthly fact, or its sums by home branch, rep, customer and month. Customers that are NULL or
    unknown have the segment NULL. Booked dollars are NULL unless exactly one month is selected.
    """
    working_days = month_working_days(settings)
    chosen = []
    for s in selections:
        matches = F.col("month_start_date").isin(list(s.months))
        for column, values in (("home_branch_id", s.home_branches), ("rep_id", s.reps)):
            if values is not None:
                matches = matches & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
        days = sum(working_days.get(m, 0) for m in set(s.months))
        chosen.append(F.when(matches, F.struct(F.lit(s.name).alias("selection"), F.lit(len(set(s.months))).alias("months"), F.lit(days).alias("working_days"))))
    selected = fact.select("customer_id", "rep_id", *SUMMED, F.inline(F.filter(F.array(*chosen), lambda c: c.isNotNull())))
    groups = ["selection", "months", "working_days"]
    per_customer = selected.groupBy(*groups, "customer_id", "rep_id").agg(*[F.sum(c).alias(c) for c in SUMMED])
    segments = customers.select("customer_id", "customer_segment")
    per_rep = per_customer.join(segments, "customer_id", "left").groupBy(*groups, "customer_segment", "rep_id").agg(*[F.sum(c).alias(c) for c in SUMMED])
    cells = per_rep.groupBy(*groups, "customer_segment").agg(*[F.sum(c).alias(c) for c in SUMMED], F.count("rep_id").alias("reps"))
    return cells.select(
        "selection", "customer_segment",
        F.when(F.col("months") == 1, F.col("booked_sales_dollars")).cast(TOTAL_MONEY).alias("booked_dollars"),
        safe_ratio(F.col("accepted_quote_count"), F.col("issued_quote_count"), 0.0).alias("closed_rate"),
        safe_ratio(F.col("booked_sales_direct_margin"), F.col("booked_sales_dollars"), 0.0).alias("direct_margin_pct"),
        safe_ratio(F.col("issued_quote_count"), F.col("reps") * F.col("working_days"), 0.0).alias("quotes_per_rep_per_day"),
    )
