"""Daily fact: current quotes and booked lines rolled up to one row per series and activity day.

Each current quote yields an *issued* event on its issue date and, once accepted, an *accepted*
event on its acceptance date; each current order line yields a *booked* event. The three event
kinds share one column layout in which the measures of the other kinds are typed zeros, so a sum
is NULL only when every event of that row is of its kind with a NULL amount.

Plan: one scan and one two-phase aggregation per log (current versions), one union, and one
two-phase aggregation by series and day. A hot series is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.config import KEYS, MEASURES
from salesgrid.functions.ratios import cents, from_cents
from salesgrid.operators.versions import current_lines, current_quotes
from salesgrid.schemas import FACT_MONEY, MONEY


def _event(
    activity_date: Column,
    issued: int = 0,
    issued_dollars: Column | None = None,
    issued_margin: Column | None = None,
    accepted: int = 0,
    booked: int = 0,
    booked_dollars: Column | None = None,
    booked_margin: Column | None = None,
) -> Column:
    """One event in the shared layout; money of other event kinds is a typed zero."""
    zero = F.lit(0).cast(MONEY)
    issued_dollars = zero if issued_dollars is None else issued_dollars
    issued_margin = zero if issued_margin is None else issued_margin
    booked_dollars = zero if booked_dollars is None else booked_dollars
    booked_margin = zero if booked_margin is None else booked_margin
    return F.struct(
        activity_date.alias("activity_date"),
        F.lit(issued).alias("issued_quote_count"),
        issued_dollars.cast(MONEY).alias("issued_quote_dollars"),
        issued_margin.cast(MONEY).alias("issued_quote_direct_margin"),
        F.lit(accepted).alias("accepted_quote_count"),
        F.lit(booked).alias("booked_sales_count"),
        booked_dollars.cast(MONEY).alias("booked_sales_dollars"),
        booked_margin.cast(MONEY).alias("booked_sales_direct_margin"),
    )


def quote_events(quotes_now: DataFrame) -> DataFrame:
    """Issued and accepted events of current quotes, in one pass over each quote row."""
    issued = _event(F.col("issued_date"), issued=1, issued_dollars=F.col("quote_amount"),
                    issued_margin=F.col("quote_direct_margin"))
    accepted = F.when(F.col("accepted_date").isNotNull(), _event(F.col("accepted_date"), accepted=1))
    events = F.filter(F.array(issued, accepted), lambda e: e.isNotNull())
    return quotes_now.select(*KEYS, F.inline(events))


def booked_events(lines_now: DataFrame) -> DataFrame:
    """Booked events of current order lines; ``cost_amt`` is not used, margin is taken as stored."""
    booked = _event(F.col("booked_date"), booked=1, booked_dollars=F.col("revenue_amt"),
                    booked_margin=F.col("direct_margin_amt"))
    return lines_now.select(*KEYS, F.inline(F.array(booked)))


def events(quotes_now: DataFrame, lines_now: DataFrame) -> DataFrame:
    return quote_events(quotes_now).unionByName(booked_events(lines_now))


def sum_measures(df: DataFrame, group_cols: list[str], money_type=FACT_MONEY) -> DataFrame:
    """Sum the seven measures per group, counts as ``bigint`` and money as ``money_type``."""
    aggs = []
    for m in MEASURES:
        total = F.sum(m).cast("long") if m.endswith("_count") else from_cents(F.sum(cents(F.col(m))), money_type)
        aggs.append(total.alias(m))
    return df.groupBy(*group_cols).agg(*aggs)


def daily_fact_from_current(quotes_now: DataFrame, lines_now: DataFrame) -> DataFrame:
    """Daily fact from already-current quotes and lines. NULL keys and dates form their own groups."""
    return sum_measures(events(quotes_now, lines_now), [*KEYS, "activity_date"])


def daily_fact(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily fact from the raw extract logs: latest version of each quote and line first.

    Line cost is never used by the facts, so it is not read.
    """
    return daily_fact_from_current(current_quotes(quotes), current_lines(lines.drop("cost_amt")))
