"""Termination repress, the rep-month rollup, the three tiers, and the final tiered monthly fact.

Everything that depends on the rep rather than the series is decided once per rep-month and
joined back, so the dense fact is shuffled at most once more. The rollup is a two-phase
aggregation: a rep with thousands of series (the house account, a big rep) is combined map-side
into one row per task before the exchange, where a per-rep window would send all of its rows to
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, KEYS, Settings
from salesgrid.functions import tiers as TR
from salesgrid.operators import timeseries
from salesgrid.operators.calendar import month_list
from salesgrid.schemas import TOTAL_MONEY

#: What a rep's totals and tiers are made of.
RATED_MEASURES = ("issued_quote_count", "accepted_quote_count", "booked_sales_dollars")
TIER_COLUMNS = ("budget_tier", "three_month_booked_tier", "twelve_month_booked_tier")


def roster_dates(reps: DataFrame) -> DataFrame:
    """One row per rostered rep: hire date and termination date."""
    return reps.where(F.col("rep_id").isNotNull()).select("rep_id", "hire_date", "termination_date")


def repress_flag(month_col: str = "month_start_date") -> F.Column:
    """1 when the month is strictly after the termination month; 0 otherwise, including no roster row."""
    after = F.trunc(F.col("termination_date"), "month") < F.col(month_col)
    return F.when(after, F.lit(1)).otherwise(F.lit(0)).cast("int")


def termination_repress(monthly: DataFrame, reps: DataFrame) -> DataFrame:
    """Each monthly row's keys, month and its ``termination_repress`` flag."""
    joined = monthly.select(*KEYS, "month_start_date").join(roster_dates(reps), "rep_id", "left")
    return joined.select(*KEYS, "month_start_date", repress_flag().alias("termination_repress"))


def rep_month_totals(dense: DataFrame) -> DataFrame:
    """Per rep and month over all its series: booked sum, and both the max and the sum of the
    trailing totals. NULL ``rep_id`` forms one group, as in SQL ``GROUP BY``."""
    return dense.groupBy("rep_id", "month_start_date").agg(
        F.sum("booked_sales_dollars").cast(TOTAL_MONEY).alias("booked_sales_dollars"),
        F.max("booked_sales_dollars_last3months").cast(TOTAL_MONEY).alias("last3_max"),
        F.max("booked_sales_dollars_last12months").cast(TOTAL_MONEY).alias("last12_max"),
        F.sum("booked_sales_dollars_last3months").cast(TOTAL_MONEY).alias("last3_sum"),
        F.sum("booked_sales_dollars_last12months").cast(TOTAL_MONEY).alias("last12_sum"),
        F.sum("issued_quote_count").cast("long").alias("issued_quote_count"),
        F.sum("accepted_quote_count").cast("long").alias("accepted_quote_count"),
    )


def rep_month_status(dense: DataFrame, goals: DataFrame, reps: DataFrame) -> DataFrame:
    """Rep-month totals with goal flag, repress flag, roster dates and the deduplicated goal."""
    goal_rows = (
        goals.where(F.col("rep_id").isNotNull() & F.col("month_start_date").isNotNull())
        .dropDuplicates(["rep_id", "month_start_date"])
        .select("rep_id", "month_start_date", "goal_amount", F.lit(1).alias("has_monthly_goal_flag"))
    )
    totals = rep_month_totals(dense)
    with_roster = totals.join(roster_dates(reps).withColumn("on_roster", F.lit(True)), "rep_id", "left")
    with_goal = with_roster.join(goal_rows, ["rep_id", "month_start_date"], "left")
    return with_goal.select(
        "rep_id",
        "month_start_date",
        "booked_sales_dollars",
        "last3_max",
        "last12_max",
        "last3_sum",
        "last12_sum",
        "issued_quote_count",
        "accepted_quote_count",
        F.coalesce(F.col("has_monthly_goal_flag"), F.lit(0)).cast("int").alias("has_monthly_goal_flag"),
        repress_flag().alias("termination_repress"),
        F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster"),
        "hire_date",
        "goal_amount",
    )


def rep_month_rollup(status: DataFrame, rule: str = "max") -> DataFrame:
    """Unrepressed rep-months with trailing totals combined by ``rule`` ("max" or "sum")."""
    if rule not in ("max", "sum"):
        raise ValueError(f"trailing rule must be 'max' or 'sum', not {rule!r}")
    return status.where(F.col("termination_repress") == 0).select(
        "rep_id",
        "month_start_date",
        "booked_sales_dollars",
        "has_monthly_goal_flag",
        F.col(f"last3_{rule}").alias("booked_sales_dollars_last3months"),
        F.col(f"last12_{rule}").alias("booked_sales_dollars_last12months"),
    )


def _tier_columns(settings: Settings, rule: str) -> list[F.Column]:
    month = F.col("month_start_date")
    hire = F.col("hire_date")
    return [
        TR.budget_tier(month, hire, F.col("has_monthly_goal_flag"), F.col("goal_amount"),
                       F.col("booked_sales_dollars"), settings).alias("budget_tier"),
        TR.three_month_tier(month, hire, F.col(f"last3_{rule}"), settings).alias("three_month_booked_tier"),
        TR.twelve_month_tier(month, hire, F.col(f"last12_{rule}"), settings).alias("twelve_month_booked_tier"),
    ]


def rep_month_tiers(status: DataFrame, settings: Settings = DEFAULT, rule: str | None = None) -> DataFrame:
    """The three tiers of each rostered, unrepressed rep-month, with its goal and tenure."""
    rule = rule or settings.trailing_rule
    rows = status.where((F.col("termination_repress") == 0) & F.col("on_roster"))
    return rows.select(
        "rep_id",
        "month_start_date",
        "goal_amount",
        F.datediff(F.col("month_start_date"), F.col("hire_date")).alias("tenure_days"),
        *_tier_columns(settings, rule),
    )


def rep_month_labels(status: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per rep-month: goal flag, repress flag and the tiers, NULL when repressed or not rostered."""
    tiered = (F.col("termination_repress") == 0) & F.col("on_roster")
    labels = [F.when(tiered, c).alias(name) for c, name in zip(_tier_columns(settings, settings.trailing_rule), TIER_COLUMNS)]
    return status.select("rep_id", "month_start_date", "has_monthly_goal_flag", "termination_repress", *labels)


def tiered_monthly_fact(dense: DataFrame, goals: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The 27-column monthly fact: dense measures and windows, goal flag, repress flag and tiers.

    Repress is decided before tiering, and tiers are copied to every unrepressed row of a rostered
    rep-month. One left join on (rep, month) attaches everything: the rep-month side has one row per
    rep and month, which Spark broadcasts when its measured size allows and otherwise joins by
    shuffling both sides on those two keys (with AQE splitting a skewed rep's partition).
    """
    labels = rep_month_labels(rep_month_status(dense, goals, reps), settings)
    joined = dense.join(labels, ["rep_id", "month_start_date"], "left")
    return finish_tiered(joined, dense.columns)


def tiered_fact_of_series(series: DataFrame, goals: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """As ``tiered_monthly_fact``, from the rows of ``timeseries.series_periods``.

    The labels of a rep are joined to its series as one list, before these become a row for every month, so the dense
    rows are made in their final form and never shuffled.
    """
    months = month_list(settings)
    rated = timeseries.dense_from_series(series, timeseries.MONTH, months, measures=RATED_MEASURES)
    labels = rep_month_labels(rep_month_status(rated, goals, reps), settings)
    absent = {"has_monthly_goal_flag": F.lit(0), "termination_repress": F.lit(0), **{t: F.lit(None).cast("string") for t in TIER_COLUMNS}}
    labelled = timeseries.with_rep_months(series, labels, settings, "_labels", **absent)
    dense = timeseries.dense_from_series(labelled, timeseries.MONTH, months, listed=["_labels"])
    return dense.select(*[c for c in dense.columns if c != "_labels"], "_labels.*")


def finish_tiered(joined: DataFrame, dense_columns: list[str]) -> DataFrame:
    """Column order and defaults of the tiered fact after the rep-month join."""
    return joined.select(
        *dense_columns,
        F.coalesce(F.col("has_monthly_goal_flag"), F.lit(0)).cast("int").alias("has_monthly_goal_flag"),
        F.coalesce(F.col("termination_repress"), F.lit(0)).cast("int").alias("termination_repress"),
        *TIER_COLUMNS,
    )
