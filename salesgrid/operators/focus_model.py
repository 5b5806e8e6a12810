"""Which reps will end a month in the high-focus tier, predicted as the month starts.

Features rest on what was known at that moment: log rows extracted before the month's first day, the goal of the
month, and the rep's tenure, job family and branch. Each log is read once for all months. A version of a line or
quote counts from the first month start after its extract, and takes away the version before it from then on; these
signed amounts are summed per rep, month of activity and month start before any month looks back at them.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.config import TIER_EXCEEDING, TIER_HIGH_FOCUS, TIER_LOW_FOCUS, TIER_MEDIUM_FOCUS

FIRST_SCORED = date(2026, 1, 1)
SCORED_TIERS = (TIER_HIGH_FOCUS, TIER_MEDIUM_FOCUS, TIER_LOW_FOCUS, TIER_EXCEEDING)
WINDOWS = (1, 3, 12)


def known_activity(log: DataFrame, id_col: str, day: str, amount: str, name: str) -> DataFrame:
    """Per rep and month start, ``amount`` of the last 1, 3 and 12 months as it was known then."""
    versions = log.select(id_col, "rep_id", F.trunc(day, "month").alias("active"), F.coalesce(amount, F.lit(0)).cast("double").alias("amount"), "extracted_at")
    versions = versions.dropDuplicates([id_col, "extracted_at"])
    before = F.lag(F.struct("rep_id", "active", "amount")).over(Window.partitionBy(id_col).orderBy("extracted_at"))
    now = F.struct("rep_id", "active", "amount")
    signed = versions.select(F.add_months(F.trunc("extracted_at", "month"), 1).alias("known"), now.alias("now"), before.alias("before")).select(
        "known", F.inline(F.array(now_or(F.col("now"), 1), now_or(F.col("before"), -1))))
    sums = signed.where("rep_id is not null and active is not null").groupBy("rep_id", "active", "known").agg(F.sum("amount").alias("amount"))
    # an activity month is looked back at by the next twelve month starts, from the first one that knows of it
    first, last = F.greatest(F.add_months("active", 1), F.col("known")), F.add_months("active", max(WINDOWS))
    seen = sums.where(first <= last).select("rep_id", "active", "amount", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month_start_date"))
    return seen.groupBy("rep_id", "month_start_date").agg(*[
        F.sum(F.when(F.col("active") >= F.add_months("month_start_date", -n), F.col("amount")).otherwise(0.0)).alias(f"{name}_{n}") for n in WINDOWS])


def now_or(version, sign: int):
    """A version's rep, month and signed amount; all NULL for no version."""
    return F.struct(version["rep_id"].alias("rep_id"), version["active"].alias("active"), (version["amount"] * sign).alias("amount"))


def focus_features(quotes: DataFrame, lines: DataFrame, tiers: DataFrame, reps: DataFrame) -> DataFrame:
    """One row per rep-month in one of the four goal tiers, with the label and what was known as it started."""
    months = tiers.where(F.col("budget_tier").isin(*SCORED_TIERS)).select(
        "rep_id", "month_start_date", (F.col("budget_tier") == TIER_HIGH_FOCUS).cast("double").alias("label"), F.col("goal_amount").cast("double").alias("goal"),
        F.coalesce(F.col("tenure_days"), F.lit(0)).cast("double").alias("tenure"))
    roster = reps.select("rep_id", F.coalesce("job_family_grouping", F.lit("none")).alias("family"), F.coalesce(F.col("home_branch_id").cast("string"), F.lit("none")).alias("branch"))
    joined = months.join(known_activity(lines, "order_line_id", "booked_date", "revenue_amt", "booked"), ["rep_id", "month_start_date"], "left").join(
        known_activity(quotes, "quote_id", "issued_date", "quote_amount", "quoted"), ["rep_id", "month_start_date"], "left").join(roster, "rep_id", "left")
    ratios = []
    for name in ("booked", "quoted"):
        for n in WINDOWS:
            ratio = F.coalesce(F.try_divide(F.col(f"{name}_{n}"), F.col("goal") * n), F.lit(0.0))
            ratios.append(F.log1p(F.greatest(ratio, F.lit(0.0))).alias(f"{name}_ratio_{n}"))
    return joined.select("rep_id", "month_start_date", "label", F.log1p(F.greatest("goal", F.lit(0.0))).alias("log_goal"),
                         F.log1p(F.greatest("tenure", F.lit(0.0))).alias("log_tenure"), *ratios,
                         F.coalesce("family", F.lit("none")).alias("family"), F.coalesce("branch", F.lit("none")).alias("branch"))


def predict_high_focus(features: DataFrame, first_scored: date = FIRST_SCORED) -> DataFrame:
    """Probability of the high-focus tier for every rep-month from ``first_scored`` on, learned from those before it.

    If all earlier rep-months have one label, or there are none, every probability is their share of high focus.
    """
    past, scored = features.where(F.col("month_start_date") < F.lit(first_scored)), features.where(F.col("month_start_date") >= F.lit(first_scored))
    rows, ones = past.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, rows):
        return scored.select("rep_id", "month_start_date", F.lit(ones / rows if rows else 0.5).alias("high_focus_probability"))
    numbers = [c for c in features.columns if c.startswith(("log_", "booked_", "quoted_"))]
    stages = [
        StringIndexer(inputCols=["family", "branch"], outputCols=["family_i", "branch_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["family_i", "branch_i"], outputCols=["family_v", "branch_v"]),
        VectorAssembler(inputCols=[*numbers, "family_v", "branch_v"], outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(past)
    return model.transform(scored).select("rep_id", "month_start_date", vector_to_array("probability")[1].alias("high_focus_probability"))
