"""What announces a rep's bookings: correlations of monthly measures with later booked dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, MEASURES, TIER_NA, Settings
from salesgrid.operators.kpis import outside_reps

LEADS = (1, 2, 3)


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are known; NULL if either never varies."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    found = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def leading_indicators(tiered: DataFrame, reps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per measure and lead of one to three months: pairs of rep-months and their correlation.

    A later month is looked up by its distance, so a month that a rep has no row for makes no pair.
    """
    counted = tiered.where(F.col("budget_tier") != TIER_NA).join(outside_reps(reps, settings), "rep_id", "left_semi")
    months = counted.groupBy("rep_id", "month_start_date").agg(*[F.sum(m).cast("double").alias(m) for m in MEASURES])
    number = F.year("month_start_date") * 12 + F.month("month_start_date")
    by_rep = Window.partitionBy("rep_id").orderBy("number")
    later = {lead: F.max("booked_sales_dollars").over(by_rep.rangeBetween(lead, lead)).alias(f"later_{lead}") for lead in LEADS}
    pairs = months.withColumn("number", number).select(*MEASURES, *later.values())
    found = [
        F.struct(F.lit(m).alias("indicator"), F.lit(lead).alias("lead_months"), F.count(f"later_{lead}").alias("pair_count"),
                 _correlation(F.col(m), F.col(f"later_{lead}")).alias("correlation"))
        for m in MEASURES for lead in LEADS
    ]
    return pairs.agg(F.array(*found).alias("found")).select(F.inline("found"))
