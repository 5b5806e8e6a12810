"""Probability that a quote is accepted within 60 days of issue, learned with Spark ML.

Label: accepted 0 to 60 days after issue. The model is a regularised logistic regression over what is known
on the issue date: log amount, margin share, issue month, project type, home branch, customer segment and
job family (one-hot), and the rep's record. Later snapshots may revise a quote because it was accepted, so
these columns come from its first snapshot; only the dates are the latest ones. The rep's record counts
outcomes that were settled before the quote was issued, never its own.

Training and scoring are distributed Spark ML stages; nothing is collected to the driver except
the fitted coefficients.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 60
CATEGORICAL = ("project_type", "branch", "segment", "family")
PRIOR_WEIGHT = 20.0


def acceptance_label(horizon_days: int = HORIZON_DAYS):
    lag = F.datediff("accepted_date", "issued_date")
    return F.when(F.col("accepted_date").isNotNull() & lag.between(0, horizon_days), 1.0).otherwise(0.0)


def quotes_as_issued(log: DataFrame) -> DataFrame:
    """One row per quote: its first snapshot, with the issue and acceptance dates of its latest one."""
    dates = ["issued_date", "accepted_date"]
    known = [c for c in log.columns if c not in ("quote_id", "extracted_at", *dates)]
    return log.groupBy("quote_id").agg(
        F.min_by(F.struct(*known), "extracted_at").alias("_first"), F.max_by(F.struct(*dates), "extracted_at").alias("_latest")
    ).select("quote_id", "_first.*", "_latest.*")


def quote_features(quotes: DataFrame, customers: DataFrame, reps: DataFrame) -> DataFrame:
    """One row per quote with the label and the raw feature columns."""
    segment = customers.select("customer_id", F.lower(F.trim("customer_segment")).alias("segment"))
    family = reps.select("rep_id", F.lower(F.trim("job_family_grouping")).alias("family"))
    amount = F.coalesce(F.col("quote_amount"), F.lit(0)).cast("double")
    return quotes.join(segment, "customer_id", "left").join(family, "rep_id", "left").select(
        "quote_id",
        "rep_id",
        "issued_date",
        acceptance_label().alias("label"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.try_divide(F.col("quote_direct_margin"), F.col("quote_amount")), F.lit(0)).cast("double").alias("margin_share"),
        F.coalesce(F.month("issued_date"), F.lit(0)).cast("double").alias("issue_month"),
        F.coalesce(F.col("project_type_id"), F.lit(-1)).cast("string").alias("project_type"),
        F.coalesce(F.col("home_branch_id"), F.lit(-1)).cast("string").alias("branch"),
        F.coalesce(F.col("segment"), F.lit("none")).alias("segment"),
        F.coalesce(F.col("family"), F.lit("none")).alias("family"),
    )


def with_rep_record(features: DataFrame) -> DataFrame:
    """Add ``rep_record``: the rep's settled acceptances above the company's share, per quote and smoothed.

    Outcomes count from the day after their 60 days are over. The windows run over one row per day, for
    each rep and for the company.
    """
    counts = [F.sum("label").alias("accepted"), F.count(F.lit(1)).alias("issued")]
    per_rep = features.where("issued_date IS NOT NULL").groupBy("rep_id", "issued_date").agg(*counts)
    per_day = per_rep.groupBy("issued_date").agg(F.sum("accepted").alias("accepted"), F.sum("issued").alias("issued"))

    def settled(count: str, group: Column) -> Column:
        earlier = Window.partitionBy(group).orderBy(F.unix_date("issued_date")).rangeBetween(Window.unboundedPreceding, -HORIZON_DAYS - 1)
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    share = F.try_divide(settled("accepted", F.lit(0)), settled("issued", F.lit(0)))
    company = per_day.select("issued_date", F.coalesce(share, F.lit(0.0)).alias("_share"))
    record = per_rep.select("rep_id", "issued_date", settled("accepted", F.col("rep_id")).alias("_accepted"), settled("issued", F.col("rep_id")).alias("_issued"))
    above = (F.col("_accepted") - F.col("_issued") * F.col("_share")) / (F.col("_issued") + F.lit(PRIOR_WEIGHT))
    records = record.join(company, "issued_date").select("rep_id", "issued_date", above.alias("_above"))
    return features.join(records, ["rep_id", "issued_date"], "left").withColumn("rep_record", F.coalesce("_above", F.lit(0.0))).drop("_above")


def predict_quote_acceptance(
    quotes_log: DataFrame, customers: DataFrame, reps: DataFrame,
    train_from: date = date(2025, 1, 1), train_to: date = date(2025, 9, 30),
    score_from: date = date(2025, 10, 1), score_to: date = date(2025, 12, 31),
) -> DataFrame:
    """Fit on quotes issued in the training window and score quotes issued in the scoring window."""
    issued = F.col("issued_date")
    features = with_rep_record(quote_features(quotes_as_issued(quotes_log), customers, reps).where(issued <= F.lit(score_to)))
    train = features.where(issued.between(F.lit(train_from), F.lit(train_to))).persist()
    score = features.where(issued.between(F.lit(score_from), F.lit(score_to)))

    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "margin_share", "issue_month", "rep_record", *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features",
    )
    model = Pipeline(stages=[indexer, encoder, assembler,
                             LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)]).fit(train)
    train.unpersist()
    return model.transform(score).select(
        "quote_id", vector_to_array("probability")[1].cast("double").alias("acceptance_probability")
    )
