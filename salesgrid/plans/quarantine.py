"""Quarantine: split current facts into clean rows and rows held back with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators.quality import quarantine_reasons
from salesgrid.plans.store import StoredTables


def quarantine(
    spark: SparkSession, quotes_now: DataFrame, lines_now: DataFrame, customers: DataFrame, project_types: DataFrame, root: str
) -> DataFrame:
    """Write clean and quarantined current rows of both facts, then count rows per reason.

    Each fact is labelled once and stored in a part for each reason, so the clean and quarantined
    sets are one pass and together always equal the current rows. Counts are read back from
    what was written.
    """
    tables = StoredTables(spark, root)
    counts = []
    for name, current, kind in (("fact_quote_events", quotes_now, "quote"), ("fact_booked_sales_lines", lines_now, "line")):
        written = tables.write(name, quarantine_reasons(current, kind, customers, project_types), F.col("reason"))
        counts.append(written.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "reason", "row_count"))
    tables.publish()
    return counts[0].unionByName(counts[1])

