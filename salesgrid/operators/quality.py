"""Data-quality jobs: the declared constraints of the raw tables, checked as Spark aggregations.

Each check is a grouped aggregation (two-phase, so repeated values combine before the shuffle) or
an anti join of the distinct child values against the parent keys, never a row-by-row scan on the
driver. Only the fixed-size dimensions are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgrid.config import KEYS
from salesgrid.schemas import FOREIGN_KEYS, MAX_LENGTHS, NULLABLE_COLUMNS, PRIMARY_KEYS, RAW_SCHEMAS
from salesgrid.sources.tables import Inputs

# Dimensions with a fixed number of rows, safe to broadcast whatever the scale.
FIXED_SIZE_TABLES = frozenset({"dim_branch", "dim_project_type", "dim_holiday", "branch_access"})


def tables_of(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "dim_branch": inputs.branches,
        "dim_sales_rep": inputs.reps,
        "dim_customer_account": inputs.customers,
        "dim_project_type": inputs.project_types,
        "fact_quote_events": inputs.quotes,
        "fact_booked_sales_lines": inputs.lines,
        "fact_rep_goals": inputs.goals,
    }


def key_text(df: DataFrame, cols: tuple[str, ...]) -> Column:
    """Key parts joined with '|': integers in decimal, dates yyyy-MM-dd, timestamps with
    microseconds in UTC, and NULL as the text 'NULL'."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampType):
            text = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(dtype, T.DateType):
            text = F.date_format(F.col(c), "yyyy-MM-dd")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("NULL")))
    return F.concat_ws("|", *parts)


def primary_key_violations(name: str, df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, and keys with a NULL part, with their row counts."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    flagged = counts.select(
        F.lit(name).alias("table_name"),
        key_text(df, cols).alias("key_text"),
        F.when(any_null, F.lit("null")).when(F.col("row_count") > 1, F.lit("duplicate")).alias("reason"),
        F.col("row_count").cast("long").alias("row_count"),
    )
    return flagged.where(F.col("reason").isNotNull())


def check_primary_keys(inputs: Inputs) -> DataFrame:
    tables = tables_of(inputs)
    parts = [primary_key_violations(name, tables[name], cols) for name, cols in PRIMARY_KEYS.items()]
    return _union_all(parts)


def check_foreign_keys(inputs: Inputs) -> DataFrame:
    """Non-NULL child values that match no parent row, with the number of child rows carrying each."""
    tables = tables_of(inputs)
    parts = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        values = (
            tables[child].where(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("orphan_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        )
        keys = tables[parent].select(F.col(parent_col).alias("orphan_value")).where(F.col("orphan_value").isNotNull())
        if parent in FIXED_SIZE_TABLES:
            keys = F.broadcast(keys)
        orphans = values.join(keys, "orphan_value", "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(child_col).alias("child_column"),
            F.col("orphan_value").cast("long").alias("orphan_value"), "row_count",
        ))
    return _union_all(parts)


def column_rules(name: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violation test) for one raw table: NOT NULL and maximum lengths."""
    rules = []
    for field in RAW_SCHEMAS[name].fields:
        if (name, field.name) not in NULLABLE_COLUMNS:
            rules.append((field.name, "not_null", F.col(field.name).isNull()))
        limit = MAX_LENGTHS.get(field.name)
        if limit is not None:
            rules.append((field.name, f"max_length_{limit}", F.length(F.col(field.name)) > limit))
    return rules


def check_column_rules(inputs: Inputs) -> DataFrame:
    """One row per table, column and rule with the number of violating rows (zero included).

    Each table is scanned once: every rule is one ``count_if`` in a single global aggregation.
    """
    tables = tables_of(inputs)
    parts = []
    for name in RAW_SCHEMAS:
        rules = column_rules(name)
        counts = tables[name].agg(*[F.count_if(test).alias(f"r{i}") for i, (_, _, test) in enumerate(rules)])
        rows = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").cast("long").alias("violation_count"))
            for i, (col, rule, _) in enumerate(rules)
        ])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return _union_all(parts)


def quarantine_reasons(current: DataFrame, kind: str, customers: DataFrame, project_types: DataFrame) -> DataFrame:
    """Each current row with the first reason that applies, or 'clean'.

    ``kind`` is "quote" or "line". Unknown reps and the house account are not reasons.
    """
    date_col = "issued_date" if kind == "quote" else "booked_date"
    known_customers = customers.select("customer_id", F.lit(True).alias("_known_customer")).where(F.col("customer_id").isNotNull())
    known_types = F.broadcast(
        project_types.select("project_type_id", F.lit(True).alias("_known_type")).where(F.col("project_type_id").isNotNull())
    )
    joined = current.join(known_customers, "customer_id", "left").join(known_types, "project_type_id", "left")
    null_key = F.lit(False)
    for k in KEYS:
        null_key = null_key | F.col(k).isNull()
    reason = (
        F.when(F.col(date_col).isNull(), F.lit("null_date"))
        .when(null_key, F.lit("null_key"))
        .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("_known_type").isNull(), F.lit("unknown_project_type"))
    )
    if kind == "quote":
        reason = reason.when(F.col("accepted_date") < F.col("issued_date"), F.lit("accepted_before_issued"))
    reason = reason.otherwise(F.lit("clean"))
    return joined.select(*current.columns, reason.alias("reason"))


def duplicate_report(name: str, df: DataFrame, id_cols: tuple[str, ...]) -> DataFrame:
    """Total rows, exact repeats, distinct ids and ids with several distinct rows, for one log."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows"))
    return per_id.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0)).cast("long").alias("exact_repeat_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("multi_version_ids"),
    )


def duplicate_event_report(inputs: Inputs) -> DataFrame:
    return _union_all([
        duplicate_report("fact_quote_events", inputs.quotes, ("quote_id",)),
        duplicate_report("fact_booked_sales_lines", inputs.lines, ("order_line_id",)),
        duplicate_report("fact_rep_goals", inputs.goals, ("rep_id", "month_start_date")),
    ])


def extract_lateness(inputs: Inputs, late_after_days: int = 2) -> DataFrame:
    """Rows landed per source and UTC extract day, how many were late, and the largest lag."""
    quotes = inputs.quotes.select(
        F.lit("fact_quote_events").alias("table_name"),
        F.to_date("extracted_at").alias("extract_date"),
        F.coalesce("accepted_date", "issued_date").alias("event_date"),
    )
    lines = inputs.lines.select(
        F.lit("fact_booked_sales_lines").alias("table_name"),
        F.to_date("extracted_at").alias("extract_date"),
        F.col("booked_date").alias("event_date"),
    )
    lag = F.datediff("extract_date", "event_date")
    return quotes.unionByName(lines).groupBy("table_name", "extract_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows_landed"),
        F.count_if(lag > late_after_days).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
