"""Declared schemas of the raw inputs and of the facts the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
FACT_MONEY = T.DecimalType(14, 2)
TOTAL_MONEY = T.DecimalType(24, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_branch": _schema(("branch_id", ID), ("branch_name", T.StringType()), ("region", T.StringType())),
    "dim_sales_rep": _schema(
        ("rep_id", ID),
        ("rep_name", T.StringType()),
        ("job_family_grouping", T.StringType()),
        ("home_branch_id", ID),
        ("hire_date", T.DateType()),
        ("termination_date", T.DateType()),
    ),
    "dim_customer_account": _schema(
        ("customer_id", ID), ("customer_name", T.StringType()), ("customer_segment", T.StringType())
    ),
    "dim_project_type": _schema(
        ("project_type_id", ID), ("project_type", T.StringType()), ("building_type", T.StringType())
    ),
    "fact_quote_events": _schema(
        ("quote_id", ID),
        ("rep_id", ID),
        ("home_branch_id", ID),
        ("operational_branch_id", ID),
        ("project_type_id", ID),
        ("customer_id", ID),
        ("issued_date", T.DateType()),
        ("accepted_date", T.DateType()),
        ("quote_amount", MONEY),
        ("quote_direct_margin", MONEY),
        ("extracted_at", T.TimestampType()),
    ),
    "fact_booked_sales_lines": _schema(
        ("order_line_id", ID),
        ("rep_id", ID),
        ("home_branch_id", ID),
        ("operational_branch_id", ID),
        ("project_type_id", ID),
        ("customer_id", ID),
        ("booked_date", T.DateType()),
        ("revenue_amt", MONEY),
        ("cost_amt", MONEY),
        ("direct_margin_amt", MONEY),
        ("extracted_at", T.TimestampType()),
    ),
    "fact_rep_goals": _schema(("rep_id", ID), ("month_start_date", T.DateType()), ("goal_amount", MONEY)),
}

# The seven tables a refresh reads, dimensions first.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key of each raw table. Extract logs hold one row per id and extract.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_branch": ("branch_id",),
    "dim_sales_rep": ("rep_id",),
    "dim_customer_account": ("customer_id",),
    "dim_project_type": ("project_type_id",),
    "fact_rep_goals": ("rep_id", "month_start_date"),
    "fact_quote_events": ("quote_id", "extracted_at"),
    "fact_booked_sales_lines": ("order_line_id", "extracted_at"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_sales_rep", "home_branch_id", "dim_branch", "branch_id"),
    ("fact_quote_events", "project_type_id", "dim_project_type", "project_type_id"),
    ("fact_booked_sales_lines", "project_type_id", "dim_project_type", "project_type_id"),
    ("fact_quote_events", "customer_id", "dim_customer_account", "customer_id"),
    ("fact_booked_sales_lines", "customer_id", "dim_customer_account", "customer_id"),
)

# Columns that may be NULL; every other raw column is NOT NULL.
NULLABLE_COLUMNS: frozenset[tuple[str, str]] = frozenset(
    {("dim_sales_rep", "termination_date"), ("fact_quote_events", "accepted_date")}
)

# Maximum text lengths in characters.
MAX_LENGTHS: dict[str, int] = {
    "customer_name": 200,
    "branch_name": 100,
    "rep_name": 100,
    "project_type": 100,
    "region": 50,
    "job_family_grouping": 50,
    "customer_segment": 50,
    "building_type": 50,
}

DAILY_FACT_SCHEMA = _schema(
    ("rep_id", ID),
    ("home_branch_id", ID),
    ("operational_branch_id", ID),
    ("project_type_id", ID),
    ("customer_id", ID),
    ("activity_date", T.DateType()),
    ("issued_quote_count", T.LongType()),
    ("issued_quote_dollars", FACT_MONEY),
    ("issued_quote_direct_margin", FACT_MONEY),
    ("accepted_quote_count", T.LongType()),
    ("booked_sales_count", T.LongType()),
    ("booked_sales_dollars", FACT_MONEY),
    ("booked_sales_direct_margin", FACT_MONEY),
)
