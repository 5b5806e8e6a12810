from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from salesgrid.schemas import RAW_SCHEMAS
from salesgrid.sources.tables import Inputs


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesgrid-tests-"))
    yield session


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


REP = 100
BRANCH = 1001
CUSTOMER = 500
PROJECT = 1


def quote(quote_id, issued, accepted=None, amount=100, margin=10, rep=REP, branch=BRANCH, op_branch=BRANCH,
          project=PROJECT, customer=CUSTOMER, extracted=None):
    """One made-up quote snapshot row for tests."""
    issued_d = d(issued) if isinstance(issued, str) else issued
    accepted_d = d(accepted) if isinstance(accepted, str) else accepted
    when = ts(extracted) if isinstance(extracted, str) else extracted or datetime(2027, 1, 1)
    return (quote_id, rep, branch, op_branch, project, customer, issued_d, accepted_d, money(amount), money(margin), when)


def line(line_id, booked, revenue=100, margin=10, cost=90, rep=REP, branch=BRANCH, op_branch=BRANCH,
         project=PROJECT, customer=CUSTOMER, extracted=None):
    """One made-up booked order line version for tests."""
    booked_d = d(booked) if isinstance(booked, str) else booked
    when = ts(extracted) if isinstance(extracted, str) else extracted or datetime(2027, 1, 1)
    return (line_id, rep, branch, op_branch, project, customer, booked_d, money(revenue), money(cost), money(margin), when)


def rep(rep_id=REP, name="Test Rep", family="Outside Sales", branch=BRANCH, hired="2020-01-01", terminated=None):
    """One made-up roster row for tests."""
    return (rep_id, name, family, branch, d(hired) if hired else None, d(terminated) if terminated else None)


def goal(month, amount, rep_id=REP):
    return (rep_id, d(month), money(amount))


def make_inputs(spark, quotes=(), lines=(), goals=(), reps=None, branches=None, customers=None, project_types=None) -> Inputs:
    """Raw tables built from small made-up rows, with a default roster and dimensions."""
    reps = [rep()] if reps is None else reps
    branches = [(BRANCH, "Test Branch", "North"), (1002, "Other Branch", "South")] if branches is None else branches
    customers = [(CUSTOMER, "Test Customer", "Builder"), (501, "Other Customer", "Builder")] if customers is None else customers
    project_types = [(PROJECT, "Tract Single-Family", "Tract/Production"), (2, "Custom Home", "Custom")] if project_types is None else project_types

    def frame(table, rows):
        return spark.createDataFrame(list(rows), RAW_SCHEMAS[table])

    return Inputs(
        branches=frame("dim_branch", branches),
        reps=frame("dim_sales_rep", reps),
        customers=frame("dim_customer_account", customers),
        project_types=frame("dim_project_type", project_types),
        quotes=frame("fact_quote_events", quotes),
        lines=frame("fact_booked_sales_lines", lines),
        goals=frame("fact_rep_goals", goals),
    )
