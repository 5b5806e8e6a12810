"""Stored-state jobs: merges are order-free and idempotent, incremental runs equal a full rebuild and write only what
they change, and published tables switch together."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest
from conftest import  line, make_inputs, quote
from salesgrid.operators.versions import latest_versions, merge_versions
from salesgrid.operators import kpis
from salesgrid.operators.calendar import month_list
from salesgrid.plans.model import SalesModel


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def log_rows():
    """Made-up quote snapshots: a revision, an acceptance, an exact repeat and a late row."""
    return [
        quote(1, "2025-03-10", amount=100, extracted="2025-03-11 02:00:00"),
        quote(1, "2025-03-10", accepted="2025-04-02", amount=120, extracted="2025-04-03 02:00:00"),
        quote(2, "2025-03-12", amount=50, extracted="2025-03-13 02:00:00"),
        quote(2, "2025-03-12", amount=50, extracted="2025-03-13 02:00:00"),
        quote(3, "2025-01-05", amount=70, extracted="2025-04-20 02:00:00"),
        quote(4, "2025-02-01", amount=None, customer=None, extracted="2025-02-02 02:00:00"),
    ]


def test_merge_is_order_free_and_idempotent(spark):
    log = make_inputs(spark, quotes=log_rows()).quotes
    early = log.where("extracted_at < '2025-03-20'")
    late = log.where("extracted_at >= '2025-03-20'")
    forward = merge_versions(latest_versions(early, "quote_id"), late, "quote_id")
    backward = merge_versions(latest_versions(late, "quote_id"), early, "quote_id")
    replayed = merge_versions(forward, late, "quote_id")
    whole = latest_versions(log, "quote_id")
    assert same_rows(forward, whole) and same_rows(backward, whole) and same_rows(replayed, whole)
    assert whole.count() == 4


def booked_rows():
    """Made-up order lines: a credit, a correction that moves a line to another month, and one without a rep."""
    return [
        line(10, "2025-03-10", revenue=5, extracted="2025-03-11 02:00:00"),
        line(10, "2025-03-10", revenue=-5, extracted="2025-04-11 02:00:00"),
        line(11, "2025-01-31", revenue=9, rep=None, extracted="2025-04-01 02:00:00"),
        line(12, "2025-06-01", revenue=None, project=7, extracted="2025-06-02 02:00:00"),
        line(12, "2025-08-01", revenue=8, project=8, extracted="2025-08-02 02:00:00"),
    ]


def nights(*days: str):
    """First and last extract date of each batch; the first batch takes all before it."""
    dates = [date.fromisoformat(d) for d in days]
    return list(zip([None, *dates], dates))


def until(log, day):
    return log.where(f"extracted_at < timestamp '{day}' + interval 1 day")


def test_reports_list_unknown_groups_last(spark):
    types = [(1, "Tract", "Tract/Production"), (2, "Other", None), (3, "Custom", "Custom")]
    quotes = [quote(i, "2025-03-10", project=i) for i in (1, 2, 3)]
    inputs = make_inputs(spark, quotes=quotes, project_types=types)
    model = SalesModel(spark, inputs)
    mix = kpis.building_type_mix(model.totals("project_type_id", quote_money=True), inputs.project_types).collect()
    assert [r.building_type for r in mix[:3]] == ["Custom", "Tract/Production", None]
