"""Selections, branches of record, conversion and the high-focus forecast on small made-up rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
from conftest import d, line, make_inputs, quote
from salesgrid.operators import attribution, focus_model
from salesgrid.operators.selections import Selection, segment_measures
from salesgrid.operators.versions import current_lines, current_quotes
from salesgrid.plans.model import SalesModel


def test_measures_under_selections(spark):
    lines = [line(1, "2025-03-03", revenue=100, margin=20), line(2, "2025-04-03", revenue=50, margin=10, rep=7, branch=1002),
             line(3, "2025-04-04", revenue=30, margin=3, customer=999)]
    quotes = [quote(1, "2025-03-03"), quote(2, "2025-03-04", accepted="2025-04-04"), quote(3, "2025-04-04", rep=7, branch=1002)]
    model = SalesModel(spark, make_inputs(spark, quotes=quotes, lines=lines))
    fact = model.totals("home_branch_id", "rep_id", "customer_id")
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    chosen = [Selection("one", (march,)), Selection("two", (march, april)), Selection("rep", (april,), (1002,), (7, 100)), Selection("none", (april,), (1002,), (100,))]
    found = {(r.selection, r.customer_segment): tuple(r)[2:] for r in segment_measures(fact, model.inputs.customers, chosen).collect()}
    assert found == {
        ("one", "Builder"): (Decimal("100.00"), 0.0, 0.2, 2 / (2 * 21)), ("one", None): (Decimal("0.00"), 0.0, 0.0, 0.0),
        ("two", "Builder"): (None, 1 / 3, 0.2, 3 / (2 * 43)), ("two", None): (None, 0.0, 0.1, 0.0),
        ("rep", "Builder"): (Decimal("50.00"), 0.0, 0.2, 1 / 22),
    }


def test_bookings_go_to_the_branch_in_effect(spark):
    lines = current_lines(make_inputs(spark, lines=[
        line(1, "2025-03-31", revenue=1), line(2, "2025-04-01", revenue=10), line(3, "2025-04-20", revenue=100),
        line(4, "2024-12-31", revenue=1000), line(5, "2025-04-20", revenue=None, rep=None, branch=None)]).lines)
    history = spark.createDataFrame([(100, d("2025-04-01"), 2), (100, d("2025-04-01"), 2), (100, d("2025-04-15"), None)], "rep_id bigint, effective_from date, home_branch_id bigint")
    found = {(r.month_start_date.month, r.home_branch_id): (int(r.booked_of_record), int(r.booked_as_stamped))
             for r in attribution.booked_by_branch_of_record(lines, history).collect()}
    assert found == {(3, 1001): (1, 1), (4, 2): (10, 0), (4, None): (100, 0), (4, 1001): (0, 110)}


def test_a_line_of_two_quotes_counts_once_for_each_branch(spark):
    inputs = make_inputs(spark, quotes=[quote(1, "2025-03-01", accepted="2025-03-02"), quote(2, "2025-03-09"), quote(3, "2025-03-09", branch=1002),
                                        quote(4, "2025-03-09", accepted="2025-03-20"), quote(5, "2025-03-09", branch=None)],
                         lines=[line(1, "2025-05-01", revenue=100), line(2, "2025-05-01", revenue=7)])
    links = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 3), (2, 2), (9, 4), (2, 99)], "order_line_id bigint, quote_id bigint")
    found = attribution.quote_to_booking_conversion(current_quotes(inputs.quotes), current_lines(inputs.lines), links).collect()
    assert {r.home_branch_id: tuple(r)[2:] for r in found} == {
        1001: (3, 2, 2, 1, 2 / 3, Decimal("107.00")), 1002: (1, 0, 1, 0, 1.0, Decimal("100.00")), None: (1, 0, 0, 0, 0.0, Decimal("0.00"))}


def test_features_rest_on_rows_known_at_the_start_of_the_month(spark):
    versions = [line(1, "2025-03-05", revenue=100, extracted="2025-03-06 02:00:00"), line(1, "2025-03-05", revenue=40, extracted="2025-05-02 02:00:00"),
                line(2, "2025-03-31", revenue=7, extracted="2025-04-01 00:00:00")]
    found = focus_model.known_activity(make_inputs(spark, lines=[*versions, versions[0]]).lines, "order_line_id", "booked_date", "revenue_amt", "booked")
    months = {r.month_start_date: (r.booked_1, r.booked_3, r.booked_12) for r in found.collect()}
    assert len(months) == 12
    assert [months[date(2025, m, 1)] for m in (4, 5, 6, 7)] == [(100, 100, 100), (0, 107, 107), (0, 47, 47), (0, 0, 47)]
