"""Jobs without a plain-SQL statement: approximations against exact answers, the model against
held-out labels, the CSV load as an exact round trip, and tier runs against a brute-force count."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from conftest import data_dir

from salesgrid import queries as Q
from salesgrid.operators.acceptance_model import acceptance_label
from salesgrid.schemas import RAW_SCHEMAS
from salesgrid.session import new_work_dir
from salesgrid.sources.csv_files import load_csv_tables, write_csv_table
from pyspark.sql import functions as F


def test_approx_distinct_customers_within_bounds(spark):
    folder = data_dir("odd")
    m = Q._model(spark, folder)
    approx = {(r[0], r[1]): r[2] for r in Q.approx_distinct_customers(spark, folder).collect()}
    lines = m.lines_now.where(F.col("booked_date").between("2025-01-01", "2026-03-31") & F.col("rep_id").isNotNull())
    exact = lines.groupBy("rep_id", F.trunc("booked_date", "month")).agg(F.count_distinct("customer_id")).collect()
    assert len(exact) == len(approx)
    for rep_id, month, n in exact:
        est = approx[(rep_id, month)]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (rep_id, month, n, est)


def test_approx_quantiles_rank_within_one_percent(spark):
    folder = data_dir("odd")
    m = Q._model(spark, folder)
    rows = m.quotes_now.where(F.col("issued_date").between("2025-01-01", "2026-03-31") & F.col("quote_amount").isNotNull())
    amounts = {}
    for r in rows.select("project_type_id", "quote_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in Q.approx_quote_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r["project_type_id"]])
        n = len(values)
        assert r["quote_count"] == n
        assert r["p50_amount"] <= r["p90_amount"] <= r["p99_amount"]
        for q, v in ((0.5, r["p50_amount"]), (0.9, r["p90_amount"]), (0.99, r["p99_amount"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (q, n)


def test_acceptance_model_beats_chance_on_held_out_quarter(spark):
    folder = data_dir("sf0.01")
    scored = Q.predict_quote_acceptance(spark, folder)
    labels = Q._model(spark, folder).quotes_now.select("quote_id", acceptance_label().alias("label"))
    rows = scored.join(labels, "quote_id").toPandas()
    ranks = rows["acceptance_probability"].rank(method="average")
    pos = rows["label"] == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.62
    assert abs(rows["acceptance_probability"].mean() - rows["label"].mean()) <= 0.08
    assert rows["acceptance_probability"].between(0, 1).all()


def test_csv_load_fails_on_a_malformed_field(spark):
    root = new_work_dir(spark, f"test-csv-bad-{uuid.uuid4().hex[:6]}")
    # Made-up file with a text value in an integer column.
    good = spark.createDataFrame([(1, "A", "North")], RAW_SCHEMAS["dim_branch"])
    write_csv_table(good.coalesce(1), f"{root}/csv/dim_branch.csv")
    bad = spark.createDataFrame([("one", "B", "South")], "branch_id string, branch_name string, region string")
    bad.coalesce(1).write.mode("append").option("header", "true").csv(f"{root}/csv/dim_branch.csv")
    with pytest.raises(Exception):
        load_csv_tables(spark, f"{root}/csv", f"{root}/typed", tables=("dim_branch",)).collect()


def test_tier_streaks_and_transitions_match_brute_force(spark):
    folder = data_dir("sf0.01")
    m = Q._model(spark, folder)
    months = sorted({r[0] for r in m.labels.select("month_start_date").distinct().collect()})
    tiers = {}
    for r in m.labels.where("rep_id is not null").select("rep_id", "month_start_date", "budget_tier").collect():
        tiers[(r[0], r[1])] = r[2]
    reps = {k[0] for k in tiers}
    expected_streaks = {}
    for rep_id in reps:
        n = 0
        for month in reversed(months):
            if tiers.get((rep_id, month)) == "2-High Focus":
                n += 1
            else:
                break
        if n:
            expected_streaks[rep_id] = (n, months[len(months) - n])
    got = {r[0]: (r[1], r[2]) for r in Q.tier_streaks(spark, folder).collect()}
    assert got == expected_streaks

    expected_moves = {}
    for rep_id in reps:
        for prev, cur in zip(months, months[1:]):
            a, b = tiers.get((rep_id, prev)), tiers.get((rep_id, cur))
            if a is not None and b is not None:
                expected_moves[(cur, a, b)] = expected_moves.get((cur, a, b), 0) + 1
    moves = {(r[0], r[1], r[2]): r[3] for r in Q.tier_transitions(spark, folder).collect()}
    assert moves == expected_moves


def test_drill_through_card_agrees_with_its_measures(spark):
    folder = data_dir("sf0.001")
    card = Q.measure_drill_through_booked(spark, folder)
    monthly = {(r[0], r[1]): r[2] for r in Q.measure_booked_dollars(spark, folder).where("month_start_date is not null").collect()}
    for r in card.where("origin_page = 'Monthly'").collect():
        expected = monthly[(r["home_branch_id"], r["period_start"])]
        assert (r["value"] is None and expected is None) or abs(r["value"] - float(expected)) < 1e-6
    assert card.where("origin_page = 'Daily' and value is not null").count() == 0
    weekly = Q.booked_weekly_per_day(spark, folder).count()
    assert card.where("origin_page = 'Weekly'").count() == weekly
