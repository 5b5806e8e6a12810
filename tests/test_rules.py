"""Hand-computed cases for the business rules, on small made-up rows.

Each case states the expected values worked out by hand from the rules, independently of the code.
The default calendar runs from 2025-01-01 to 2026-03-31.
"""

from __future__ import annotations

import contextlib
import io
from datetime import date
from decimal import Decimal

from conftest import d, goal, line, make_inputs, quote, rep
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT
from salesgrid.operators import calendar as cal
from salesgrid.operators import kpis, measures, tiers, timeseries
from salesgrid.plans.model import SalesModel
from salesgrid.session import PARTITION_BYTES, SCAN_BYTES, fit_shuffles, shuffle_partitions


def model(spark, **tables) -> SalesModel:
    return SalesModel(spark, make_inputs(spark, **tables), DEFAULT)


def by_month(df, col, **filters):
    rows = df
    for k, v in filters.items():
        rows = rows.where(rows[k] == v)
    return {r["month_start_date"]: r[col] for r in rows.select("month_start_date", col).collect()}


def test_calendar_has_455_days_and_325_business_days(spark):
    c = cal.build_calendar(spark, DEFAULT)
    assert c.count() == 455
    assert c.agg({"is_business_day": "sum"}).first()[0] == 325
    first = c.where(c.date == date(2025, 1, 1)).first()
    assert first["day_of_week_num"] == 3
    assert first["week_start_date"] == date(2024, 12, 30)
    assert first["month_end_date"] == date(2025, 1, 31)
    assert first["year_month"] == "2025-01"


def test_gaps_are_dense_with_prior_and_trailing_windows(spark):
    m = model(spark, lines=[line(1, "2025-01-10", revenue=100), line(2, "2025-03-10", revenue=300)])
    monthly = m.monthly
    assert monthly.count() == 15
    prior = by_month(monthly, "booked_sales_dollars_prior_month")
    assert [prior[date(2025, k, 1)] for k in (1, 2, 3, 4)] == [0, 100, 0, 300]
    last3 = by_month(monthly, "booked_sales_dollars_last3months")
    assert [last3[date(2025, k, 1)] for k in range(1, 8)] == [0, 100, 100, 400, 300, 300, 0]
    last12 = by_month(monthly, "booked_sales_dollars_last12months")
    assert [last12[date(2026, k, 1)] for k in (1, 2, 3)] == [400, 300, 300]


def test_trailing_tier_uses_max_over_series_unless_summed(spark):
    lines = [line(1, "2025-01-10", revenue=48000, customer=500), line(2, "2025-01-11", revenue=48000, customer=501)]
    m = model(spark, lines=lines)
    t = tiers.rep_month_tiers(m.status, DEFAULT).where("month_start_date = '2025-02-01'").first()
    assert t["three_month_booked_tier"] == "3-Medium Focus"
    s = tiers.rep_month_tiers(m.status, DEFAULT, rule="sum").where("month_start_date = '2025-02-01'").first()
    assert s["three_month_booked_tier"] == "4-Low Focus"


def test_goal_boundaries_are_exact(spark):
    cases = [(1000, "5"), (999.99, "4"), (750, "4"), (749.99, "3"), (500, "3"), (499.99, "2")]
    reps = [rep(rep_id=200 + i) for i in range(len(cases))]
    lines = [line(10 + i, "2025-06-15", revenue=amount, rep=200 + i) for i, (amount, _) in enumerate(cases)]
    goals = [goal("2025-06-01", 1000, rep_id=200 + i) for i in range(len(cases))]
    goals.append(goal("2025-06-01", 1000000, rep_id=300))
    reps.append(rep(rep_id=300))
    lines.append(line(99, "2025-06-15", revenue=749999.99, rep=300))
    m = model(spark, lines=lines, goals=goals, reps=reps)
    got = {r["rep_id"]: r["budget_tier"][0] for r in tiers.rep_month_tiers(m.status, DEFAULT).where("month_start_date = '2025-06-01'").collect()}
    assert [got[200 + i] for i in range(len(cases))] == [p for _, p in cases]
    assert got[300] == "3"


def test_trailing_boundaries(spark):
    totals = [90000, 89999.99, 45000, 44999.99]
    reps = [rep(rep_id=400 + i) for i in range(len(totals))]
    lines = [line(40 + i, "2025-02-10", revenue=t, rep=400 + i) for i, t in enumerate(totals)]
    m = model(spark, lines=lines, reps=reps)
    got = {r["rep_id"]: r["three_month_booked_tier"][0] for r in tiers.rep_month_tiers(m.status, DEFAULT).where("month_start_date = '2025-03-01'").collect()}
    assert [got[400 + i] for i in range(len(totals))] == ["4", "3", "3", "2"]


def test_odd_goals_flag_and_tier(spark):
    reps = [rep(rep_id=500), rep(rep_id=501), rep(rep_id=502)]
    lines = [line(50 + i, "2025-05-05", revenue=10, rep=500 + i) for i in range(3)]
    goals = [goal("2025-05-01", None, rep_id=501), goal("2025-05-01", 0, rep_id=502)]
    m = model(spark, lines=lines, goals=goals, reps=reps)
    status = {r["rep_id"]: r for r in m.status.where("month_start_date = '2025-05-01'").collect()}
    assert [status[r]["has_monthly_goal_flag"] for r in (500, 501, 502)] == [0, 1, 1]
    t = {r["rep_id"]: r["budget_tier"][0] for r in tiers.rep_month_tiers(m.status, DEFAULT).where("month_start_date = '2025-05-01'").collect()}
    assert [t[r] for r in (500, 501, 502)] == ["6", "6", "2"]


def test_tenure_and_hire_month_guards(spark):
    reps = [rep(rep_id=600, hired="2025-01-02"), rep(rep_id=601, hired="2025-01-03"), rep(rep_id=602, hired="2025-03-15")]
    lines = [line(60 + i, "2025-01-20", rep=600 + i) for i in range(3)]
    m = model(spark, lines=lines, reps=reps)
    t = tiers.rep_month_tiers(m.status, DEFAULT)
    july = {r["rep_id"]: r for r in t.where("month_start_date = '2025-07-01'").collect()}
    assert july[600]["tenure_days"] == 180 and july[600]["budget_tier"] != "1-New Hire"
    assert july[601]["tenure_days"] == 179 and july[601]["budget_tier"] == "1-New Hire"
    hire = {r["month_start_date"]: r for r in t.where("rep_id = 602").collect()}
    assert hire[date(2025, 2, 1)]["budget_tier"] == "NA"
    assert hire[date(2025, 3, 1)]["budget_tier"] == "1-New Hire" and hire[date(2025, 3, 1)]["tenure_days"] == -14


def test_termination_month_is_active_and_later_months_repressed(spark):
    reps = [rep(rep_id=700, terminated="2025-06-01"), rep(rep_id=701, terminated="2025-06-30")]
    lines = [line(70, "2025-01-10", rep=700), line(71, "2025-01-10", rep=701)]
    m = model(spark, lines=lines, reps=reps)
    for r in (700, 701):
        flags = by_month(m.tiered, "termination_repress", rep_id=r)
        assert flags[date(2025, 6, 1)] == 0 and flags[date(2025, 7, 1)] == 1
        tiers_by = by_month(m.tiered, "budget_tier", rep_id=r)
        assert tiers_by[date(2025, 6, 1)] is not None and tiers_by[date(2025, 7, 1)] is None
    assert by_month(m.tiered, "booked_sales_dollars", rep_id=700)[date(2025, 1, 1)] == Decimal("100.00")


def test_house_account_counts_in_company_kpis_only(spark):
    lines = [line(80, "2025-03-10", revenue=500, rep=-3), line(81, "2025-03-10", revenue=100)]
    quotes = [quote(1, "2025-03-10", rep=-3), quote(2, "2025-03-10")]
    m = model(spark, lines=lines, quotes=quotes)
    k1 = {r["month_start_date"]: r["booked_sales_dollars"] for r in kpis.booked_vs_prior(m.tiered).collect()}
    assert k1[date(2025, 3, 1)] == Decimal("600.00")
    k2 = {r["month_start_date"]: r["issued_quote_count"] for r in kpis.closed_rate(m.tiered, m.inputs.reps).collect()}
    assert k2[date(2025, 3, 1)] == 1
    house = m.tiered.where("rep_id = -3").select("termination_repress", "budget_tier").distinct().collect()
    assert [(r[0], r[1]) for r in house] == [(0, None)]


def test_late_acceptance_moves_to_its_month(spark):
    quotes = [quote(1, "2025-01-10", accepted="2025-02-05"), quote(2, "2025-01-20", accepted="2025-02-06"), quote(3, "2025-02-10")]
    m = model(spark, quotes=quotes)
    k2 = {r["month_start_date"]: r["closed_rate_pct"] for r in kpis.closed_rate(m.tiered, m.inputs.reps).collect()}
    assert k2[date(2025, 1, 1)] == 0.0 and k2[date(2025, 2, 1)] == 200.0 and k2[date(2025, 3, 1)] is None
    cells = measures.branch_matrix(m.tiered, DEFAULT)
    m7 = {r["month_start_date"]: r["closed_rate"] for r in cells.collect()}
    assert m7[date(2025, 1, 1)] == 0.0 and m7[date(2025, 2, 1)] == 2.0 and m7[date(2025, 3, 1)] == 0.0


def test_outside_calendar_and_null_key(spark):
    lines = [line(90, "2024-12-31", revenue=700), line(92, "2025-03-05", revenue=20),
             line(91, "2025-02-10", revenue=50, customer=None)]
    m = model(spark, lines=lines)
    assert m.daily.where("activity_date = '2024-12-31'").count() == 1
    assert by_month(m.monthly, "booked_sales_dollars_prior_month", customer_id=500)[date(2025, 1, 1)] == 0
    assert by_month(m.monthly, "booked_sales_dollars_last3months", customer_id=500)[date(2025, 4, 1)] == Decimal("20.00")
    assert m.monthly.count() == 30
    null_series = m.monthly.where("customer_id is null")
    assert null_series.count() == 15 and null_series.where("booked_sales_dollars != 0").count() == 0
    assert m.daily.where("customer_id is null").first()["booked_sales_dollars"] == Decimal("50.00")


def test_idle_rep_with_goal_has_no_rows(spark):
    m = model(spark, goals=[goal("2025-03-01", 1000)], lines=[line(1, "2025-03-03", rep=999)])
    assert m.tiered.where("rep_id = 100").count() == 0


def test_working_days_of_three_months(spark):
    quotes = [quote(i, "2026-01-15") for i in range(13)]
    m = model(spark, quotes=quotes)
    row = kpis.quotes_per_working_day(m.measures_fact, m.labels, m.inputs.reps, m.inputs.branches, DEFAULT).first()
    assert row["working_days_last3months"] == 65
    assert row["issued_quotes_last3months"] == 13
    assert row["quotes_per_working_day_last3mo"] == 0.2


def test_total_rows_blank_stored_monthly_measures(spark):
    m = model(spark, lines=[line(1, "2025-03-10", revenue=100)])
    cells = measures.branch_matrix(m.tiered, DEFAULT)
    total = cells.where("month_start_date is null").first()
    assert total["booked_dollars"] is None and total["booked_last3months_avg"] is None
    march = cells.where("month_start_date = '2025-03-01'").first()
    assert march["booked_dollars"] == Decimal("100.00")


def test_daily_sum_is_null_only_when_all_events_of_its_kind_are_null(spark):
    quotes = [quote(1, "2025-03-10", amount=None), quote(2, "2025-03-11", amount=None), quote(3, "2025-03-01", accepted="2025-03-11")]
    m = model(spark, quotes=quotes)
    days = {r["activity_date"]: r["issued_quote_dollars"] for r in m.daily.collect()}
    assert days[d("2025-03-10")] is None
    assert days[d("2025-03-11")] == 0


def test_latest_snapshot_wins_whole(spark):
    quotes = [
        quote(1, "2025-03-10", amount=100, extracted="2025-03-11 02:00:00"),
        quote(1, "2025-03-10", accepted="2025-04-02", amount=None, extracted="2025-04-03 02:00:00"),
        quote(1, "2025-03-10", amount=100, extracted="2025-03-11 02:00:00"),
    ]
    m = model(spark, quotes=quotes)
    current = m.quotes_now.collect()
    assert len(current) == 1 and current[0]["accepted_date"] == d("2025-04-02") and current[0]["quote_amount"] is None


def test_grid_of_many_periods_is_spread_over_more_tasks(spark):
    quotes = [quote(i, "2025-02-03", customer=1000 + i) for i in range(200)]
    weekly = SalesModel(spark, make_inputs(spark, quotes=quotes)).weekly
    tasks = weekly.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * len(cal.week_list())
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_dense_rows_are_made_without_sorting_or_shuffling_them(spark):
    m = model(spark, quotes=[quote(1, "2025-02-03")], lines=[line(1, "2025-01-10")], goals=[goal("2025-01-01", 5)])
    inputs, settings = m.inputs, m.settings
    active = timeseries.active_window_monthly_fact(m.daily, inputs.goals, settings)
    for fact in (m.monthly, m.tiered, active, m.status):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            fact.explain()
        assert "Window" not in plan.getvalue()
    for fact in (m.monthly, m.tiered, active):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            fact.explain()
        above = plan.getvalue().split("MapInArrow")[0]  # the steps after the grid
        assert not any(step in above for step in ("Exchange", "Sort", "Join"))


def test_negative_and_large_amounts_are_summed_exactly(spark):
    lines = [line(1, "2025-01-10", revenue="9999999999.99"), line(2, "2025-01-11", revenue="9999999999.99"), line(3, "2025-02-10", revenue="-0.01")]
    m = model(spark, lines=lines)
    booked, last3 = (by_month(m.tiered, f"booked_sales_dollars{part}") for part in ("", "_last3months"))
    assert booked[date(2025, 1, 1)] == Decimal("19999999999.98") and booked[date(2025, 2, 1)] == Decimal("-0.01")
    assert last3[date(2025, 3, 1)] == Decimal("19999999999.97") and last3[date(2025, 5, 1)] == Decimal("-0.01")


def test_shuffles_have_more_partitions_for_a_larger_input(spark):
    own = spark.newSession()
    usual = int(own.conf.get("spark.sql.shuffle.partitions"))
    fit_shuffles(own, 1)
    assert shuffle_partitions(own) == usual
    fit_shuffles(own, 1000 * PARTITION_BYTES)
    assert shuffle_partitions(own) == 1000


def test_a_task_reads_no_more_of_a_larger_file(spark, tmp_path):
    own = spark.newSession()
    path = str(tmp_path / "log")
    rows = own.range(12_000_000).select(F.xxhash64("id").alias("value"))  # hashes, which do not compress
    rows.coalesce(1).write.option("parquet.block.size", SCAN_BYTES // 4).parquet(path)
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    fit_shuffles(own, 1)
    assert own.read.parquet(path).rdd.getNumPartitions() == 3
