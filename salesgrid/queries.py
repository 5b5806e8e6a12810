"""Named jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the raw tables from
``folder`` (``<folder>/<table>.parquet``), builds the facts it needs lazily, and returns the
result without collecting it. Jobs that keep durable state write it under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesgrid.config import DEFAULT, Settings
from salesgrid.operators import calendar as cal
from salesgrid.operators import analytics, attribution, focus_model, indicators, kpis, measures, quality, reports, selections, tiers
from salesgrid.operators import timeseries as ts
from salesgrid.plans import  kpi_reports
from salesgrid.plans.model import SalesModel
from salesgrid.session import ensure_utc, fit_shuffles, new_work_dir, state_dir
from salesgrid.sources.tables import LOGS, read_table, stored_bytes


def _model(spark: SparkSession, folder: str) -> SalesModel:
    ensure_utc(spark)
    fit_shuffles(spark, stored_bytes(spark, folder, LOGS))
    return SalesModel.from_folder(spark, folder, DEFAULT)


# ---------------------------------------------------------------- facts


def monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Dense monthly fact with prior-month, trailing 3 and 12 month columns and the goal flag."""
    return _model(spark, folder).monthly


def active_window_monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Dense monthly fact starting at each series' first active month."""
    m = _model(spark, folder)
    return ts.active_window_monthly_fact(m.daily, m.inputs.goals, m.settings)


def weekly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Dense weekly fact with prior-week, trailing 3 and 12 week columns."""
    return _model(spark, folder).weekly


def termination_repress(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fact keys with the flag for months after the rep's termination month."""
    m = _model(spark, folder)
    return tiers.termination_repress(ts.dense_monthly(m.daily, m.settings, measures=("booked_sales_count",)), m.inputs.reps)


def rep_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Unrepressed rep-months with trailing totals taken as the max over the rep's series."""
    return tiers.rep_month_rollup(_model(spark, folder).status, "max")


def rep_month_rollup_summed(spark: SparkSession, folder: str) -> DataFrame:
    """Unrepressed rep-months with trailing totals summed over the rep's series."""
    return tiers.rep_month_rollup(_model(spark, folder).status, "sum")


def rep_month_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Budget, three-month and twelve-month tiers of each rostered rep-month."""
    m = _model(spark, folder)
    return tiers.rep_month_tiers(m.status, m.settings)


# ---------------------------------------------------------------- KPI queries


def kpi_booked_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.booked_vs_prior(_model(spark, folder).totals("home_branch_id"))


def kpi_closed_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.closed_rate(m.totals("rep_id"), m.inputs.reps, m.settings)


def kpi_direct_margin(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.direct_margin(_model(spark, folder).totals("home_branch_id"))


def kpi_quotes_per_working_day(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.quotes_per_working_day(m.latest, m.latest_labels, m.inputs.reps, m.inputs.branches, m.settings)


def kpi_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.tier_distribution(m.latest_labels, m.inputs.reps, m.settings)


def kpi_building_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.building_type_mix(m.totals("project_type_id", quote_money=True), m.inputs.project_types)


def kpi_trailing_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.trailing_tier_distribution(m.latest_status, m.inputs.reps, m.settings)


def active_rep_headcount(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return kpis.active_rep_headcount(m.status, m.inputs.reps, m.settings)


# ---------------------------------------------------------------- report measures


def _branch_cells(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return measures.branch_matrix(m.totals("home_branch_id", "rep_id"), m.settings)


def measure_booked_dollars(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select("home_branch_id", "month_start_date", "booked_dollars")


def measure_booked_prior_month(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select("home_branch_id", "month_start_date", "booked_dollars_prior_month")


def measure_booked_vs_prior_pct(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select(
        "home_branch_id", "month_start_date", "booked_dollars", "booked_dollars_prior_month", "booked_vs_prior_month_pct"
    )


def measure_booked_last3_avg(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select(
        "home_branch_id", "month_start_date", "booked_dollars_last3months", "booked_last3months_avg"
    )


def measure_closed_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select("home_branch_id", "month_start_date", "closed_rate")


def measure_direct_margin_pct(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select("home_branch_id", "month_start_date", "direct_margin_pct")


def measure_quotes_per_rep_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_cells(spark, folder).select("home_branch_id", "month_start_date", "quotes_per_rep_per_day")


def evaluate_measures_matrix(spark: SparkSession, folder: str, project_type_ids: list[int] | None = None) -> DataFrame:
    m = _model(spark, folder)
    return measures.region_matrix(m.totals("home_branch_id", "rep_id", "project_type_id"), m.inputs.branches, m.settings, project_type_ids)


def booked_weekly_per_day(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return measures.booked_weekly_per_day(m.totals("home_branch_id", grain=ts.WEEK), m.settings)


def measure_drill_through_booked(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return measures.drill_through_booked(
        measures.branch_matrix(m.totals("home_branch_id", "rep_id"), m.settings),
        measures.booked_weekly_per_day(m.totals("home_branch_id", grain=ts.WEEK), m.settings),
    )


# ---------------------------------------------------------------- calendar


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting calendar; it depends on the settings only."""
    return cal.build_calendar(spark, DEFAULT)


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return cal.holiday_calendar(cal.build_calendar(spark, DEFAULT), read_table(spark, folder, "dim_holiday"))


# ---------------------------------------------------------------- reports


def org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals at branch, region and company level, house account included."""
    m = _model(spark, folder)
    return reports.org_rollup(m.totals("home_branch_id"), m.inputs.branches)


def secure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-viewer monthly totals over the branches each viewer is granted."""
    m = _model(spark, folder)
    return reports.secure_rows(m.totals("home_branch_id", quote_money=True), read_table(spark, folder, "branch_access"))


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Company scorecard at day, week, month and quarter grain."""
    m = _model(spark, folder)
    return reports.scorecard(m.daily, m.settings)


def drill_through_rows(spark: SparkSession, folder: str, month=None, home_branch_id: int = 1001) -> DataFrame:
    """Daily rows with names behind one branch-month figure (default March 2026, branch 1001)."""
    m = _model(spark, folder)
    i = m.inputs
    return reports.drill_through_rows(
        m.daily, i.reps, i.branches, i.project_types, i.customers, month or date(2026, 3, 1), home_branch_id
    )


def goal_pacing(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Month-to-date pacing against a goal pro-rated by elapsed business days (default 2026-03-16)."""
    m = _model(spark, folder)
    return reports.goal_pacing(m.lines_with("rep_id", "booked_date", "revenue_amt"), m.inputs.goals, m.inputs.reps,
                               as_of or date(2026, 3, 16), m.settings)


# ---------------------------------------------------------------- data quality


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_model(spark, folder).inputs)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_model(spark, folder).inputs)


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_column_rules(_model(spark, folder).inputs)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_report(_model(spark, folder).inputs)


def extract_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extract_lateness(_model(spark, folder).inputs)


# ---------------------------------------------------------------- analyses


def rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.rep_scorecard(m.status, m.labels, m.inputs.goals)


def branch_rank_by_booked(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_rank_by_booked(_model(spark, folder).totals("home_branch_id"))


def house_account_share(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.house_account_share(m.totals("home_branch_id", "rep_id"), m.settings)


def quote_acceptance_lag(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.quote_acceptance_lag(m.quotes_with("project_type_id", "issued_date", "accepted_date"), m.settings)


def customer_concentration_top5(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.customer_concentration_top5(m.lines_with("rep_id", "customer_id", "booked_date", "revenue_amt"), m.settings)


def new_hire_ramp(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.new_hire_ramp(m.status, m.inputs.reps)


def post_termination_activity(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.post_termination_activity(
        m.quotes_with("rep_id", "issued_date"), m.lines_with("rep_id", "booked_date", "revenue_amt"), m.inputs.reps
    )


def goal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.goal_coverage(m.inputs.reps, m.inputs.goals, m.settings)


def rep_multi_branch_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.rep_multi_branch_report(
        m.quotes_with("rep_id", "home_branch_id", "issued_date"), m.lines_with("rep_id", "home_branch_id", "booked_date"),
        m.inputs.reps, m.settings,
    )


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.reconcile_facts(m.lines_with("booked_date", "revenue_amt"), m.daily, m.measures_fact, m.settings)


def late_row_restatement(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.late_row_restatement(m.inputs.lines, m.settings)


def rep_rank_within_branch(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.rep_rank_within_branch(rep_scorecard(spark, folder), m.inputs.reps, m.settings)


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tier_transitions(_model(spark, folder).labels)


def tier_streaks(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.tier_streaks(m.labels, m.settings)


def branch_goal_attainment(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.branch_goal_attainment(m.status, m.inputs.goals, m.inputs.reps, m.settings)


def coaching_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.coaching_candidates(m.latest_status, m.latest_labels, m.inputs.goals, m.inputs.reps, m.settings)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.approx_distinct_customers(m.lines_with("rep_id", "customer_id", "booked_date"), m.settings)


def approx_quote_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.approx_quote_amount_quantiles(m.quotes_with("project_type_id", "issued_date", "quote_amount"), m.settings)


def approx_attainment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.approx_attainment_percentiles(rep_scorecard(spark, folder), m.inputs.reps, m.settings)


# ---------------------------------------------------------------- stored state


def publish_kpi_reports(spark: SparkSession, folder: str, calendar_start: date = DEFAULT.calendar_start, calendar_end: date = DEFAULT.calendar_end) -> DataFrame:
    """Bring the stored facts up to date and publish the six KPI reports from them; one summary row each."""
    m = _model(spark, folder)
    return kpi_reports.publish_kpi_reports(spark, m.inputs, state_dir(spark, folder, "kpi-reports"), _calendar(calendar_start, calendar_end))


def _calendar(start: date, end: date) -> Settings:
    return replace(DEFAULT, calendar_start=start, calendar_end=end)


def quarantine_raw_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Split current quotes and lines into clean and quarantined rows, write both, count each."""
    from salesgrid.plans.quarantine import quarantine

    m = _model(spark, folder)
    return quarantine(spark, m.quotes_now, m.lines_now, m.inputs.customers, m.inputs.project_types,
                      new_work_dir(spark, "quarantine"))


def predict_quote_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of acceptance within 60 days for quotes issued in Q4 2025, learned from Q1-Q3."""
    from salesgrid.operators.acceptance_model import predict_quote_acceptance as predict

    m = _model(spark, folder)
    return predict(m.inputs.quotes, m.inputs.customers, m.inputs.reps)



# ---------------------------------------------------------------- selections, attribution and prediction


def segment_measures(spark: SparkSession, folder: str, chosen: list[selections.Selection] | None = None) -> DataFrame:
    """Report measures per customer segment; by default for the last month, quarter and year."""
    m = _model(spark, folder)
    fact = m.totals("home_branch_id", "rep_id", "customer_id")
    return selections.segment_measures(fact, m.inputs.customers, chosen or selections.latest_periods(m.settings), m.settings)


def booked_by_branch_of_record(spark: SparkSession, folder: str) -> DataFrame:
    """Booked dollars by the branch a rep belonged to on the day, beside the branch stamped on each line."""
    m = _model(spark, folder)
    lines = m.lines_with("rep_id", "home_branch_id", "booked_date", "revenue_amt")
    return attribution.booked_by_branch_of_record(lines, read_table(spark, folder, "rep_branch_history"), m.settings)


def quote_to_booking_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many quotes of each issue month and branch became orders, accepted or not."""
    m = _model(spark, folder)
    return attribution.quote_to_booking_conversion(
        m.quotes_with("home_branch_id", "issued_date", "accepted_date"), m.lines_with("revenue_amt"), read_table(spark, folder, "quote_booking_links"), m.settings)


def leading_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every monthly measure of a rep with the dollars booked one to three months later."""
    m = _model(spark, folder)
    return indicators.leading_indicators(m.tiered, m.inputs.reps, m.settings)
