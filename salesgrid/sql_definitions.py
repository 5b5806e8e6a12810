"""Plain-SQL definitions of the jobs' results, for cross-checking the Spark plans with DuckDB.

Each ``*_SQL`` constant is one standalone statement over the raw tables registered as views under
their own names, with the default calendar. They reach the results by other ways than the jobs: sums are
carried forward to the periods they count in instead of being looked up with windows, tiers follow from
the number of floors reached, and company figures come straight from the activity. They are not used by
the jobs.
"""

from __future__ import annotations

CAL_START = "DATE '2025-01-01'"
CAL_END = "DATE '2026-03-31'"
LATEST = "DATE '2026-03-01'"
KEYS = "rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id"

_BASE = f"""
cal AS (
    SELECT CAST(d AS DATE) AS date,
           CAST(strftime(d, '%w') AS INT) AS day_of_week_num,
           CASE WHEN CAST(strftime(d, '%w') AS INT) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_business_day,
           CAST(date_trunc('week', d) AS DATE) AS week_start_date,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date
    FROM generate_series({CAL_START}, {CAL_END}, INTERVAL 1 DAY) AS t(d)
),
cq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY extracted_at DESC) AS rn FROM fact_quote_events
    ) WHERE rn = 1
),
cl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY extracted_at DESC) AS rn FROM fact_booked_sales_lines
    ) WHERE rn = 1
),
ev AS (
    SELECT {KEYS}, issued_date AS activity_date, 1 AS iq, quote_amount AS iqd, quote_direct_margin AS iqm,
           0 AS aq, 0 AS bc, CAST(0 AS DECIMAL(12,2)) AS bd, CAST(0 AS DECIMAL(12,2)) AS bm
    FROM cq
    UNION ALL
    SELECT {KEYS}, accepted_date, 0, CAST(0 AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)), 1, 0,
           CAST(0 AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2))
    FROM cq WHERE accepted_date IS NOT NULL
    UNION ALL
    SELECT {KEYS}, booked_date, 0, CAST(0 AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)), 0, 1, revenue_amt, direct_margin_amt
    FROM cl
),
daily AS (
    SELECT {KEYS}, activity_date,
           CAST(SUM(iq) AS BIGINT) AS issued_quote_count,
           CAST(SUM(iqd) AS DECIMAL(14,2)) AS issued_quote_dollars,
           CAST(SUM(iqm) AS DECIMAL(14,2)) AS issued_quote_direct_margin,
           CAST(SUM(aq) AS BIGINT) AS accepted_quote_count,
           CAST(SUM(bc) AS BIGINT) AS booked_sales_count,
           CAST(SUM(bd) AS DECIMAL(14,2)) AS booked_sales_dollars,
           CAST(SUM(bm) AS DECIMAL(14,2)) AS booked_sales_direct_margin
    FROM ev
    GROUP BY {KEYS}, activity_date
)"""

COUNTS = ["issued_quote_count", "accepted_quote_count", "booked_sales_count"]
MEASURES = ["issued_quote_count", "issued_quote_dollars", "issued_quote_direct_margin", "accepted_quote_count",
            "booked_sales_count", "booked_sales_dollars", "booked_sales_direct_margin"]
COMPARED = ["issued_quote_count", "issued_quote_dollars", "accepted_quote_count", "booked_sales_dollars"]


def _dense(period: str, sums: str, result: str) -> str:
    """Dense fact by carrying every sum forward: activity of one period reaches that period and the twelve after it.

    ``sums`` names the table of activity by period and ``result`` the dense one. A series with a NULL key
    matches nothing, so it keeps its rows with zeros.
    """
    def total(measure: str, ago: str, suffix: str = "") -> str:
        kind = "BIGINT" if measure in COUNTS else "DECIMAL(14,2)"
        return f"CAST(COALESCE(SUM(r.{measure}) FILTER (WHERE r.ago {ago}), 0) AS {kind}) AS {measure}{suffix}"

    columns = [total(m, "= 0") for m in MEASURES] + [total(m, "= 1", f"_prior_{period}") for m in COMPARED]
    columns += [total(m, "IN (1, 2, 3)", f"_last3{period}s") for m in COMPARED]
    columns.append(total("booked_sales_dollars", "> 0", f"_last12{period}s"))
    start, keys = f"{period}_start_date", KEYS.split(", ")
    return f"""
{period}s AS (SELECT {start}, row_number() OVER (ORDER BY {start}) AS no FROM (SELECT DISTINCT {start} FROM cal)),
{sums} AS (
    SELECT {KEYS}, {start}, no, {", ".join(f"SUM({m}) AS {m}" for m in MEASURES)}
    FROM daily JOIN {period}s ON {start} = date_trunc('{period}', activity_date)
    WHERE activity_date BETWEEN {CAL_START} AND {CAL_END}
    GROUP BY ALL
),
{period}_reach AS (SELECT a.* REPLACE (a.no + d.ago AS no), d.ago FROM {sums} a, range(13) AS d(ago)),
{result} AS (
    SELECT {", ".join(f"g.{k}" for k in keys)}, g.{start}, {", ".join(columns)}
    FROM (SELECT * FROM (SELECT DISTINCT {KEYS} FROM {sums}), {period}s) g
    LEFT JOIN {period}_reach r ON r.no = g.no AND {" AND ".join(f"r.{k} = g.{k}" for k in keys)}
    GROUP BY {", ".join(f"g.{k}" for k in keys)}, g.{start}
)"""


_MONTHLY = f"""{_BASE},{_dense("month", "ma", "dense_months")},
monthly AS (
    SELECT m.*, CAST(EXISTS (SELECT 1 FROM fact_rep_goals g WHERE g.rep_id = m.rep_id AND g.month_start_date = m.month_start_date) AS INT)
                AS has_monthly_goal_flag
    FROM dense_months m
),
known AS (SELECT * FROM ma WHERE {" AND ".join(f"{k} IS NOT NULL" for k in KEYS.split(", "))})"""


def _ratio_at_least(num: str, den: str, t: str) -> str:
    return f"({den}) <> 0 AND sign({den}) * (({num}) - ({den}) * {t}) >= 0"


FOCUS_TIERS = "['2-High Focus', '3-Medium Focus', '4-Low Focus', '5-Exceeding Goal']"


def _by_floors(reached: list[str]) -> str:
    """The tier after as many floors as a value has reached."""
    return f"{FOCUS_TIERS}[1 + {' + '.join(f'CAST(COALESCE({r}, FALSE) AS INT)' for r in reached)}]"


def _unless_new(tier: str, month: str = "month_start_date") -> str:
    """``tier``, but for months before the hire and for reps hired within 180 days."""
    return f"CASE WHEN hire_date > last_day({month}) THEN 'NA' WHEN hire_date > {month} - 180 THEN '1-New Hire' ELSE {tier} END"


def _booked_tier(total: str, floors: tuple[int, int]) -> str:
    return _unless_new(_by_floors([f"{total} >= {floor}" for floor in floors]))


_BUDGET = _by_floors([_ratio_at_least("booked_sales_dollars", "goal_amount", t) for t in ("0.50", "0.75", "1.00")])

_TIERED = f"""{_MONTHLY},
departed AS (SELECT rep_id, last_day(termination_date) AS final_day FROM dim_sales_rep WHERE termination_date IS NOT NULL),
mrep AS (
    SELECT m.*, CAST(EXISTS (SELECT 1 FROM departed d WHERE d.rep_id = m.rep_id AND d.final_day < m.month_start_date) AS INT) AS termination_repress
    FROM monthly m
),
rm AS (
    SELECT rep_id, month_start_date, CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
           CAST(MAX(has_monthly_goal_flag) AS INT) AS has_monthly_goal_flag,
           {", ".join(f"CAST({how}(booked_sales_dollars_last{n}months) AS DECIMAL(24,2)) AS {name}" for how, n, name in (
               ("MAX", 3, "booked_sales_dollars_last3months"), ("MAX", 12, "booked_sales_dollars_last12months"),
               ("SUM", 3, "last3_sum"), ("SUM", 12, "last12_sum")))}
    FROM mrep WHERE termination_repress = 0 GROUP BY ALL
),
g1 AS (SELECT DISTINCT rep_id, month_start_date, goal_amount FROM fact_rep_goals),
rmt AS (
    SELECT rep_id, month_start_date, goal_amount, CAST(month_start_date - hire_date AS INT) AS tenure_days,
           {_unless_new(f"CASE WHEN has_monthly_goal_flag = 1 AND goal_amount IS NOT NULL THEN {_BUDGET} ELSE '6-No Monthly Goal' END")} AS budget_tier,
           {_booked_tier("booked_sales_dollars_last3months", (45000, 90000))} AS three_month_booked_tier,
           {_booked_tier("booked_sales_dollars_last12months", (180000, 360000))} AS twelve_month_booked_tier
    FROM rm JOIN (SELECT rep_id, hire_date FROM dim_sales_rep) USING (rep_id) LEFT JOIN g1 USING (rep_id, month_start_date)
),
tiered AS (
    SELECT m.*, t.budget_tier, t.three_month_booked_tier, t.twelve_month_booked_tier
    FROM mrep m LEFT JOIN rmt t ON m.termination_repress = 0 AND t.rep_id = m.rep_id AND t.month_start_date = m.month_start_date
),
outside AS (SELECT DISTINCT rep_id FROM dim_sales_rep WHERE job_family_grouping = 'Outside Sales')"""

DAILY_FACT_SQL = f"WITH {_BASE} SELECT * FROM daily"

MONTHLY_FACT_SQL = f"WITH {_MONTHLY} SELECT * FROM monthly"

TERMINATION_REPRESS_SQL = f"""WITH {_TIERED}
SELECT {KEYS}, month_start_date, termination_repress FROM mrep"""

REP_MONTH_ROLLUP_SQL = f"""WITH {_TIERED}
SELECT rep_id, month_start_date, booked_sales_dollars, has_monthly_goal_flag,
       booked_sales_dollars_last3months, booked_sales_dollars_last12months FROM rm"""

REP_MONTH_ROLLUP_SUMMED_SQL = f"""WITH {_TIERED}
SELECT rep_id, month_start_date, booked_sales_dollars, has_monthly_goal_flag,
       last3_sum AS booked_sales_dollars_last3months, last12_sum AS booked_sales_dollars_last12months FROM rm"""

REP_MONTH_TIERS_SQL = f"WITH {_TIERED} SELECT * FROM rmt"

TIERED_MONTHLY_FACT_SQL = f"WITH {_TIERED} SELECT * FROM tiered"


def _company_months(measures: list[str], where: str = "TRUE") -> str:
    """Every calendar month with the company's sums, straight from the activity."""
    sums = ", ".join(f"COALESCE(SUM({m}), 0) AS {m}" for m in measures)
    return f"(SELECT p.month_start_date, p.no, {sums} FROM months p LEFT JOIN (SELECT * FROM known WHERE {where}) USING (no) GROUP BY ALL)"


def _pct(part: str, whole: str, digits: int = 1) -> str:
    return f"ROUND(100 * CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0), {digits})"


KPI_BOOKED_VS_PRIOR_SQL = f"""WITH {_MONTHLY},
company AS {_company_months(["booked_sales_dollars"])}
SELECT now.month_start_date, CAST(now.booked_sales_dollars AS DECIMAL(24,2)) AS booked_sales_dollars,
       CAST(COALESCE(old.booked_sales_dollars, 0) AS DECIMAL(24,2)) AS booked_sales_dollars_prior_month,
       {_pct("(now.booked_sales_dollars - old.booked_sales_dollars)", "old.booked_sales_dollars")} AS pct_change_vs_prior_month
FROM company now LEFT JOIN company old ON old.no = now.no - 1"""

KPI_CLOSED_RATE_SQL = f"""WITH {_TIERED}
SELECT month_start_date, CAST(issued_quote_count AS BIGINT) AS issued_quote_count, CAST(accepted_quote_count AS BIGINT) AS accepted_quote_count,
       {_pct("accepted_quote_count", "issued_quote_count")} AS closed_rate_pct
FROM {_company_months(["issued_quote_count", "accepted_quote_count"], "rep_id IN (FROM outside)")}"""

KPI_DIRECT_MARGIN_SQL = f"""WITH {_MONTHLY}
SELECT month_start_date, CAST(booked_sales_dollars AS DECIMAL(24,2)) AS booked_sales_dollars,
       CAST(booked_sales_direct_margin AS DECIMAL(24,2)) AS booked_sales_direct_margin,
       {_pct("booked_sales_direct_margin", "booked_sales_dollars")} AS direct_margin_pct
FROM {_company_months(["booked_sales_dollars", "booked_sales_direct_margin"])}"""

KPI_QUOTES_PER_WORKING_DAY_SQL = f"""WITH {_TIERED},
season AS (SELECT CAST(SUM(is_business_day) AS BIGINT) AS days FROM cal WHERE date_diff('month', month_start_date, {LATEST}) IN (1, 2, 3)),
quoted AS (SELECT DISTINCT rep_id, home_branch_id FROM ma WHERE rep_id IN (FROM outside))
SELECT q.rep_id, (SELECT any_value(rep_name) FROM dim_sales_rep s WHERE s.rep_id = q.rep_id) AS rep_name, b.branch_name,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS issued_quotes_last3months, season.days AS working_days_last3months,
       ROUND(COALESCE(k.n, 0) / CAST(season.days AS DOUBLE), 2) AS quotes_per_working_day_last3mo
FROM quoted q JOIN dim_branch b ON b.branch_id = q.home_branch_id
LEFT JOIN (SELECT rep_id, home_branch_id, SUM(issued_quote_count) AS n FROM known
           WHERE date_diff('month', month_start_date, {LATEST}) IN (1, 2, 3) GROUP BY ALL) k USING (rep_id, home_branch_id), season
WHERE NOT EXISTS (SELECT 1 FROM departed d WHERE d.rep_id = q.rep_id AND d.final_day < {LATEST})"""

KPI_TIER_DISTRIBUTION_SQL = f"""WITH {_TIERED}
SELECT budget_tier, COUNT(DISTINCT rep_id) AS rep_count FROM rmt SEMI JOIN outside USING (rep_id)
WHERE month_start_date = {LATEST} GROUP BY ALL"""

KPI_BUILDING_TYPE_MIX_SQL = f"""WITH {_MONTHLY},
typed AS (SELECT a.*, p.building_type FROM ma a JOIN dim_project_type p USING (project_type_id))
SELECT m.month_start_date, b.building_type, CAST(COALESCE(SUM(k.issued_quote_dollars), 0) AS DECIMAL(24,2)) AS issued_quote_dollars
FROM (SELECT DISTINCT building_type FROM typed) b CROSS JOIN months m
LEFT JOIN (SELECT t.* FROM typed t WHERE {" AND ".join(f"t.{k} IS NOT NULL" for k in KEYS.split(", "))}) k
  ON k.no = m.no AND k.building_type IS NOT DISTINCT FROM b.building_type
GROUP BY ALL"""

KPI_TRAILING_TIER_DISTRIBUTION_SQL = f"""WITH {_TIERED}
SELECT rule.name AS trailing_rule,
       {_booked_tier("CASE rule.name WHEN 'max' THEN booked_sales_dollars_last3months ELSE last3_sum END", (45000, 90000))} AS three_month_booked_tier,
       COUNT(DISTINCT rep_id) AS rep_count
FROM rm JOIN dim_sales_rep USING (rep_id), (VALUES ('max'), ('sum')) AS rule(name)
WHERE month_start_date = {LATEST} AND job_family_grouping = 'Outside Sales' GROUP BY ALL"""

ACTIVE_REP_HEADCOUNT_SQL = f"""WITH {_TIERED}
SELECT month_start_date,
       CAST(COUNT(DISTINCT CASE WHEN termination_repress = 0 AND rep_id IN (SELECT rep_id FROM outside) THEN rep_id END) AS BIGINT) AS active_outside_reps,
       CAST(COUNT(DISTINCT CASE WHEN termination_repress = 1 AND rep_id IN (SELECT rep_id FROM outside) THEN rep_id END) AS BIGINT) AS repressed_outside_reps
FROM tiered GROUP BY month_start_date ORDER BY month_start_date"""


_CELLS = f"""{_TIERED},
wdm AS (SELECT month_start_date, SUM(is_business_day) AS wd FROM cal GROUP BY month_start_date),
per_month AS (
    SELECT t.home_branch_id, t.month_start_date,
           SUM(t.booked_sales_dollars) AS b, SUM(t.booked_sales_dollars_prior_month) AS p,
           SUM(t.booked_sales_dollars_last3months) AS l3, SUM(t.booked_sales_direct_margin) AS mg,
           SUM(t.issued_quote_count) AS iq, SUM(t.accepted_quote_count) AS aq,
           COUNT(DISTINCT t.rep_id) AS reps, MAX(w.wd) AS wd, 1 AS months
    FROM tiered t JOIN wdm w ON w.month_start_date = t.month_start_date
    GROUP BY t.home_branch_id, t.month_start_date
),
totals AS (
    SELECT t.home_branch_id, CAST(NULL AS DATE) AS month_start_date,
           SUM(t.booked_sales_dollars), SUM(t.booked_sales_dollars_prior_month), SUM(t.booked_sales_dollars_last3months),
           SUM(t.booked_sales_direct_margin), SUM(t.issued_quote_count), SUM(t.accepted_quote_count),
           COUNT(DISTINCT t.rep_id), (SELECT SUM(is_business_day) FROM cal), (SELECT COUNT(DISTINCT month_start_date) FROM cal)
    FROM tiered t GROUP BY t.home_branch_id
),
cells AS (SELECT * FROM per_month UNION ALL SELECT * FROM totals)"""

MEASURE_MATRIX_SQL = f"""WITH {_CELLS}
SELECT home_branch_id, month_start_date,
       CAST(CASE WHEN months = 1 THEN b END AS DECIMAL(24,2)) AS booked_dollars,
       CAST(CASE WHEN months = 1 THEN p END AS DECIMAL(24,2)) AS booked_dollars_prior_month,
       CASE WHEN months = 1 AND p <> 0 THEN (CAST(b AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) END AS booked_vs_prior_month_pct,
       CAST(CASE WHEN months = 1 THEN l3 END AS DECIMAL(24,2)) AS booked_dollars_last3months,
       CASE WHEN months = 1 THEN CAST(l3 AS DOUBLE) / 3 END AS booked_last3months_avg,
       CASE WHEN iq = 0 THEN 0.0 ELSE CAST(aq AS DOUBLE) / iq END AS closed_rate,
       CASE WHEN b = 0 THEN 0.0 ELSE CAST(mg AS DOUBLE) / CAST(b AS DOUBLE) END AS direct_margin_pct,
       CASE WHEN reps * wd = 0 THEN 0.0 ELSE CAST(iq AS DOUBLE) / (reps * wd) END AS quotes_per_rep_per_day
FROM cells"""


def _matrix(cols: str) -> str:
    return f"SELECT home_branch_id, month_start_date, {cols} FROM ({MEASURE_MATRIX_SQL})"


MEASURE_BOOKED_DOLLARS_SQL = _matrix("booked_dollars")
MEASURE_BOOKED_PRIOR_MONTH_SQL = _matrix("booked_dollars_prior_month")
MEASURE_BOOKED_VS_PRIOR_PCT_SQL = _matrix("booked_dollars, booked_dollars_prior_month, booked_vs_prior_month_pct")
MEASURE_BOOKED_LAST3_AVG_SQL = _matrix("booked_dollars_last3months, booked_last3months_avg")
MEASURE_CLOSED_RATE_SQL = _matrix("closed_rate")
MEASURE_DIRECT_MARGIN_PCT_SQL = _matrix("direct_margin_pct")
MEASURE_QUOTES_PER_REP_PER_DAY_SQL = _matrix("quotes_per_rep_per_day")

ACTIVE_WINDOW_MONTHLY_FACT_SQL = f"""WITH {_MONTHLY},
first_active AS (SELECT {KEYS}, MIN(month_start_date) AS first_month FROM ma GROUP BY {KEYS})
SELECT m.* FROM monthly m JOIN first_active f
  ON f.rep_id IS NOT DISTINCT FROM m.rep_id AND f.home_branch_id IS NOT DISTINCT FROM m.home_branch_id
 AND f.operational_branch_id IS NOT DISTINCT FROM m.operational_branch_id
 AND f.project_type_id IS NOT DISTINCT FROM m.project_type_id AND f.customer_id IS NOT DISTINCT FROM m.customer_id
WHERE m.month_start_date >= f.first_month"""

HOLIDAY_CALENDAR_SQL = f"""WITH {_BASE}
SELECT c.date, c.day_of_week_num,
       CAST(CASE WHEN h.d IS NULL THEN 0 ELSE 1 END AS INT) AS is_holiday,
       CAST(CASE WHEN h.d IS NULL THEN c.is_business_day ELSE 0 END AS INT) AS is_business_day,
       c.week_start_date, c.month_start_date
FROM cal c LEFT JOIN (SELECT DISTINCT holiday_date AS d FROM dim_holiday) h ON h.d = c.date"""

SCORECARD_SQL = f"""WITH {_BASE},
dd AS (SELECT * FROM daily WHERE activity_date BETWEEN {CAL_START} AND {CAL_END}),
fan AS (
    SELECT 'day' AS grain, activity_date AS period_start, * EXCLUDE (activity_date) FROM dd
    UNION ALL SELECT 'week', CAST(date_trunc('week', activity_date) AS DATE), * EXCLUDE (activity_date) FROM dd
    UNION ALL SELECT 'month', CAST(date_trunc('month', activity_date) AS DATE), * EXCLUDE (activity_date) FROM dd
    UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', activity_date) AS DATE), * EXCLUDE (activity_date) FROM dd
),
s AS (
    SELECT grain, period_start,
        CAST(COALESCE(SUM(issued_quote_count), 0) AS BIGINT) AS issued_quote_count,
        CAST(COALESCE(SUM(issued_quote_dollars), 0) AS DECIMAL(14,2)) AS issued_quote_dollars,
        CAST(COALESCE(SUM(issued_quote_direct_margin), 0) AS DECIMAL(14,2)) AS issued_quote_direct_margin,
        CAST(COALESCE(SUM(accepted_quote_count), 0) AS BIGINT) AS accepted_quote_count,
        CAST(COALESCE(SUM(booked_sales_count), 0) AS BIGINT) AS booked_sales_count,
        CAST(COALESCE(SUM(booked_sales_dollars), 0) AS DECIMAL(14,2)) AS booked_sales_dollars,
        CAST(COALESCE(SUM(booked_sales_direct_margin), 0) AS DECIMAL(14,2)) AS booked_sales_direct_margin
    FROM fan GROUP BY grain, period_start
)
SELECT *, CASE WHEN issued_quote_count = 0 THEN 0.0 ELSE CAST(accepted_quote_count AS DOUBLE) / issued_quote_count END AS closed_rate,
       CASE WHEN booked_sales_dollars = 0 THEN 0.0 ELSE CAST(booked_sales_direct_margin AS DOUBLE) / CAST(booked_sales_dollars AS DOUBLE) END AS direct_margin_pct
FROM s"""

ORG_ROLLUP_SQL = f"""WITH {_TIERED},
f AS (SELECT t.*, b.region, b.branch_name FROM tiered t LEFT JOIN dim_branch b ON b.branch_id = t.home_branch_id)
SELECT 'branch' AS level, month_start_date, CAST(NULL AS VARCHAR) AS region, home_branch_id, branch_name,
       CAST(SUM(issued_quote_count) AS BIGINT) AS issued_quote_count, CAST(SUM(accepted_quote_count) AS BIGINT) AS accepted_quote_count,
       CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars, CAST(SUM(booked_sales_direct_margin) AS DECIMAL(24,2)) AS booked_sales_direct_margin
FROM f GROUP BY month_start_date, home_branch_id, branch_name
UNION ALL
SELECT 'region', month_start_date, region, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       CAST(SUM(issued_quote_count) AS BIGINT), CAST(SUM(accepted_quote_count) AS BIGINT),
       CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)), CAST(SUM(booked_sales_direct_margin) AS DECIMAL(24,2))
FROM f GROUP BY month_start_date, region
UNION ALL
SELECT 'company', month_start_date, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       CAST(SUM(issued_quote_count) AS BIGINT), CAST(SUM(accepted_quote_count) AS BIGINT),
       CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)), CAST(SUM(booked_sales_direct_margin) AS DECIMAL(24,2))
FROM f GROUP BY month_start_date"""

SECURE_ROWS_SQL = f"""WITH {_TIERED}
SELECT a.viewer_id, t.month_start_date,
       CAST(SUM(t.booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
       CAST(SUM(t.issued_quote_dollars) AS DECIMAL(24,2)) AS issued_quote_dollars,
       CAST(SUM(t.issued_quote_count) AS BIGINT) AS issued_quote_count
FROM tiered t JOIN (SELECT DISTINCT viewer_id, branch_id FROM branch_access) a ON a.branch_id = t.home_branch_id
GROUP BY a.viewer_id, t.month_start_date"""

HOUSE_ACCOUNT_SHARE_SQL = f"""WITH {_TIERED},
s AS (
    SELECT home_branch_id, month_start_date,
           CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
           CAST(SUM(CASE WHEN rep_id = -3 THEN booked_sales_dollars ELSE 0 END) AS DECIMAL(24,2)) AS house_booked_dollars,
           CAST(SUM(CASE WHEN rep_id = -3 THEN 0 ELSE booked_sales_dollars END) AS DECIMAL(24,2)) AS rep_booked_dollars
    FROM tiered GROUP BY home_branch_id, month_start_date
)
SELECT *, CASE WHEN booked_sales_dollars = 0 THEN NULL ELSE CAST(house_booked_dollars AS DOUBLE) / CAST(booked_sales_dollars AS DOUBLE) END AS house_share FROM s"""

BRANCH_RANK_BY_BOOKED_SQL = f"""WITH {_TIERED},
s AS (SELECT month_start_date, home_branch_id, CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars
      FROM tiered WHERE home_branch_id IS NOT NULL GROUP BY month_start_date, home_branch_id)
SELECT month_start_date, home_branch_id, booked_sales_dollars,
       CAST(RANK() OVER (PARTITION BY month_start_date ORDER BY booked_sales_dollars DESC) AS INT) AS booked_rank,
       CAST(COUNT(*) OVER (PARTITION BY month_start_date) AS INT) AS branch_count
FROM s"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'dim_sales_rep' AS child_table, 'home_branch_id' AS child_column, home_branch_id AS orphan_value, COUNT(*) AS row_count
FROM dim_sales_rep WHERE home_branch_id IS NOT NULL AND home_branch_id NOT IN (SELECT branch_id FROM dim_branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'fact_quote_events', 'project_type_id', project_type_id, COUNT(*) FROM fact_quote_events
WHERE project_type_id IS NOT NULL AND project_type_id NOT IN (SELECT project_type_id FROM dim_project_type WHERE project_type_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'fact_booked_sales_lines', 'project_type_id', project_type_id, COUNT(*) FROM fact_booked_sales_lines
WHERE project_type_id IS NOT NULL AND project_type_id NOT IN (SELECT project_type_id FROM dim_project_type WHERE project_type_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'fact_quote_events', 'customer_id', customer_id, COUNT(*) FROM fact_quote_events
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer_account WHERE customer_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'fact_booked_sales_lines', 'customer_id', customer_id, COUNT(*) FROM fact_booked_sales_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer_account WHERE customer_id IS NOT NULL) GROUP BY 3"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT 'fact_quote_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_quote_events)) AS BIGINT) AS exact_repeat_rows,
       CAST(COUNT(DISTINCT quote_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT COUNT(*) FROM (SELECT quote_id FROM (SELECT DISTINCT * FROM fact_quote_events) GROUP BY quote_id HAVING COUNT(*) > 1)) AS BIGINT) AS multi_version_ids
FROM fact_quote_events
UNION ALL
SELECT 'fact_booked_sales_lines', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_booked_sales_lines)),
       COUNT(DISTINCT order_line_id),
       (SELECT COUNT(*) FROM (SELECT order_line_id FROM (SELECT DISTINCT * FROM fact_booked_sales_lines) GROUP BY order_line_id HAVING COUNT(*) > 1))
FROM fact_booked_sales_lines
UNION ALL
SELECT 'fact_rep_goals', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_rep_goals)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT rep_id, month_start_date FROM fact_rep_goals)),
       (SELECT COUNT(*) FROM (SELECT rep_id, month_start_date FROM (SELECT DISTINCT * FROM fact_rep_goals) GROUP BY 1, 2 HAVING COUNT(*) > 1))
FROM fact_rep_goals"""

EXTRACT_LATENESS_SQL = """
WITH e AS (
    SELECT 'fact_quote_events' AS table_name, CAST(extracted_at AS DATE) AS extract_date, COALESCE(accepted_date, issued_date) AS ev FROM fact_quote_events
    UNION ALL
    SELECT 'fact_booked_sales_lines', CAST(extracted_at AS DATE), booked_date FROM fact_booked_sales_lines
)
SELECT table_name, extract_date, CAST(COUNT(*) AS BIGINT) AS rows_landed,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', ev, extract_date) > 2) AS BIGINT) AS late_rows,
       CAST(MAX(date_diff('day', ev, extract_date)) AS INT) AS max_lag_days
FROM e GROUP BY table_name, extract_date"""

QUOTE_ACCEPTANCE_LAG_SQL = f"""WITH {_BASE}
SELECT CAST(date_trunc('month', issued_date) AS DATE) AS issue_month, project_type_id,
       CAST(COUNT(*) AS BIGINT) AS issued_count,
       CAST(COUNT(accepted_date) AS BIGINT) AS accepted_count,
       CAST(COUNT(accepted_date) AS DOUBLE) / COUNT(*) AS cohort_closed_rate,
       CAST(COUNT(*) FILTER (WHERE date_trunc('month', accepted_date) = date_trunc('month', issued_date)) AS BIGINT) AS same_month_accepted,
       AVG(date_diff('day', issued_date, accepted_date)) AS avg_lag_days,
       CAST(MAX(date_diff('day', issued_date, accepted_date)) AS INT) AS max_lag_days
FROM cq WHERE issued_date BETWEEN {CAL_START} AND {CAL_END}
GROUP BY 1, 2"""

RECONCILE_FACTS_SQL = f"""WITH {_TIERED},
cal_months AS (SELECT DISTINCT month_start_date FROM cal),
raw AS (SELECT CAST(date_trunc('month', booked_date) AS DATE) AS m, SUM(revenue_amt) AS v FROM cl
        WHERE booked_date BETWEEN {CAL_START} AND {CAL_END} GROUP BY 1),
dly AS (SELECT CAST(date_trunc('month', activity_date) AS DATE) AS m, SUM(booked_sales_dollars) AS v,
               SUM(CASE WHEN rep_id IS NULL OR home_branch_id IS NULL OR operational_branch_id IS NULL OR project_type_id IS NULL
                        OR customer_id IS NULL THEN booked_sales_dollars ELSE 0 END) AS nk
        FROM daily WHERE activity_date BETWEEN {CAL_START} AND {CAL_END} GROUP BY 1),
mf AS (SELECT month_start_date AS m, SUM(booked_sales_dollars) AS v FROM tiered GROUP BY 1)
SELECT cal_months.month_start_date,
       CAST(COALESCE(raw.v, 0) AS DECIMAL(24,2)) AS raw_booked, CAST(COALESCE(dly.v, 0) AS DECIMAL(24,2)) AS daily_booked,
       CAST(COALESCE(dly.nk, 0) AS DECIMAL(24,2)) AS null_key_booked, CAST(COALESCE(mf.v, 0) AS DECIMAL(24,2)) AS monthly_booked,
       CAST(COALESCE(dly.v, 0) - COALESCE(dly.nk, 0) - COALESCE(mf.v, 0) AS DECIMAL(24,2)) AS gap
FROM cal_months LEFT JOIN raw ON raw.m = cal_months.month_start_date LEFT JOIN dly ON dly.m = cal_months.month_start_date
LEFT JOIN mf ON mf.m = cal_months.month_start_date"""

GOAL_COVERAGE_SQL = f"""WITH {_BASE},
mon AS (SELECT DISTINCT month_start_date FROM cal),
emp AS (SELECT r.rep_id, r.job_family_grouping, m.month_start_date FROM dim_sales_rep r CROSS JOIN mon m
        WHERE (r.hire_date IS NULL OR r.hire_date <= last_day(m.month_start_date))
          AND (r.termination_date IS NULL OR r.termination_date >= m.month_start_date)),
g AS (SELECT DISTINCT rep_id, month_start_date, goal_amount FROM fact_rep_goals)
SELECT e.month_start_date, e.job_family_grouping,
       CASE WHEN g.rep_id IS NULL THEN 'no_row' WHEN g.goal_amount IS NULL THEN 'null_goal' WHEN g.goal_amount = 0 THEN 'zero_goal'
            WHEN g.goal_amount > 0 THEN 'positive_goal' ELSE 'negative_goal' END AS goal_class,
       CAST(COUNT(*) AS BIGINT) AS rep_count
FROM emp e LEFT JOIN g ON g.rep_id = e.rep_id AND g.month_start_date = e.month_start_date
GROUP BY 1, 2, 3"""

POST_TERMINATION_ACTIVITY_SQL = f"""WITH {_BASE},
q AS (SELECT r.rep_id, COUNT(*) AS n FROM cq JOIN dim_sales_rep r ON r.rep_id = cq.rep_id
      WHERE r.termination_date IS NOT NULL AND cq.issued_date > r.termination_date GROUP BY 1),
l AS (SELECT r.rep_id, COUNT(*) AS n, SUM(cl.revenue_amt) AS v FROM cl JOIN dim_sales_rep r ON r.rep_id = cl.rep_id
      WHERE r.termination_date IS NOT NULL AND cl.booked_date > r.termination_date GROUP BY 1)
SELECT r.rep_id, r.termination_date, CAST(COALESCE(q.n, 0) AS BIGINT) AS quotes_after, CAST(COALESCE(l.n, 0) AS BIGINT) AS lines_after,
       CAST(l.v AS DECIMAL(24,2)) AS booked_dollars_after
FROM dim_sales_rep r LEFT JOIN q ON q.rep_id = r.rep_id LEFT JOIN l ON l.rep_id = r.rep_id
WHERE r.termination_date IS NOT NULL AND (COALESCE(q.n, 0) > 0 OR COALESCE(l.n, 0) > 0)"""

REP_SCORECARD_SQL = f"""WITH {_TIERED},
rs AS (
    SELECT t.rep_id, t.month_start_date,
           CAST(SUM(t.booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
           CAST(SUM(t.issued_quote_count) AS BIGINT) AS issued_quote_count,
           CAST(SUM(t.accepted_quote_count) AS BIGINT) AS accepted_quote_count,
           MAX(t.termination_repress) AS termination_repress, MAX(t.budget_tier) AS budget_tier,
           MAX(t.three_month_booked_tier) AS three_month_booked_tier, MAX(t.twelve_month_booked_tier) AS twelve_month_booked_tier
    FROM tiered t WHERE t.rep_id IN (SELECT rep_id FROM dim_sales_rep)
    GROUP BY t.rep_id, t.month_start_date
)
SELECT rs.rep_id, rs.month_start_date, rs.booked_sales_dollars, rs.issued_quote_count, rs.accepted_quote_count, g.goal_amount,
       CASE WHEN g.goal_amount IS NULL OR g.goal_amount = 0 THEN NULL ELSE CAST(rs.booked_sales_dollars AS DOUBLE) / CAST(g.goal_amount AS DOUBLE) END AS attainment,
       CASE WHEN rs.issued_quote_count = 0 THEN 0.0 ELSE CAST(rs.accepted_quote_count AS DOUBLE) / rs.issued_quote_count END AS closed_rate,
       rs.termination_repress, rs.budget_tier, rs.three_month_booked_tier, rs.twelve_month_booked_tier
FROM rs LEFT JOIN g1 g ON g.rep_id = rs.rep_id AND g.month_start_date = rs.month_start_date"""


_WEEKLY = f"""{_BASE},{_dense("week", "wa", "weekly")}"""

WEEKLY_FACT_SQL = f"WITH {_WEEKLY} SELECT * FROM weekly"

BOOKED_WEEKLY_PER_DAY_SQL = f"""WITH {_WEEKLY},
wwd AS (SELECT week_start_date, SUM(is_business_day) AS wd FROM cal GROUP BY 1)
SELECT w.home_branch_id, w.week_start_date, CAST(SUM(w.booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
       CAST(MAX(x.wd) AS BIGINT) AS working_days,
       CASE WHEN MAX(x.wd) = 0 THEN NULL ELSE CAST(SUM(w.booked_sales_dollars) AS DOUBLE) / MAX(x.wd) END AS booked_per_working_day
FROM weekly w JOIN wwd x ON x.week_start_date = w.week_start_date
GROUP BY w.home_branch_id, w.week_start_date"""

CHECK_PRIMARY_KEYS_SQL = """
WITH k AS (
    SELECT 'dim_branch' AS table_name, COALESCE(CAST(branch_id AS VARCHAR), 'NULL') AS key_text, branch_id IS NULL AS has_null FROM dim_branch
    UNION ALL SELECT 'dim_sales_rep', COALESCE(CAST(rep_id AS VARCHAR), 'NULL'), rep_id IS NULL FROM dim_sales_rep
    UNION ALL SELECT 'dim_customer_account', COALESCE(CAST(customer_id AS VARCHAR), 'NULL'), customer_id IS NULL FROM dim_customer_account
    UNION ALL SELECT 'dim_project_type', COALESCE(CAST(project_type_id AS VARCHAR), 'NULL'), project_type_id IS NULL FROM dim_project_type
    UNION ALL SELECT 'fact_rep_goals', COALESCE(CAST(rep_id AS VARCHAR), 'NULL') || '|' || COALESCE(strftime(month_start_date, '%Y-%m-%d'), 'NULL'),
                     rep_id IS NULL OR month_start_date IS NULL FROM fact_rep_goals
    UNION ALL SELECT 'fact_quote_events', COALESCE(CAST(quote_id AS VARCHAR), 'NULL') || '|' || COALESCE(strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f'), 'NULL'),
                     quote_id IS NULL OR extracted_at IS NULL FROM fact_quote_events
    UNION ALL SELECT 'fact_booked_sales_lines', COALESCE(CAST(order_line_id AS VARCHAR), 'NULL') || '|' || COALESCE(strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f'), 'NULL'),
                     order_line_id IS NULL OR extracted_at IS NULL FROM fact_booked_sales_lines
)
SELECT table_name, key_text, CASE WHEN bool_or(has_null) THEN 'null' ELSE 'duplicate' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count
FROM k GROUP BY table_name, key_text HAVING bool_or(has_null) OR COUNT(*) > 1"""

CUSTOMER_CONCENTRATION_TOP5_SQL = f"""WITH {_BASE},
pc AS (SELECT rep_id, customer_id, CAST(SUM(revenue_amt) AS DECIMAL(24,2)) AS booked_sales_dollars FROM cl
       WHERE booked_date BETWEEN {CAL_START} AND {CAL_END} AND rep_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY booked_sales_dollars DESC, customer_id) AS rk,
             SUM(booked_sales_dollars) OVER (PARTITION BY rep_id) AS tot FROM pc)
SELECT rep_id, CAST(rk AS INT) AS customer_rank, customer_id, booked_sales_dollars,
       CASE WHEN tot = 0 THEN NULL ELSE CAST(booked_sales_dollars AS DOUBLE) / CAST(tot AS DOUBLE) END AS share
FROM r WHERE rk <= 5"""

LATE_ROW_RESTATEMENT_SQL = f"""WITH {_BASE},
mon AS (SELECT DISTINCT month_start_date AS m, CAST(last_day(month_start_date) + INTERVAL 4 DAY AS TIMESTAMPTZ) AS close FROM cal),
at_close AS (
    SELECT mon.m, l.revenue_amt, l.booked_date,
           row_number() OVER (PARTITION BY mon.m, l.order_line_id ORDER BY l.extracted_at DESC) AS rn
    FROM mon JOIN fact_booked_sales_lines l ON l.extracted_at < mon.close
),
firsts AS (SELECT order_line_id, MIN(extracted_at) AS first_seen FROM fact_booked_sales_lines GROUP BY 1),
a AS (SELECT m, SUM(revenue_amt) AS v FROM at_close WHERE rn = 1 AND CAST(date_trunc('month', booked_date) AS DATE) = m GROUP BY m),
f AS (SELECT mon.m, SUM(cl.revenue_amt) AS v, COUNT(*) FILTER (WHERE fs.first_seen >= mon.close) AS late
      FROM mon JOIN cl ON CAST(date_trunc('month', cl.booked_date) AS DATE) = mon.m JOIN firsts fs ON fs.order_line_id = cl.order_line_id GROUP BY mon.m)
SELECT mon.m AS month_start_date, CAST(COALESCE(a.v, 0) AS DECIMAL(24,2)) AS booked_at_close, CAST(COALESCE(f.v, 0) AS DECIMAL(24,2)) AS booked_final,
       CAST(COALESCE(f.v, 0) - COALESCE(a.v, 0) AS DECIMAL(24,2)) AS restated, CAST(COALESCE(f.late, 0) AS BIGINT) AS late_line_count
FROM mon LEFT JOIN a ON a.m = mon.m LEFT JOIN f ON f.m = mon.m"""

GOAL_PACING_SQL = f"""WITH {_BASE},
g AS (SELECT DISTINCT rep_id, goal_amount FROM fact_rep_goals WHERE month_start_date = DATE '2026-03-01'),
r AS (SELECT g.rep_id, g.goal_amount, s.hire_date FROM g JOIN dim_sales_rep s ON s.rep_id = g.rep_id),
mtd AS (SELECT rep_id, SUM(revenue_amt) AS v FROM cl WHERE booked_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-16' GROUP BY 1),
x AS (SELECT r.rep_id, r.goal_amount, r.hire_date, CAST(COALESCE(mtd.v, 0) AS DECIMAL(24,2)) AS mtd_booked,
             CAST(ROUND(r.goal_amount * 11 / 22, 2) AS DECIMAL(24,2)) AS paced_goal
      FROM r LEFT JOIN mtd ON mtd.rep_id = r.rep_id)
SELECT rep_id, goal_amount, mtd_booked, 11 AS elapsed_days, 22 AS month_days, paced_goal,
       CASE WHEN paced_goal = 0 THEN NULL ELSE CAST(mtd_booked AS DOUBLE) / CAST(paced_goal AS DOUBLE) END AS pacing_ratio,
       CASE WHEN DATE '2026-03-01' < CAST(date_trunc('month', hire_date) AS DATE) THEN 'NA'
            WHEN date_diff('day', hire_date, DATE '2026-03-01') < 180 THEN '1-New Hire'
            WHEN goal_amount IS NULL THEN '6-No Monthly Goal'
            WHEN {_ratio_at_least('mtd_booked', 'paced_goal', '1.00')} THEN '5-Exceeding Goal'
            WHEN {_ratio_at_least('mtd_booked', 'paced_goal', '0.75')} THEN '4-Low Focus'
            WHEN {_ratio_at_least('mtd_booked', 'paced_goal', '0.50')} THEN '3-Medium Focus'
            ELSE '2-High Focus' END AS pacing_tier
FROM x"""

DRILL_THROUGH_ROWS_SQL = f"""WITH {_BASE}
SELECT d.*, r.rep_name, b.branch_name, p.project_type, c.customer_name
FROM daily d
LEFT JOIN dim_sales_rep r ON r.rep_id = d.rep_id
LEFT JOIN dim_branch b ON b.branch_id = d.home_branch_id
LEFT JOIN dim_project_type p ON p.project_type_id = d.project_type_id
LEFT JOIN dim_customer_account c ON c.customer_id = d.customer_id
WHERE d.activity_date >= DATE '2026-03-01' AND d.activity_date < DATE '2026-04-01' AND d.home_branch_id = 1001"""

NEW_HIRE_RAMP_SQL = f"""WITH {_TIERED},
x AS (SELECT t.rep_id, t.month_start_date, t.booked_sales_dollars,
             (year(t.month_start_date) * 12 + month(t.month_start_date)) - (year(r.hire_date) * 12 + month(r.hire_date)) AS tm
      FROM tiered t JOIN dim_sales_rep r ON r.rep_id = t.rep_id WHERE r.hire_date >= DATE '2024-01-01')
SELECT CAST(tm AS INT) AS tenure_month, CAST(COUNT(DISTINCT rep_id) AS BIGINT) AS rep_count,
       CAST(SUM(booked_sales_dollars) AS DECIMAL(24,2)) AS booked_sales_dollars,
       CAST(SUM(booked_sales_dollars) AS DOUBLE) / COUNT(DISTINCT rep_id) AS avg_booked_per_rep
FROM x WHERE tm >= 0 GROUP BY tm"""

BRANCH_GOAL_ATTAINMENT_SQL = f"""WITH {_TIERED},
rb AS (SELECT rep_id, month_start_date, SUM(booked_sales_dollars) AS b FROM tiered GROUP BY 1, 2),
gg AS (SELECT g.rep_id, g.month_start_date, g.goal_amount, s.home_branch_id FROM g1 g JOIN dim_sales_rep s ON s.rep_id = g.rep_id
       WHERE g.goal_amount IS NOT NULL AND g.month_start_date IN (SELECT month_start_date FROM months))
SELECT gg.home_branch_id, gg.month_start_date, CAST(COUNT(*) AS BIGINT) AS reps_with_goal,
       CAST(SUM(gg.goal_amount) AS DECIMAL(24,2)) AS goal_total, CAST(COALESCE(SUM(rb.b), 0) AS DECIMAL(24,2)) AS booked_total,
       CASE WHEN SUM(gg.goal_amount) = 0 THEN NULL ELSE CAST(COALESCE(SUM(rb.b), 0) AS DOUBLE) / CAST(SUM(gg.goal_amount) AS DOUBLE) END AS attainment
FROM gg LEFT JOIN rb ON rb.rep_id = gg.rep_id AND rb.month_start_date = gg.month_start_date
GROUP BY gg.home_branch_id, gg.month_start_date"""

REP_MULTI_BRANCH_REPORT_SQL = f"""WITH {_BASE},
e AS (SELECT rep_id, home_branch_id, issued_date AS d FROM cq WHERE issued_date BETWEEN {CAL_START} AND {CAL_END}
      UNION ALL SELECT rep_id, home_branch_id, booked_date FROM cl WHERE booked_date BETWEEN {CAL_START} AND {CAL_END}),
e2 AS (SELECT * FROM e WHERE rep_id IS NOT NULL AND home_branch_id IS NOT NULL),
agg AS (SELECT rep_id, COUNT(DISTINCT home_branch_id) AS n,
               arg_min(home_branch_id, d * 100000 + 0) AS x FROM e2 GROUP BY 1),
firsts AS (SELECT rep_id, home_branch_id AS fb FROM (SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY d, home_branch_id) rn FROM e2) WHERE rn = 1),
lasts AS (SELECT rep_id, home_branch_id AS lb FROM (SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY d DESC, home_branch_id) rn FROM e2) WHERE rn = 1),
cnt AS (SELECT rep_id, COUNT(DISTINCT home_branch_id) AS n FROM e2 GROUP BY 1)
SELECT c.rep_id, CAST(c.n AS INT) AS branch_count, f.fb AS first_branch_id, l.lb AS last_branch_id, s.home_branch_id AS roster_branch_id
FROM cnt c JOIN firsts f ON f.rep_id = c.rep_id JOIN lasts l ON l.rep_id = c.rep_id LEFT JOIN dim_sales_rep s ON s.rep_id = c.rep_id
WHERE c.n > 1"""


_NULL_KEY = "(rep_id IS NULL OR home_branch_id IS NULL OR operational_branch_id IS NULL OR project_type_id IS NULL OR customer_id IS NULL)"

QUARANTINE_RAW_FACTS_SQL = f"""WITH {_BASE}
SELECT 'fact_quote_events' AS table_name,
       CASE WHEN issued_date IS NULL THEN 'null_date' WHEN {_NULL_KEY} THEN 'null_key'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer_account WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN project_type_id NOT IN (SELECT project_type_id FROM dim_project_type WHERE project_type_id IS NOT NULL) THEN 'unknown_project_type'
            WHEN accepted_date < issued_date THEN 'accepted_before_issued' ELSE 'clean' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM cq GROUP BY 1, 2
UNION ALL
SELECT 'fact_booked_sales_lines',
       CASE WHEN booked_date IS NULL THEN 'null_date' WHEN {_NULL_KEY} THEN 'null_key'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer_account WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN project_type_id NOT IN (SELECT project_type_id FROM dim_project_type WHERE project_type_id IS NOT NULL) THEN 'unknown_project_type'
            ELSE 'clean' END,
       CAST(COUNT(*) AS BIGINT)
FROM cl GROUP BY 1, 2"""


def _column_rules_sql() -> str:
    from salesgrid.schemas import MAX_LENGTHS, NULLABLE_COLUMNS, RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            if (table, field.name) not in NULLABLE_COLUMNS:
                parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, 'not_null' AS rule, "
                             f"CAST(COUNT(*) FILTER (WHERE {field.name} IS NULL) AS BIGINT) AS violation_count FROM {table}")
            if field.name in MAX_LENGTHS:
                n = MAX_LENGTHS[field.name]
                parts.append(f"SELECT '{table}', '{field.name}', 'max_length_{n}', "
                             f"CAST(COUNT(*) FILTER (WHERE length({field.name}) > {n}) AS BIGINT) FROM {table}")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_RULES_SQL = _column_rules_sql()

# Every (query name, statement) pair defined above.
SEGMENT_MEASURES_SQL = f"""WITH {_TIERED},
chosen AS (
    SELECT * FROM (VALUES ('month', {LATEST}), ('quarter', {LATEST} - INTERVAL 2 MONTH), ('year', {LATEST} - INTERVAL 11 MONTH)) AS v(selection, since)
),
days AS (
    SELECT selection, count(DISTINCT month_start_date) AS months, sum(is_business_day) AS days
    FROM chosen JOIN cal ON month_start_date >= since GROUP BY selection
)
SELECT selection, customer_segment,
       CASE WHEN any_value(months) = 1 THEN sum(booked_sales_dollars) END AS booked_dollars,
       coalesce(sum(accepted_quote_count)::DOUBLE / nullif(sum(issued_quote_count), 0), 0) AS closed_rate,
       coalesce(sum(booked_sales_direct_margin)::DOUBLE / nullif(sum(booked_sales_dollars), 0)::DOUBLE, 0) AS direct_margin_pct,
       coalesce(sum(issued_quote_count)::DOUBLE / nullif(count(DISTINCT rep_id) * any_value(days), 0), 0) AS quotes_per_rep_per_day
FROM tiered JOIN chosen ON month_start_date >= since JOIN days USING (selection) LEFT JOIN dim_customer_account USING (customer_id)
GROUP BY selection, customer_segment"""

BOOKED_BY_BRANCH_OF_RECORD_SQL = f"""WITH {_BASE},
booked AS (
    SELECT order_line_id, rep_id, date_trunc('month', booked_date)::DATE AS month_start_date, home_branch_id AS stamped, revenue_amt, booked_date
    FROM cl WHERE booked_date BETWEEN {CAL_START} AND {CAL_END}
),
credited AS (
    SELECT b.*, CASE WHEN h.rep_id IS NULL THEN b.stamped ELSE h.home_branch_id END AS of_record
    FROM booked b ASOF LEFT JOIN (SELECT DISTINCT * FROM rep_branch_history) h ON b.rep_id = h.rep_id AND b.booked_date >= h.effective_from
)
SELECT month_start_date, home_branch_id, coalesce(sum(of_record_amt), 0) AS booked_of_record, coalesce(sum(stamped_amt), 0) AS booked_as_stamped
FROM (
    SELECT month_start_date, of_record AS home_branch_id, revenue_amt AS of_record_amt, NULL AS stamped_amt FROM credited
    UNION ALL
    SELECT month_start_date, stamped, NULL, revenue_amt FROM credited
) GROUP BY ALL"""

QUOTE_TO_BOOKING_CONVERSION_SQL = f"""WITH {_BASE},
quotes AS (
    SELECT quote_id, date_trunc('month', issued_date)::DATE AS issue_month, home_branch_id, accepted_date,
           EXISTS (SELECT 1 FROM quote_booking_links l JOIN cl USING (order_line_id) WHERE l.quote_id = cq.quote_id) AS booked
    FROM cq WHERE issued_date BETWEEN {CAL_START} AND {CAL_END}
),
dollars AS (
    SELECT issue_month, t.home_branch_id, sum(revenue_amt) AS booked_sales_dollars
    FROM (SELECT DISTINCT issue_month, home_branch_id, order_line_id FROM quotes JOIN quote_booking_links USING (quote_id)) t JOIN cl USING (order_line_id)
    GROUP BY ALL
)
SELECT q.issue_month, q.home_branch_id, count(*) AS issued_count, count(accepted_date) AS accepted_count, count(*) FILTER (booked) AS booked_count,
       count(*) FILTER (accepted_date IS NOT NULL AND NOT booked) AS accepted_not_booked, count(*) FILTER (booked) / count(*) AS conversion_rate,
       coalesce(any_value(d.booked_sales_dollars), 0) AS booked_sales_dollars
FROM quotes q LEFT JOIN dollars d ON q.issue_month = d.issue_month AND q.home_branch_id IS NOT DISTINCT FROM d.home_branch_id
GROUP BY q.issue_month, q.home_branch_id"""

LEADING_INDICATORS_SQL = f"""WITH {_TIERED},
reps_by_month AS (
    SELECT rep_id, month_start_date AS m, {", ".join(f"sum({c})::DOUBLE AS {c}" for c in MEASURES)}
    FROM tiered JOIN dim_sales_rep r USING (rep_id)
    WHERE budget_tier <> 'NA' AND job_family_grouping = 'Outside Sales' GROUP BY rep_id, month_start_date
),
long AS (UNPIVOT reps_by_month ON {", ".join(MEASURES)} INTO NAME indicator VALUE x),
grid AS (
    SELECT indicator, lead_months FROM unnest([{", ".join(f"'{c}'" for c in MEASURES)}]) AS i(indicator), unnest([1, 2, 3]) AS l(lead_months)
),
pairs AS (
    SELECT indicator, lead_months, x, r.booked_sales_dollars AS y
    FROM long, unnest([1, 2, 3]) AS l(lead_months), reps_by_month r WHERE r.rep_id = long.rep_id AND r.m = long.m + to_months(lead_months::INT)
)
SELECT indicator, lead_months::INT AS lead_months, count(y) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM grid LEFT JOIN pairs USING (indicator, lead_months) GROUP BY indicator, lead_months"""

SQL_BY_QUERY: dict[str, str] = {
    "segment_measures": SEGMENT_MEASURES_SQL,
    "booked_by_branch_of_record": BOOKED_BY_BRANCH_OF_RECORD_SQL,
    "quote_to_booking_conversion": QUOTE_TO_BOOKING_CONVERSION_SQL,
    "leading_indicators": LEADING_INDICATORS_SQL,
    "monthly_fact": MONTHLY_FACT_SQL,
    "termination_repress": TERMINATION_REPRESS_SQL,
    "rep_month_rollup": REP_MONTH_ROLLUP_SQL,
    "rep_month_rollup_summed": REP_MONTH_ROLLUP_SUMMED_SQL,
    "rep_month_tiers": REP_MONTH_TIERS_SQL,
    "kpi_booked_vs_prior": KPI_BOOKED_VS_PRIOR_SQL,
    "kpi_closed_rate": KPI_CLOSED_RATE_SQL,
    "kpi_direct_margin": KPI_DIRECT_MARGIN_SQL,
    "kpi_quotes_per_working_day": KPI_QUOTES_PER_WORKING_DAY_SQL,
    "kpi_tier_distribution": KPI_TIER_DISTRIBUTION_SQL,
    "kpi_building_type_mix": KPI_BUILDING_TYPE_MIX_SQL,
    "kpi_trailing_tier_distribution": KPI_TRAILING_TIER_DISTRIBUTION_SQL,
    "active_rep_headcount": ACTIVE_REP_HEADCOUNT_SQL,
    "measure_booked_dollars": MEASURE_BOOKED_DOLLARS_SQL,
    "measure_booked_prior_month": MEASURE_BOOKED_PRIOR_MONTH_SQL,
    "measure_booked_vs_prior_pct": MEASURE_BOOKED_VS_PRIOR_PCT_SQL,
    "measure_booked_last3_avg": MEASURE_BOOKED_LAST3_AVG_SQL,
    "measure_closed_rate": MEASURE_CLOSED_RATE_SQL,
    "measure_direct_margin_pct": MEASURE_DIRECT_MARGIN_PCT_SQL,
    "measure_quotes_per_rep_per_day": MEASURE_QUOTES_PER_REP_PER_DAY_SQL,
    "active_window_monthly_fact": ACTIVE_WINDOW_MONTHLY_FACT_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "scorecard": SCORECARD_SQL,
    "org_rollup": ORG_ROLLUP_SQL,
    "secure_rows": SECURE_ROWS_SQL,
    "house_account_share": HOUSE_ACCOUNT_SHARE_SQL,
    "branch_rank_by_booked": BRANCH_RANK_BY_BOOKED_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "duplicate_event_report": DUPLICATE_EVENT_REPORT_SQL,
    "extract_lateness": EXTRACT_LATENESS_SQL,
    "quote_acceptance_lag": QUOTE_ACCEPTANCE_LAG_SQL,
    "reconcile_facts": RECONCILE_FACTS_SQL,
    "goal_coverage": GOAL_COVERAGE_SQL,
    "post_termination_activity": POST_TERMINATION_ACTIVITY_SQL,
    "rep_scorecard": REP_SCORECARD_SQL,
    "weekly_fact": WEEKLY_FACT_SQL,
    "booked_weekly_per_day": BOOKED_WEEKLY_PER_DAY_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "customer_concentration_top5": CUSTOMER_CONCENTRATION_TOP5_SQL,
    "late_row_restatement": LATE_ROW_RESTATEMENT_SQL,
    "goal_pacing": GOAL_PACING_SQL,
    "drill_through_rows": DRILL_THROUGH_ROWS_SQL,
    "new_hire_ramp": NEW_HIRE_RAMP_SQL,
    "branch_goal_attainment": BRANCH_GOAL_ATTAINMENT_SQL,
    "rep_multi_branch_report": REP_MULTI_BRANCH_REPORT_SQL,
    "quarantine_raw_facts": QUARANTINE_RAW_FACTS_SQL,
    "check_column_rules": CHECK_COLUMN_RULES_SQL,
}
