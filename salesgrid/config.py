"""Business settings shared by every job: calendar, house account, job family and tier rules.

The thresholds are business policy, not physics, so they live here as defaults that a caller can
override with ``dataclasses.replace(DEFAULT, ...)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Columns that identify one series of activity: who sold, where, what and to whom.
KEYS: tuple[str, ...] = (
    "rep_id",
    "home_branch_id",
    "operational_branch_id",
    "project_type_id",
    "customer_id",
)

# The seven additive measures of the daily, weekly and monthly facts.
COUNT_MEASURES: tuple[str, ...] = (
    "issued_quote_count",
    "accepted_quote_count",
    "booked_sales_count",
)
MONEY_MEASURES: tuple[str, ...] = (
    "issued_quote_dollars",
    "issued_quote_direct_margin",
    "booked_sales_dollars",
    "booked_sales_direct_margin",
)
MEASURES: tuple[str, ...] = (
    "issued_quote_count",
    "issued_quote_dollars",
    "issued_quote_direct_margin",
    "accepted_quote_count",
    "booked_sales_count",
    "booked_sales_dollars",
    "booked_sales_direct_margin",
)

# Measures that get prior-period and trailing-3 comparison columns; booked dollars also get trailing-12.
COMPARED: tuple[str, ...] = (
    "issued_quote_count",
    "issued_quote_dollars",
    "accepted_quote_count",
    "booked_sales_dollars",
)

# Tier labels, in the order of their leading number.
TIER_NA = "NA"
TIER_NEW_HIRE = "1-New Hire"
TIER_HIGH_FOCUS = "2-High Focus"
TIER_MEDIUM_FOCUS = "3-Medium Focus"
TIER_LOW_FOCUS = "4-Low Focus"
TIER_EXCEEDING = "5-Exceeding Goal"
TIER_NO_GOAL = "6-No Monthly Goal"
TIER_LABELS: tuple[str, ...] = (
    TIER_NA,
    TIER_NEW_HIRE,
    TIER_HIGH_FOCUS,
    TIER_MEDIUM_FOCUS,
    TIER_LOW_FOCUS,
    TIER_EXCEEDING,
    TIER_NO_GOAL,
)


@dataclass(frozen=True)
class Settings:
    """Parameters of a refresh. Every job takes one; ``DEFAULT`` matches the published calendar."""

    calendar_start: date = date(2025, 1, 1)
    calendar_end: date = date(2026, 3, 31)
    # Booked revenue with no rep sits on this id.
    house_rep_id: int = -3
    # Exact job-family text of field reps; case and spaces count.
    outside_family: str = "Outside Sales"
    # Reps with fewer days of tenure on the first of the month are new hires.
    new_hire_days: int = 180
    # Goal attainment cut-offs for 5-Exceeding, 4-Low Focus and 3-Medium Focus.
    attainment_exceeding: Decimal = Decimal("1.00")
    attainment_low_focus: Decimal = Decimal("0.75")
    attainment_medium_focus: Decimal = Decimal("0.50")
    # Trailing booked-dollar totals for 4-Low Focus and 3-Medium Focus (3 x 30,000 and 3 x 15,000).
    three_month_low_focus: Decimal = Decimal("90000")
    three_month_medium_focus: Decimal = Decimal("45000")
    # Same rule over twelve months (12 x 30,000 and 12 x 15,000).
    twelve_month_low_focus: Decimal = Decimal("360000")
    twelve_month_medium_focus: Decimal = Decimal("180000")
    # How a rep's trailing totals combine over its series: "max" (as the stored job does) or "sum".
    trailing_rule: str = "max"


DEFAULT = Settings()
