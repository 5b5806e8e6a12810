"""Tier rules as ordered ``when`` chains. The first matching branch wins; a comparison with NULL
never matches, so NULL inputs fall through to the later branches exactly as in SQL ``CASE``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesgrid import config as C
from salesgrid.config import Settings


def ratio_at_least(numerator: Column, denominator: Column, threshold: Decimal) -> Column:
    """Exact test of ``numerator / denominator >= threshold`` on decimals, by cross-multiplying.

    Dividing decimals first would round the ratio (749,999.99 / 1,000,000 could become 0.75).
    The test is NULL when either side is NULL and when the denominator is 0, like ``x / NULLIF(d, 0)``.
    """
    limit = denominator * F.lit(threshold)
    return (
        F.when(denominator > 0, numerator >= limit)
        .when(denominator < 0, numerator <= limit)
        .otherwise(F.lit(None).cast("boolean"))
    )


def tenure_guards(month: Column, hire_date: Column, settings: Settings) -> Column:
    """The guards every tier shares: before the hire month, and fewer than ``new_hire_days``."""
    return F.when(month < F.trunc(hire_date, "month"), F.lit(C.TIER_NA)).when(
        F.datediff(month, hire_date) < settings.new_hire_days, F.lit(C.TIER_NEW_HIRE)
    )


def budget_tier(
    month: Column, hire_date: Column, has_goal: Column, goal: Column, booked: Column, settings: Settings
) -> Column:
    """Goal-attainment tier of a rep-month.

    ``has_goal`` is the 0/1 goal flag; a zero goal makes the ratio NULL and lands in 2-High Focus.
    """
    return (
        tenure_guards(month, hire_date, settings)
        .when((has_goal == 0) | goal.isNull(), F.lit(C.TIER_NO_GOAL))
        .when(ratio_at_least(booked, goal, settings.attainment_exceeding), F.lit(C.TIER_EXCEEDING))
        .when(ratio_at_least(booked, goal, settings.attainment_low_focus), F.lit(C.TIER_LOW_FOCUS))
        .when(ratio_at_least(booked, goal, settings.attainment_medium_focus), F.lit(C.TIER_MEDIUM_FOCUS))
        .otherwise(F.lit(C.TIER_HIGH_FOCUS))
    )


def trailing_tier(
    month: Column, hire_date: Column, trailing_total: Column, low_focus: Decimal, medium_focus: Decimal,
    settings: Settings,
) -> Column:
    """Tier on a trailing booked-dollar total (the monthly average times the window length)."""
    return (
        tenure_guards(month, hire_date, settings)
        .when(trailing_total >= F.lit(low_focus), F.lit(C.TIER_LOW_FOCUS))
        .when(trailing_total >= F.lit(medium_focus), F.lit(C.TIER_MEDIUM_FOCUS))
        .otherwise(F.lit(C.TIER_HIGH_FOCUS))
    )


def three_month_tier(month: Column, hire_date: Column, last3: Column, settings: Settings) -> Column:
    return trailing_tier(
        month, hire_date, last3, settings.three_month_low_focus, settings.three_month_medium_focus, settings
    )


def twelve_month_tier(month: Column, hire_date: Column, last12: Column, settings: Settings) -> Column:
    return trailing_tier(
        month, hire_date, last12, settings.twelve_month_low_focus, settings.twelve_month_medium_focus, settings
    )
