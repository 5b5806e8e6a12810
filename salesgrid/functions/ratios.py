"""Amounts, and ratios with the reporting conventions for empty denominators and rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def safe_ratio(numerator: Column, denominator: Column, default: Column | float | None = None) -> Column:
    """``numerator / denominator`` in double precision; ``default`` (NULL if omitted) when the
    denominator is 0 or NULL."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    fallback = F.lit(None).cast("double") if default is None else F.lit(default).cast("double")
    return F.when((denominator.isNull()) | (denominator == 0), fallback).otherwise(ratio)


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` places; negative zero becomes 0.0.

    The value is scaled first and rounded to an integer, so the decision is taken on the scaled
    double itself (1.005 is stored just below 1.005 and rounds to 1.0), not on its decimal text.
    """
    scale = float(10**digits)
    rounded = F.round(x * F.lit(scale), 0) / F.lit(scale)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def percent(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded for reports; NULL on a zero denominator."""
    return round_half_away(safe_ratio(numerator, denominator) * 100.0, digits)


def cents(money: Column) -> Column:
    """An amount with two decimal places as a whole number, which Spark adds up much faster than wide decimals."""
    return (money * 100).cast("long")


def from_cents(total: Column, money: DataType) -> Column:
    """Whole cents as an amount again."""
    return (total * F.lit(Decimal("0.01"))).cast(money)
