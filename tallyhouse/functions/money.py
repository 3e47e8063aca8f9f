"""Money arithmetic: exact decimals, rounded half away from zero only when stored."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str) -> Column:
    """A decimal literal; never a float, which would turn the expression into a double."""
    return F.lit(Decimal(value))


def round_half_away(c: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(c, places)


def to_money(c: Column) -> Column:
    """Round once to cents and store as ``decimal(14,2)``."""
    return F.round(c, 2).cast("decimal(14,2)")


def to_money6(c: Column) -> Column:
    """Round to six places and store as ``decimal(14,6)``."""
    return F.round(c, 6).cast("decimal(14,6)")


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of a sum over a count, computed as an exact decimal quotient, then rounded.

    Averaging doubles and rounding the double would misround values such as 1.005.
    """
    quotient = total.cast("decimal(30,6)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(quotient, places))
