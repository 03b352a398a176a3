"""Exact decimal rounding, half away from zero.

Spark's decimal division keeps a limited number of digits and rounds them
before any later `round`, so rounding a mean or a ratio twice can move a
value that sits near half a cent. These helpers do the division in integers
instead and round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """A two-place decimal as an integer number of cents."""
    return (amount * F.lit(100)).cast(_INT)


def round_ratio(num: Column, den: Column, scale: int, out_type: str) -> Column:
    """num / den rounded half away from zero to `scale` places; null when den is 0 or null.

    Both arguments must be integer-valued.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast(_INT)  # exact: a - a % b is a multiple of b
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, (signed * unit).cast(out_type))


def mean_rounded(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """Mean of two-place amounts (their sum and count) rounded to `scale` places."""
    return round_ratio(cents(total), count * F.lit(100), scale, out_type)


def percent_change(new: Column, base: Column, scale: int = 2, out_type: str = "decimal(38,2)") -> Column:
    """(new - base) / base * 100 rounded to `scale` places; null for a zero or null base."""
    return round_ratio(cents(new - base) * F.lit(100), cents(base), scale, out_type)
