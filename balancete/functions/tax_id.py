"""CNPJ (company tax identifier) check digits as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.text import _col, digits_only

# Check-digit weights for the 13th and the 14th digit of a CNPJ.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _digit(d: Column, pos: int) -> Column:
    # ascii - 48 never throws, unlike a cast, on a short string
    return F.ascii(F.substring(d, pos, 1)) - F.lit(48)


def _check_digit(d: Column, weights) -> Column:
    total = sum((_digit(d, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def is_valid_cnpj(c: Column | str) -> Column:
    """True for 14 digits (after removing punctuation), not all equal, with correct check digits."""
    d = digits_only(_col(c))
    shaped = (F.length(d) == 14) & ~d.rlike(r"^(\d)\1{13}$")
    ok = (_digit(d, 13) == _check_digit(d, FIRST_WEIGHTS)) & (_digit(d, 14) == _check_digit(d, SECOND_WEIGHTS))
    return F.coalesce(shaped & ok, F.lit(False))
