"""Quarter periods taken from ledger member names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.text import _col

# one digit for the quarter, a capital T, four digits for the year: '1T2025'
PERIOD_PATTERN = r"(\d)T(\d{4})"


def member_base_name(member: Column | str) -> Column:
    """The part of a member path after its last '/'."""
    return F.substring_index(_col(member), "/", -1)


def member_period(member: Column | str) -> tuple[Column, Column]:
    """(ano, trimestre) as smallint from the first period match in the base name; nulls if none.

    The quarter is not range-checked: '5T2025' gives quarter 5.
    """
    m = F.regexp_extract(member_base_name(member), PERIOD_PATTERN, 0)
    ano = F.when(m != "", F.substring(m, 3, 4).cast("smallint"))
    tri = F.when(m != "", F.substring(m, 1, 1).cast("smallint"))
    return ano, tri


def period_key(ano: Column | str, trimestre: Column | str) -> Column:
    """Sortable integer period: ano * 10 + trimestre."""
    return (_col(ano).cast("int") * 10 + _col(trimestre).cast("int")).cast("int")
