"""Brazilian-format money text ('1.234,56') to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.text import _col, strip_ws

# Text that a CSV reader treats as a missing value rather than a bad amount.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "None", "nan", "NaN", "n/a")

AMOUNT_TYPE = "decimal(26,6)"


def _is_missing(t: Column, tokens) -> Column:
    return t.isNull() | (t == "") | t.isin(list(tokens))


def amount_text(c: Column | str) -> Column:
    """The trimmed amount text, the input of `parse_amount` and `amount_is_bad`."""
    return strip_ws(_col(c))


def parse_amount(c: Column | str, tokens=MISSING_TOKENS, trimmed: bool = False) -> Column:
    """Parse a Brazilian amount: drop every '.', read ',' as the decimal point.

    Empty text and missing-value tokens give null; so does unparsable text,
    which `amount_is_bad` tells apart. A dot-decimal '1234.56' reads as 123456,
    exactly as the locale rule says.
    """
    t = _col(c) if trimmed else strip_ws(_col(c))
    # translate maps ',' to '.' and deletes '.', in one pass
    value = F.translate(t, ",.", ".").try_cast(AMOUNT_TYPE)
    return F.when(~_is_missing(t, tokens), value)


def amount_is_bad(c: Column | str, tokens=MISSING_TOKENS, trimmed: bool = False) -> Column:
    """True when the text is present but does not parse as an amount."""
    t = _col(c) if trimmed else strip_ws(_col(c))
    return ~_is_missing(t, tokens) & F.translate(t, ",.", ".").try_cast(AMOUNT_TYPE).isNull()
