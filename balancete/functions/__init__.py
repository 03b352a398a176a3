"""Column expressions: amounts, text clean-up, tax identifiers, periods, rounding."""

from balancete.functions.amounts import MISSING_TOKENS, parse_amount, amount_is_bad
from balancete.functions.period import member_base_name, member_period, period_key
from balancete.functions.rounding import cents, round_ratio, mean_rounded, percent_change
from balancete.functions.tax_id import is_valid_cnpj
from balancete.functions.text import (
    blank_to_null,
    digits_only,
    normalize_state,
    registration_key,
    repair_encoding,
    split_quoted,
    strip_ws,
)

__all__ = [
    "MISSING_TOKENS",
    "parse_amount",
    "amount_is_bad",
    "member_base_name",
    "member_period",
    "period_key",
    "cents",
    "round_ratio",
    "mean_rounded",
    "percent_change",
    "is_valid_cnpj",
    "blank_to_null",
    "digits_only",
    "normalize_state",
    "registration_key",
    "repair_encoding",
    "split_quoted",
    "strip_ws",
]
