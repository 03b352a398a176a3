"""Consolidation: attach CNPJ and legal name to expense totals by registration number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSOLIDATED_COLUMNS = [
    "archive",
    "member",
    "registro_ans",
    "ano",
    "trimestre",
    "vl_saldo_final",
    "cnpj",
    "razao_social",
]


def consolidate_expenses(totals: DataFrame, by_registration: DataFrame) -> DataFrame:
    """Left join of totals to one registry row per registration; the row count is preserved.

    Totals are aggregated before this join, and the registry side holds one
    row per key, so no key is hot. Spark broadcasts the registry only when its
    measured size is under the broadcast threshold, else it sort-merges.
    """
    reg = by_registration.select(
        F.col("reg_key"), F.col("cnpj"), F.col("razao_social")
    )
    j = totals.join(reg, totals["registro_ans"] == reg["reg_key"], "left")
    return j.select(*[totals[c] for c in CONSOLIDATED_COLUMNS[:6]], reg["cnpj"], reg["razao_social"])
