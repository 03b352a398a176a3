"""Single lookups against the catalogue (the operator dimension) and the facts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.plans.warehouse import DIMENSION_COLUMNS


def _digits(c: str | None) -> str:
    return re.sub(r"[^0-9]", "", c or "")


def operator_detail(catalogue: DataFrame, cnpj: str | None) -> DataFrame:
    """The catalogue row of one CNPJ (punctuation accepted); empty when not found."""
    return catalogue.filter(F.col("cnpj") == F.lit(_digits(cnpj))).select(*DIMENSION_COLUMNS)


def history_rows(facts: DataFrame) -> DataFrame:
    """Every fact row with its sequence number within its CNPJ, in time order.

    Partitioned by CNPJ: one operator's facts are one row per member file and
    quarter, so no partition grows with the ledger.
    """
    w = Window.partitionBy("cnpj").orderBy("ano", "trimestre", "vl_saldo_final", "registro_ans")
    return facts.select(
        "cnpj", F.row_number().over(w).cast("int").alias("seq"), "ano", "trimestre", "vl_saldo_final"
    )


def operator_history(facts: DataFrame, cnpj: str | None) -> DataFrame:
    """One operator's fact rows in time order, numbered from 1; no rows for an unknown CNPJ."""
    one = facts.filter(F.col("cnpj") == F.lit(_digits(cnpj)))
    return history_rows(one).select("seq", "ano", "trimestre", "vl_saldo_final")
