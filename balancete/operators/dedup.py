"""Keep one registry row per key under an explicit, total preference order.

Each rule is a `row_number() == 1` window. Catalyst turns that filter into a
window group limit that keeps one row per key on each map task before the
shuffle, so a key with many rows costs no more than a key with one.
Ties are broken on every column, so the winner never depends on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import registration_key

REGISTRY_COLUMNS = ["registro_ans", "cnpj", "razao_social", "modalidade", "uf", "situacao"]


def active_first() -> Column:
    """ATIVA sorts before CANCELADA (and before anything else)."""
    return F.when(F.col("situacao") == "ATIVA", 0).when(F.col("situacao") == "CANCELADA", 1).otherwise(2)


def first_per_key(df: DataFrame, key: list[str] | str, order: list[Column]) -> DataFrame:
    """The first row of each key under `order`."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_by_registration(registry: DataFrame) -> DataFrame:
    """One registry row per registration number (leading zeros removed), for the identity join.

    Prefers ATIVA, then registro_ans, cnpj, razao_social, uf, modalidade
    ascending in binary order with nulls last.
    """
    rows = registry.filter(F.col("registro_ans").isNotNull()).withColumn("reg_key", registration_key("registro_ans"))
    order = [
        active_first(),
        *[F.col(c).asc_nulls_last() for c in ("registro_ans", "cnpj", "razao_social", "uf", "modalidade")],
    ]
    best = first_per_key(rows.filter(F.col("reg_key").isNotNull()), "reg_key", order)
    return best.select("reg_key", *REGISTRY_COLUMNS)


def dedup_prefer_state(registry: DataFrame) -> DataFrame:
    """One registry row per CNPJ for enrichment: rows with a state first, then ATIVA, then text order."""
    order = [
        F.col("uf").isNull(),
        active_first(),
        *[F.col(c).asc_nulls_last() for c in ("registro_ans", "razao_social", "uf", "modalidade")],
    ]
    return first_per_key(registry, "cnpj", order).select(*REGISTRY_COLUMNS)


def dedup_prefer_active(registry: DataFrame) -> DataFrame:
    """One row per well-shaped CNPJ (14 digits, named) for the dimension: ATIVA first, lowest registration."""
    rows = registry.filter(F.col("razao_social").isNotNull() & F.col("cnpj").rlike("^[0-9]{14}$"))
    order = [
        active_first(),
        *[F.col(c).asc_nulls_last() for c in ("registro_ans", "razao_social", "uf", "modalidade")],
    ]
    return first_per_key(rows, "cnpj", order).select(*REGISTRY_COLUMNS)
