"""The three warehouse tables: operator dimension, expense facts and expense summary.

`ExpenseModel` wires every stage lazily from the two raw tables, so each
report is one Catalyst plan from the ledger scan to the answer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import digits_only, is_valid_cnpj, normalize_state, strip_ws
from balancete.operators.dedup import (
    REGISTRY_COLUMNS,
    dedup_by_registration,
    dedup_prefer_active,
    dedup_prefer_state,
)
from balancete.plans.consolidate import consolidate_expenses
from balancete.plans.ingest import ingest_ledgers
from balancete.session import read_table
from balancete.sources.registry import parse_registries

FACT_COLUMNS = ["registro_ans", "cnpj", "razao_social", "ano", "trimestre", "vl_saldo_final"]
DIMENSION_COLUMNS = ["cnpj", "registro_ans", "razao_social", "modalidade", "uf", "situacao"]
SUMMARY_COLUMNS = ["razao_social", "uf", "total_despesas", "media_trimestral", "desvio_padrao"]

# Status of an operator seen in facts but in no registry.
UNKNOWN_STATUS = "DESCONHECIDA"
# State given to validated rows whose CNPJ has no registry state.
NO_STATE = "SEM_MATCH"


def fact_reject_reason() -> F.Column:
    """First failed load rule of a consolidated row, or null when the row loads."""
    reg = strip_ws("registro_ans")
    name = strip_ws("razao_social")
    cnpj = digits_only("cnpj")
    return (
        F.when(reg.isNull() | (reg == ""), "registro_ans")
        .when(name.isNull() | (name == ""), "razao_social")
        .when(~F.coalesce(cnpj.rlike("^[0-9]{14}$"), F.lit(False)), "cnpj")
        .when(F.col("vl_saldo_final").isNull(), "vl_saldo_final")
        .when(~F.coalesce(F.col("trimestre").between(1, 4), F.lit(False)), "trimestre")
    )


def with_reject_reason(consolidated: DataFrame) -> DataFrame:
    return consolidated.withColumn("reason", fact_reject_reason())


def build_expense_facts(consolidated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows: consolidated rows that pass the load rules, keys trimmed; negatives and zero stay. `keep` names other columns to keep."""
    kept = with_reject_reason(consolidated).filter(F.col("reason").isNull())
    return kept.select(
        *keep,
        strip_ws("registro_ans").alias("registro_ans"),
        digits_only("cnpj").alias("cnpj"),
        strip_ws("razao_social").alias("razao_social"),
        F.col("ano").cast("smallint").alias("ano"),
        F.col("trimestre").cast("smallint").alias("trimestre"),
        F.col("vl_saldo_final").cast("decimal(22,2)").alias("vl_saldo_final"),
    )


def fact_rejects(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows that fail the load rules, with the first failed rule as `reason`."""
    return with_reject_reason(consolidated).filter(F.col("reason").isNotNull())


def infer_missing_operators(facts: DataFrame, registry_operators: DataFrame) -> DataFrame:
    """Placeholder operators for fact CNPJs that no registry row explains.

    Name and registration come from the CNPJ's fact row with the lowest
    (registro_ans, razao_social); modality and state are unknown.
    """
    missing = facts.join(registry_operators.select("cnpj"), "cnpj", "left_anti")
    first = missing.groupBy("cnpj").agg(F.min(F.struct("registro_ans", "razao_social")).alias("m"))
    return first.select(
        F.col("m.registro_ans").alias("registro_ans"),
        "cnpj",
        F.col("m.razao_social").alias("razao_social"),
        F.lit(None).cast("string").alias("modalidade"),
        F.lit(None).cast("string").alias("uf"),
        F.lit(UNKNOWN_STATUS).alias("situacao"),
    )


def build_operator_dimension(registry: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per CNPJ: the preferred registry row, plus placeholders for unknown fact CNPJs."""
    active = dedup_prefer_active(registry)
    return active.select(*DIMENSION_COLUMNS).unionByName(
        infer_missing_operators(facts, active).select(*DIMENSION_COLUMNS)
    )


def upsert_operators(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming registry rows into a stored dimension by CNPJ.

    Incoming non-null attributes win; a stored ATIVA status is never
    downgraded. Rows on one side only pass through. Idempotent: merging the
    same rows again changes nothing.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in REGISTRY_COLUMNS])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in REGISTRY_COLUMNS])
    j = s.join(i, s["s_cnpj"] == i["i_cnpj"], "full")
    both = F.col("s_cnpj").isNotNull() & F.col("i_cnpj").isNotNull()

    def pick(c: str) -> F.Column:
        return F.when(both, F.coalesce(F.col(f"i_{c}"), F.col(f"s_{c}"))).otherwise(
            F.coalesce(F.col(f"s_{c}"), F.col(f"i_{c}"))
        ).alias(c)

    status = (
        F.when(both & (F.col("s_situacao") == "ATIVA"), F.lit("ATIVA"))
        .when(both, F.col("i_situacao"))
        .otherwise(F.coalesce(F.col("s_situacao"), F.col("i_situacao")))
        .alias("situacao")
    )
    out = j.select(
        pick("registro_ans"),
        F.coalesce(F.col("s_cnpj"), F.col("i_cnpj")).alias("cnpj"),
        pick("razao_social"),
        pick("modalidade"),
        pick("uf"),
        status,
    )
    return out


def validation_reason() -> F.Column:
    """First failed validation rule of a consolidated row (name, amount, cnpj), or 'kept'."""
    name = strip_ws("razao_social")
    return (
        F.when(name.isNull() | (name == ""), "name")
        .when(F.col("vl_saldo_final").isNull() | (F.col("vl_saldo_final") < 0), "amount")
        .when(~is_valid_cnpj("cnpj"), "cnpj")
        .otherwise("kept")
    )


def validated_rows(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows with a name, a non-negative amount and a valid CNPJ."""
    return consolidated.filter(validation_reason() == "kept")


def enrich_by_tax_id(validated: DataFrame, by_cnpj: DataFrame) -> DataFrame:
    """Attach registration, modality and state by CNPJ; a missing state becomes SEM_MATCH.

    The row's own registration stays; the registry's is `registro_ans_cadastro`.
    """
    r = by_cnpj.select(
        F.col("cnpj").alias("_r_cnpj"),
        F.col("registro_ans").alias("registro_ans_cadastro"),
        "modalidade",
        F.col("uf").alias("_r_uf"),
    )
    j = validated.join(r, validated["cnpj"] == r["_r_cnpj"], "left")
    return j.select(
        *[validated[c] for c in validated.columns],
        "registro_ans_cadastro",
        "modalidade",
        F.coalesce(F.col("_r_uf"), F.lit(NO_STATE)).alias("uf"),
    )


def summarize_expenses(enriched: DataFrame) -> DataFrame:
    """Per (trimmed legal name, state): total, mean and sample deviation, rounded to cents.

    Companies that share a name and a state merge, as the summary is keyed by
    name. Sorted by total, largest first.
    """
    from balancete.functions import mean_rounded

    g = enriched.groupBy(strip_ws("razao_social").alias("razao_social"), "uf").agg(
        F.sum("vl_saldo_final").alias("_sum"),
        F.count("vl_saldo_final").alias("_n"),
        F.stddev_samp("vl_saldo_final").alias("_sd"),
    )
    return g.select(
        "razao_social",
        "uf",
        F.col("_sum").cast("decimal(22,2)").alias("total_despesas"),
        mean_rounded(F.col("_sum"), F.col("_n"), 2, "decimal(22,2)").alias("media_trimestral"),
        F.round(F.col("_sd").cast("decimal(38,6)"), 2).cast("decimal(22,2)").alias("desvio_padrao"),
    ).orderBy(F.desc("total_despesas"), "razao_social", "uf")


def load_summary_table(summary: DataFrame) -> DataFrame:
    """Summary rows as stored: SEM_MATCH state becomes null, other states are normalised."""
    uf = F.when(F.col("uf") == NO_STATE, F.lit(None).cast("string")).otherwise(normalize_state("uf"))
    name = strip_ws("razao_social")
    kept = summary.filter(name.isNotNull() & (name != "") & F.col("total_despesas").isNotNull())
    return kept.select("razao_social", uf.alias("uf"), "total_despesas", "media_trimestral", "desvio_padrao")


class ExpenseModel:
    """Every stage of the warehouse, built lazily from raw ledger and registry lines."""

    def __init__(self, ledger_lines: DataFrame, registry_lines: DataFrame):
        self.ledger_lines = ledger_lines
        self.registry_lines = registry_lines

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ExpenseModel":
        return cls(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "registry_lines"))

    @cached_property
    def registry(self) -> DataFrame:
        return parse_registries(self.registry_lines)

    @cached_property
    def by_registration(self) -> DataFrame:
        return dedup_by_registration(self.registry)

    @cached_property
    def by_cnpj_state(self) -> DataFrame:
        return dedup_prefer_state(self.registry)

    @cached_property
    def registry_operators(self) -> DataFrame:
        return dedup_prefer_active(self.registry)

    @cached_property
    def totals(self) -> DataFrame:
        return ingest_ledgers(self.ledger_lines)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate_expenses(self.totals, self.by_registration)

    @cached_property
    def facts(self) -> DataFrame:
        return build_expense_facts(self.consolidated)

    @cached_property
    def rejects(self) -> DataFrame:
        return fact_rejects(self.consolidated)

    @cached_property
    def dimension(self) -> DataFrame:
        return build_operator_dimension(self.registry, self.facts)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_by_tax_id(validated_rows(self.consolidated), self.by_cnpj_state)

    @cached_property
    def summary(self) -> DataFrame:
        return summarize_expenses(self.enriched)

    @cached_property
    def summary_table(self) -> DataFrame:
        return load_summary_table(self.summary)
