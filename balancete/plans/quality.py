"""Data-quality checks over the raw ledgers, the registries and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import is_valid_cnpj, member_period, normalize_state, repair_encoding
from balancete.plans.warehouse import validation_reason
from balancete.functions import amount_is_bad
from balancete.sources.ledger import (
    LINE_KEY,
    MEMBER_KEY,
    annotate_lines,
    distinct_lines,
    expense_or_surplus_lines,
    ingestible_lines,
    is_expense,
    member_attributes,
    missing_columns,
)
from balancete.sources.registry import registry_fields


def _members(lines: DataFrame) -> DataFrame:
    """One row per (archive, member) with its header. All lines of a member share the header."""
    return lines.groupBy(*MEMBER_KEY).agg(F.first("header").alias("header"))


def require_columns(lines: DataFrame) -> DataFrame:
    """Per member: whether the header names the columns ingestion needs, and which are missing."""
    m = _members(lines)
    miss = missing_columns()
    return m.select(*MEMBER_KEY, (F.size(miss) == 0).alias("header_ok"), miss.alias("missing"))


def period_from_member(lines: DataFrame) -> DataFrame:
    """Per member: year and quarter from its file name (nulls when the name has none)."""
    m = lines.select(*MEMBER_KEY).distinct()
    ano, tri = member_period("member")
    return m.select(*MEMBER_KEY, ano.alias("ano"), tri.alias("trimestre"))


def reject_bad_files(lines: DataFrame) -> DataFrame:
    """Per ingestible member: bad-amount expense lines, surplus lines, and whether it is dropped."""
    members = member_attributes(lines).filter(F.col("header_ok") & F.col("ano").isNotNull()).select(*MEMBER_KEY)
    d = distinct_lines(expense_or_surplus_lines(lines))
    g = d.groupBy(*MEMBER_KEY).agg(
        F.count_if(F.col("expense") & F.col("bad")).alias("b"), F.count_if(F.col("surplus")).alias("s")
    )
    j = members.join(g, MEMBER_KEY, "left")
    bad = F.coalesce(F.col("b"), F.lit(0)).cast("bigint")
    sur = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
    return j.select(*MEMBER_KEY, bad.alias("bad_amount_lines"), sur.alias("surplus_lines"), ((bad > 0) | (sur > 0)).alias("dropped"))


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Per distinct ledger line: its closing balance as a decimal, and whether the text is unparsable."""
    return distinct_lines(annotate_lines(lines).select(*LINE_KEY, "amount", "bad"))


def duplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Line identities delivered more than once, with the number of copies."""
    g = lines.groupBy(*LINE_KEY).agg(F.count("*").cast("bigint").alias("copies"))
    return g.filter(F.col("copies") > 1)


def _line_date() -> F.Column:
    d = F.col("data")
    iso = F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
    br = F.when(d.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(d, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def late_ledger_lines(lines: DataFrame) -> DataFrame:
    """Per member with a period: lines dated outside the member's quarter (or undated), and all lines."""
    ano, tri = member_period("member")
    dt = _line_date()
    a = lines.select(*LINE_KEY, ano.alias("ano"), tri.alias("trimestre"), dt.alias("d")).filter(
        F.col("ano").isNotNull()
    )
    d = distinct_lines(a)
    late = F.col("d").isNull() | (F.year("d") != F.col("ano")) | (F.quarter("d") != F.col("trimestre"))
    g = d.groupBy(*MEMBER_KEY).agg(
        F.count_if(late).cast("bigint").alias("late_lines"), F.count("*").cast("bigint").alias("total_lines")
    )
    return g.filter(F.col("late_lines") > 0)


def ingest_line_counts(lines: DataFrame) -> DataFrame:
    """Per kept member: all its distinct lines and those passing the expense filter."""
    a = ingestible_lines(lines).select(
        *LINE_KEY, is_expense().alias("expense"), F.col("overflow").isNotNull().alias("surplus"), "vl_saldo_final"
    )
    a = a.withColumn("bad", F.col("expense") & amount_is_bad("vl_saldo_final")).drop("vl_saldo_final")
    d = distinct_lines(a)
    g = d.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("expense")).alias("expense_lines"),
        F.count_if((F.col("expense") & F.col("bad")) | F.col("surplus")).alias("_bad"),
    )
    return g.filter(F.col("_bad") == 0).drop("_bad")


def rejection_counts(lines: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Row counts per stage and reason: ingest line counts per member, validation outcomes overall."""
    c = ingest_line_counts(lines)
    ingest = c.select(
        F.lit("ingest").alias("stage"),
        "member",
        F.explode(
            F.array(
                F.struct(F.lit("lines").alias("reason"), F.col("lines").alias("row_count")),
                F.struct(F.lit("expense_lines").alias("reason"), F.col("expense_lines").alias("row_count")),
            )
        ).alias("r"),
    ).select("stage", "member", "r.reason", F.col("r.row_count").cast("bigint").alias("row_count"))
    v = consolidated.groupBy(validation_reason().alias("reason")).agg(F.count("*").cast("bigint").alias("row_count"))
    reasons = consolidated.sparkSession.createDataFrame([(r,) for r in ("name", "amount", "cnpj", "kept")], "reason string")
    validate = reasons.join(v, "reason", "left").select(
        F.lit("validate").alias("stage"),
        F.lit(None).cast("string").alias("member"),
        "reason",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )
    return ingest.unionByName(validate)


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """Per registry row: its CNPJ and whether the CNPJ has valid check digits."""
    return registry.select("file_name", "line_no", "cnpj", is_valid_cnpj("cnpj").alias("valid"))


def normalize_state_report(registry_lines: DataFrame) -> DataFrame:
    """Per registry row: the raw state field and its two-letter code (or null)."""
    f = _kept_fields(registry_lines)
    return f.select("file_name", "line_no", "raw_uf", normalize_state("raw_uf").alias("uf"))


def repair_encoding_report(registry_lines: DataFrame) -> DataFrame:
    """Per registry row: the raw legal name and its repaired text."""
    f = _kept_fields(registry_lines)
    return f.select("file_name", "line_no", "raw_name", repair_encoding("raw_name").alias("name"))


def _kept_fields(registry_lines: DataFrame) -> DataFrame:
    """Raw fields of the registry lines that parse into registry rows (those with a CNPJ)."""
    from balancete.functions import digits_only

    f = registry_fields(registry_lines)
    return f.filter(digits_only("raw_cnpj") != "")


def orphan_facts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows whose CNPJ is not in the dimension (a broken foreign key)."""
    return facts.filter(F.col("cnpj").isNotNull()).join(dimension.select("cnpj"), "cnpj", "left_anti").select(
        "registro_ans", "cnpj", "razao_social", "ano", "trimestre", "vl_saldo_final"
    )


def _violations(table: str, df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()])
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])).alias("v")
    )
    return stacked.select(F.lit(table).alias("table_name"), "v.rule", "v.violations")


def check_constraints(dimension: DataFrame, facts: DataFrame, summary_table: DataFrame) -> DataFrame:
    """Every violated constraint of the three tables, with its violation count; empty means loadable."""
    dup = dimension.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").count().filter(F.col("count") > 1)
    dup_v = dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("operadoras").alias("table_name"), F.lit("cnpj_unique").alias("rule"), "violations"
    )
    dim = _violations(
        "operadoras",
        dimension,
        {
            "cnpj_not_null": F.col("cnpj").isNull(),
            "cnpj_length": F.col("cnpj").isNotNull() & (F.length("cnpj") != 14),
            "razao_social_not_null": F.col("razao_social").isNull(),
            "registro_ans_length": F.coalesce(F.length("registro_ans") > 20, F.lit(False)),
            "uf_length": F.coalesce(F.length("uf") != 2, F.lit(False)),
        },
    )
    fact = _violations(
        "despesas_consolidadas",
        facts,
        {
            "registro_ans_not_null": F.col("registro_ans").isNull(),
            "razao_social_not_null": F.col("razao_social").isNull(),
            "ano_not_null": F.col("ano").isNull(),
            "trimestre_not_null": F.col("trimestre").isNull(),
            "vl_saldo_final_not_null": F.col("vl_saldo_final").isNull(),
            "trimestre_range": F.coalesce(~F.col("trimestre").between(1, 4), F.lit(False)),
        },
    )
    orphans = orphan_facts(facts, dimension).agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit("despesas_consolidadas").alias("table_name"), F.lit("cnpj_in_operadoras").alias("rule"), "violations"
    )
    summ = _violations(
        "despesas_agregadas",
        summary_table,
        {
            "razao_social_not_null": F.col("razao_social").isNull(),
            "total_despesas_not_null": F.col("total_despesas").isNull(),
            "uf_length": F.coalesce(F.length("uf") != 2, F.lit(False)),
        },
    )
    return dup_v.unionByName(dim).unionByName(fact).unionByName(orphans).unionByName(summ).filter(
        F.col("violations") > 0
    )


def unmatched_registrations(consolidated: DataFrame) -> DataFrame:
    """Ledger registrations with expenses but no registry row: periods, total and member count."""
    u = consolidated.filter(F.col("cnpj").isNull())
    return u.groupBy("registro_ans").agg(
        F.count_distinct("ano", "trimestre").cast("bigint").alias("periods"),
        F.sum("vl_saldo_final").cast("decimal(32,2)").alias("total"),
        F.count_distinct("archive", "member").cast("bigint").alias("members"),
    )


def registry_state_conflicts(by_cnpj_state: DataFrame, registry_operators: DataFrame) -> DataFrame:
    """CNPJs whose enrichment state and dimension state differ (null differs from a value)."""
    e = by_cnpj_state.select("cnpj", F.col("uf").alias("uf_enrichment"), F.col("registro_ans").alias("registro_enrichment"))
    d = registry_operators.select("cnpj", F.col("uf").alias("uf_dimension"), F.col("registro_ans").alias("registro_dimension"))
    j = e.join(d, "cnpj").filter(~F.col("uf_enrichment").eqNullSafe(F.col("uf_dimension")))
    return j.select("cnpj", "uf_enrichment", "uf_dimension", "registro_enrichment", "registro_dimension")
