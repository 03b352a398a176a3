"""Expense reports kept as partial aggregates of each quarter.

Consolidated rows are stored by quarter, with counts, totals and squared deviations for each company beside them. A
refresh reads the stored rows of the quarters that changed, replaces their partial aggregates, and merges those of all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.functions import mean_rounded, strip_ws
from balancete.plans.load import FACT_SCHEMA
from balancete.plans.warehouse import ExpenseModel, enrich_by_tax_id, fact_reject_reason, validation_reason
from balancete.session import store
from balancete.sources.quarters import QUARTER_PARTS, Manifest, load_manifest, quarter_label, read_quarters, save_manifest, write_quarters
from balancete.sources.sinks import VersionedTable

PARTIAL_SCHEMA = (
    "ano smallint, trimestre smallint, razao_social string, cnpj string, n bigint, total decimal(32,2), deviations double, "
    "fact_n bigint, fact_total decimal(32,2)"
)


def company_partials(rows: DataFrame) -> DataFrame:
    """Partial aggregates of consolidated rows for each quarter and company.

    `n`, `total` and `deviations`, the sum of squared deviations from the mean, cover the valid rows of the summary;
    `fact_n` and `fact_total` those that load as facts.
    """
    valid = F.when(validation_reason() == "kept", F.col("vl_saldo_final"))
    fact = F.when(fact_reject_reason().isNull(), F.col("vl_saldo_final"))
    return rows.groupBy("ano", "trimestre", strip_ws("razao_social").alias("razao_social"), "cnpj").agg(
        F.count(valid).alias("n"),
        F.sum(valid).alias("total"),
        (F.var_pop(valid) * F.count(valid)).alias("deviations"),
        F.count(fact).alias("fact_n"),
        F.sum(fact).alias("fact_total"),
    )


def update_partials(spark: SparkSession, rows: Manifest, before: Manifest, folder: str) -> Manifest:
    """Partial aggregates of all quarters in `rows`; only quarters with another content than `before` are read.

    New ones are written to the new `folder`.
    """
    changed = {q: c for q, c in rows.items() if before.get(q, {}).get("digest") != c["digest"]}
    if changed:
        fresh = company_partials(read_quarters(spark, changed, FACT_SCHEMA)).withColumn("quarter", quarter_label())
        fresh.repartition("quarter", F.pmod(F.xxhash64("cnpj"), F.lit(QUARTER_PARTS))).write.partitionBy("quarter").parquet(folder)
    return {q: {"digest": c["digest"], "path": f"{folder}/quarter={q}"} if q in changed else before[q] for q, c in rows.items()}


def merge_partials(partials: DataFrame, by_cnpj: DataFrame) -> DataFrame:
    """The summary for each legal name and state, from partial aggregates and the registry's states.

    Deviations of parts are moved to the mean of the whole, so they don't lose digits to large totals.
    """
    parts = enrich_by_tax_id(partials.filter(F.col("n") > 0), by_cnpj).select("razao_social", "uf", "n", "total", "deviations")
    whole = parts.groupBy("razao_social", "uf").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    shift = F.col("total").cast("double") / F.col("n") - F.col("all_total").cast("double") / F.col("all_n")
    moved = parts.join(whole, ["razao_social", "uf"]).groupBy("razao_social", "uf", "all_n", "all_total")
    merged = moved.agg(F.sum(F.col("deviations") + F.col("n") * shift * shift).alias("deviations"))
    deviation = F.when(F.col("all_n") > 1, F.sqrt(F.col("deviations") / (F.col("all_n") - 1)))
    return merged.select(
        "razao_social",
        "uf",
        F.col("all_total").cast("decimal(22,2)").alias("total_despesas"),
        mean_rounded(F.col("all_total"), F.col("all_n"), 2, "decimal(22,2)").alias("media_trimestral"),
        F.round(deviation.cast("decimal(38,6)"), 2).cast("decimal(22,2)").alias("desvio_padrao"),
    ).orderBy(F.desc("total_despesas"), "razao_social", "uf")


def refresh_partials(spark: SparkSession, model: ExpenseModel, root: str) -> DataFrame:
    """Bring the rows and partial aggregates under `root` up to date; return the partial aggregates of all quarters.

    They are published together, so a refresh that stops on the way leaves the earlier ones current.
    """
    table, version = VersionedTable(spark, root), f"{root}/v-{uuid.uuid4().hex}"
    current = table.current()
    before = {name: load_manifest(spark, f"{current}/{name}.json") or {} if current else {} for name in ("rows", "partials")}
    types = StructType.fromDDL(FACT_SCHEMA)
    held = store(model.consolidated.select(*[F.col(f.name).cast(f.dataType) for f in types]), "consolidated")
    rows = write_quarters(held.frame, f"{version}/rows", before["rows"])
    held.discard()
    partials = update_partials(spark, rows, before["partials"], f"{version}/partials")
    for name, manifest in (("rows", rows), ("partials", partials)):
        save_manifest(spark, manifest, f"{version}/{name}.json")
    table.publish(version)
    return read_quarters(spark, partials, PARTIAL_SCHEMA)


def refresh_summary(spark: SparkSession, model: ExpenseModel, root: str) -> DataFrame:
    """The expense summary, merged from the partial aggregates under `root` after they are brought up to date."""
    return merge_partials(refresh_partials(spark, model, root), model.by_cnpj_state)


def refresh_period_means(spark: SparkSession, model: ExpenseModel, root: str) -> DataFrame:
    """Mean fact amount of each quarter, merged from the partial aggregates under `root`."""
    sums = refresh_partials(spark, model, root).groupBy("ano", "trimestre").agg(F.sum("fact_total").alias("total"), F.sum("fact_n").alias("n"))
    return sums.filter(F.col("n") > 0).select("ano", "trimestre", mean_rounded(F.col("total"), F.col("n"), 6, "decimal(26,6)").alias("media_geral"))
