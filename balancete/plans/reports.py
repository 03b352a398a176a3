"""Analytical reports over the fact table and the operator dimension.

Every aggregate runs before its join to the dimension, so the join sees one
row per CNPJ (or per state) instead of one per fact row. Rankings are
bounded take-ordered plans with the row key as tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import mean_rounded, percent_change, period_key
from balancete.operators.topk import top_k

# Placeholder for a fact whose operator has no state or modality in the dimension.
NOT_INFORMED = "NI"


def with_period(facts: DataFrame) -> DataFrame:
    return facts.withColumn("periodo", period_key("ano", "trimestre"))


def first_last_period(facts: DataFrame) -> DataFrame:
    """Per CNPJ, amount and period of its own first and last fact row.

    First is the lowest (periodo, registro_ans, vl_saldo_final), last the
    highest. A struct min/max in one aggregation: no window sort.
    """
    f = with_period(facts)
    key = F.struct("periodo", "registro_ans", "vl_saldo_final")
    g = f.groupBy("cnpj").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    return g.select(
        "cnpj",
        F.col("lo.periodo").alias("first_periodo"),
        F.col("lo.vl_saldo_final").alias("first_val"),
        F.col("hi.periodo").alias("last_periodo"),
        F.col("hi.vl_saldo_final").alias("last_val"),
    )


def growth_candidates(facts: DataFrame) -> DataFrame:
    """Growth between each operator's first and last quarter, one row per distinct (cnpj, name).

    A zero first amount has no growth and is excluded; a one-quarter operator
    grows 0.00; a negative base flips the sign.
    """
    fl = first_last_period(facts)
    names = facts.select("cnpj", "razao_social").distinct()
    j = names.join(fl, "cnpj").filter(F.col("first_val") != 0)
    return j.select(
        "cnpj",
        "razao_social",
        "first_periodo",
        "last_periodo",
        "first_val",
        "last_val",
        percent_change(F.col("last_val"), F.col("first_val")).alias("crescimento_percentual"),
    )


def top_growth(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k operators whose expenses grew most between their first and last quarter."""
    return top_k(
        growth_candidates(facts), k, [F.desc("crescimento_percentual"), F.asc("cnpj"), F.asc("razao_social")]
    )


def with_dimension(facts: DataFrame, dimension: DataFrame, attr: str) -> DataFrame:
    """Per-CNPJ fact sums joined to one dimension attribute ('NI' when absent or null)."""
    per_cnpj = facts.groupBy("cnpj").agg(F.sum("vl_saldo_final").alias("total"))
    d = dimension.select("cnpj", F.col(attr).alias("_attr"))
    j = per_cnpj.join(d, "cnpj", "left")
    return j.select("cnpj", "total", F.coalesce(F.col("_attr"), F.lit(NOT_INFORMED)).alias(attr))


def state_distribution(facts: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest expenses, with operator count and mean per operator."""
    per = with_dimension(facts, dimension, "uf")
    g = per.groupBy("uf").agg(
        F.sum("total").alias("_t"), F.count("cnpj").alias("qtd_operadoras")
    )
    out = g.select(
        "uf",
        F.col("_t").cast("decimal(32,2)").alias("total_uf"),
        F.col("qtd_operadoras").cast("bigint").alias("qtd_operadoras"),
        mean_rounded(F.col("_t"), F.col("qtd_operadoras"), 2, "decimal(22,2)").alias("media_por_operadora_na_uf"),
    )
    return top_k(out, k, [F.desc("total_uf"), F.asc("uf")])


def period_mean(facts: DataFrame) -> DataFrame:
    """Mean fact amount per quarter, rounded half away from zero to 6 places."""
    g = facts.groupBy("ano", "trimestre").agg(F.sum("vl_saldo_final").alias("_s"), F.count("*").alias("_n"))
    return g.select("ano", "trimestre", mean_rounded(F.col("_s"), F.col("_n"), 6, "decimal(26,6)").alias("media_geral"))


def latest_periods_frame(facts: DataFrame, n: int = 3) -> DataFrame:
    """The n latest (ano, trimestre) present, as a DataFrame of at most n rows.

    The window is unpartitioned but runs over distinct quarters only, a few rows per year.
    """
    p = facts.select("ano", "trimestre").distinct()
    w = Window.orderBy(F.desc("ano"), F.desc("trimestre"))
    return p.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def flag_above_mean(facts: DataFrame, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Fact rows of the selected quarters, flagged 1 when strictly above their quarter's mean.

    The comparison is exact, `v * n > sum`, so the rounded mean never decides a flag.
    The per-quarter means are one row per quarter, a broadcast of fixed size.
    Default periods: the latest three present, chosen inside the plan.
    """
    if periods is None:
        # at most three rows, so the broadcast has a fixed bound
        f = facts.join(F.broadcast(latest_periods_frame(facts)), ["ano", "trimestre"])
    else:
        keys = [y * 10 + q for y, q in periods]
        f = with_period(facts).filter(F.col("periodo").isin(keys))
    means = f.groupBy("ano", "trimestre").agg(F.sum("vl_saldo_final").alias("_s"), F.count("*").alias("_n"))
    means = means.select(
        "ano", "trimestre", "_s", "_n", mean_rounded(F.col("_s"), F.col("_n"), 6, "decimal(26,6)").alias("media_geral")
    )
    j = f.join(F.broadcast(means), ["ano", "trimestre"])
    above = (F.col("vl_saldo_final") * F.col("_n")) > F.col("_s")
    return j.select(
        "cnpj",
        "ano",
        "trimestre",
        "vl_saldo_final",
        "media_geral",
        F.when(above, 1).otherwise(0).cast("int").alias("acima_media"),
    )


def above_mean_count(facts: DataFrame, periods: list[tuple[int, int]] | None = None, min_flags: int = 2) -> DataFrame:
    """Number of operators flagged above their quarter's mean in at least `min_flags` fact rows."""
    flags = flag_above_mean(facts, periods)
    per = flags.groupBy("cnpj").agg(F.sum("acima_media").alias("n"))
    return per.agg(F.count_if(F.col("n") >= min_flags).cast("bigint").alias("operadoras_acima_media"))


def global_stats(facts: DataFrame) -> DataFrame:
    """Total and mean (6 places) of all facts; both 0 on an empty table."""
    g = facts.agg(F.sum("vl_saldo_final").alias("_s"), F.count("*").alias("_n"))
    return g.select(
        F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(32,2)").alias("total_despesas"),
        F.coalesce(mean_rounded(F.col("_s"), F.col("_n"), 6, "decimal(26,6)"), F.lit(0)).cast("decimal(26,6)").alias(
            "media_despesas"
        ),
    )


def operator_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Total per CNPJ, named from the dimension (null when the dimension lacks it)."""
    per = facts.groupBy("cnpj").agg(F.sum("vl_saldo_final").cast("decimal(32,2)").alias("total_despesas"))
    return per.join(dimension.select("cnpj", "razao_social"), "cnpj", "left").select(
        "cnpj", "razao_social", "total_despesas"
    )


def top_operators(facts: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the largest totals; ties by CNPJ."""
    return top_k(operator_totals(facts, dimension), k, [F.desc("total_despesas"), F.asc("cnpj")])


def state_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per = with_dimension(facts, dimension, "uf")
    return per.groupBy("uf").agg(F.sum("total").cast("decimal(32,2)").alias("total_despesas"))


def top_states(facts: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest totals ('NI' for unknown); ties by state."""
    return top_k(state_totals(facts, dimension), k, [F.desc("total_despesas"), F.asc("uf")])


def _ordered_list(df: DataFrame, total: str, key: str, fields: list[str], name: str) -> DataFrame:
    """A k-row ranking folded into one array column, total descending then key."""
    item = F.struct(*[F.col(c) for c in fields])
    g = df.agg(F.sort_array(F.collect_list(F.struct((-F.col(total)).alias("o"), F.col(key).alias("k"), item.alias("v")))).alias("_l"))
    return g.select(F.transform("_l", lambda x: x["v"]).alias(name))


def statistics_report(facts: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """One row: total, mean, the top-k operators and the top-k states.

    Each part aggregates to one row, so the three are combined by a join on a
    constant key over single rows.
    """
    g = global_stats(facts).withColumn("_k", F.lit(1))
    ops = _ordered_list(
        top_operators(facts, dimension, k), "total_despesas", "cnpj", ["cnpj", "razao_social", "total_despesas"],
        "top_5_operadoras",
    ).withColumn("_k", F.lit(1))
    states = _ordered_list(
        top_states(facts, dimension, k), "total_despesas", "uf", ["uf", "total_despesas"], "despesas_por_uf_top5"
    ).withColumn("_k", F.lit(1))
    return g.join(ops, "_k").join(states, "_k").drop("_k")


def quarter_over_quarter_change(facts: DataFrame) -> DataFrame:
    """Each operator's quarterly total with the change from its previous quarter present.

    The window is partitioned by CNPJ over one row per quarter, so a partition
    holds one operator's quarters only.
    """
    q = facts.groupBy("cnpj", "ano", "trimestre").agg(F.sum("vl_saldo_final").cast("decimal(32,2)").alias("total"))
    w = Window.partitionBy("cnpj").orderBy("ano", "trimestre")
    q = q.withColumn("previous_total", F.lag("total").over(w))
    return q.select(
        "cnpj",
        "ano",
        "trimestre",
        "total",
        "previous_total",
        percent_change(F.col("total"), F.col("previous_total")).alias("pct_change"),
    )


def expense_by_modality(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Total and distinct operators per (modality, quarter); 'NI' for unknown modality."""
    per = facts.groupBy("cnpj", "ano", "trimestre").agg(F.sum("vl_saldo_final").alias("t"))
    d = dimension.select("cnpj", F.col("modalidade").alias("_m"))
    j = per.join(d, "cnpj", "left").withColumn("modalidade", F.coalesce("_m", F.lit(NOT_INFORMED)))
    return j.groupBy("modalidade", "ano", "trimestre").agg(
        F.sum("t").cast("decimal(32,2)").alias("total"), F.count("cnpj").cast("bigint").alias("operators")
    )
