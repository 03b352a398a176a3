"""Sketch-based summaries, identity clusters, anomaly flags and forecasts over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import registration_key
from balancete.operators.graph import connected_components
from balancete.plans.requests import one_per_request
from balancete.functions import strip_ws


def approx_operators_per_quarter(totals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registrations per quarter (HyperLogLog++, relative error about `rsd`)."""
    return totals.groupBy("ano", "trimestre").agg(
        F.approx_count_distinct("registro_ans", rsd).cast("bigint").alias("operators")
    )


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of fact amounts per quarter; rank error about 1/accuracy."""
    q = F.percentile_approx("vl_saldo_final", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = facts.groupBy("ano", "trimestre").agg(q.alias("q"))
    return g.select(
        "ano", "trimestre",
        *[F.col("q")[i].cast("decimal(22,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def top_search_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent list-request terms (trimmed, lower-cased), with their request counts.

    Counted with a map-side-combined group-by, which is exact and so within
    any error bound; ties by term.
    """
    r = one_per_request(requests, "list").select(F.lower(strip_ws("q")).alias("term"))
    g = r.filter(F.col("term").isNotNull() & (F.col("term") != "")).groupBy("term").agg(
        F.count("*").cast("bigint").alias("requests")
    )
    return g.orderBy(F.desc("requests"), "term").limit(k)


def operator_identity_clusters(registry: DataFrame) -> DataFrame:
    """Registrations and CNPJs linked by registry rows, grouped into connected components.

    cluster_id is the component's smallest node rendered 'type:value'
    ('cnpj:...' sorts before 'reg:...').
    """
    reg = registration_key("registro_ans")
    rows = registry.select(
        F.when(reg.isNotNull(), F.concat(F.lit("reg:"), reg)).alias("r"),
        F.when(F.col("cnpj").isNotNull(), F.concat(F.lit("cnpj:"), F.col("cnpj"))).alias("c"),
    )
    nodes = rows.select(F.col("r").alias("node")).unionByName(rows.select(F.col("c").alias("node")))
    nodes = nodes.filter(F.col("node").isNotNull()).distinct()
    edges = rows.filter(F.col("r").isNotNull() & F.col("c").isNotNull()).select(
        F.col("r").alias("src"), F.col("c").alias("dst")
    )
    comp = connected_components(edges)
    j = nodes.join(comp, "node", "left")
    return j.select(
        F.substring_index("node", ":", 1).alias("node_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("node"),
        F.coalesce(F.col("component"), F.col("node")).alias("cluster_id"),
    )


def quarterly_operator_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per (cnpj, quarter) with its total, a running quarter index and the modality."""
    q = facts.groupBy("cnpj", "ano", "trimestre").agg(F.sum("vl_saldo_final").alias("total"))
    d = dimension.select("cnpj", F.coalesce("modalidade", F.lit("NI")).alias("modalidade"))
    q = q.join(d, "cnpj", "left").withColumn("modalidade", F.coalesce("modalidade", F.lit("NI")))
    return q.withColumn("t", (F.col("ano").cast("int") * 4 + F.col("trimestre").cast("int") - 1))


def expense_anomaly_flags(
    facts: DataFrame, dimension: DataFrame, own_z: float = 3.0, peer_z: float = 3.5, min_history: int = 4, min_peers: int = 5
) -> DataFrame:
    """Operator-quarters whose total departs sharply from the operator's own history or from its peers.

    Own history: z-score against the mean and deviation of the operator's
    *other* quarters (needs `min_history` of them). Peers: robust z-score
    (0.6745 * (x - median) / MAD) among operators of the same modality in the
    same quarter, of whom there must be `min_peers`. Where the others don't vary
    at all, any other value is a departure and the score stays null.
    `enough_history` and `enough_peers` tell whether a comparison was made.
    Both windows are bounded: one operator's quarters, or one
    modality-quarter's approximate quantiles.
    """
    q = quarterly_operator_totals(facts, dimension).withColumn("x", F.col("total").cast("double"))
    w = Window.partitionBy("cnpj")
    # an operator's quarters are few, so the others of each are taken from a list and their moments in two passes
    q = q.withColumn("_all", F.array_sort(F.collect_list("x").over(w)))
    place = F.array_position("_all", F.col("x")).cast("int")
    q = q.withColumn("_others", F.concat(F.slice("_all", F.lit(1), place - 1), F.slice("_all", place + 1, F.size("_all"))))
    n = F.size("_others")
    mean = F.aggregate("_others", F.lit(0.0), lambda s, v: s + v) / n
    q = q.withColumn("enough_history", n >= min_history).withColumn("own_mean", F.when(n >= min_history, mean))
    squares = F.aggregate("_others", F.lit(0.0), lambda s, v: s + (v - F.col("own_mean")) * (v - F.col("own_mean")))
    q = q.withColumn("own_std", F.when(n >= F.greatest(F.lit(min_history), F.lit(2)), F.sqrt(squares / (n - 1))))
    q = q.withColumn(
        "own_z", F.when(F.col("own_std") > 0, (F.col("x") - F.col("own_mean")) / F.col("own_std"))
    )
    peers = q.groupBy("modalidade", "ano", "trimestre").agg(
        F.percentile_approx("x", 0.5, 10_000).alias("peer_median"), F.count("*").alias("peer_n")
    )
    q = q.join(peers, ["modalidade", "ano", "trimestre"])
    mad = q.withColumn("_dev", F.abs(F.col("x") - F.col("peer_median"))).groupBy("modalidade", "ano", "trimestre").agg(
        F.percentile_approx("_dev", 0.5, 10_000).alias("peer_mad")
    )
    q = q.join(mad, ["modalidade", "ano", "trimestre"])
    q = q.withColumn(
        "peer_z", F.when(F.col("peer_mad") > 0, F.lit(0.6745) * (F.col("x") - F.col("peer_median")) / F.col("peer_mad"))
    )
    enough_peers = F.col("peer_n") >= min_peers
    # where the others are all equal the deviation is 0, and any other value departs from them
    flag_own = F.coalesce((F.abs("own_z") >= own_z) | ((F.col("own_std") == 0) & (F.col("x") != F.col("own_mean"))), F.lit(False))
    flag_peer = enough_peers & F.coalesce((F.abs("peer_z") >= peer_z) | ((F.col("peer_mad") == 0) & (F.col("x") != F.col("peer_median"))), F.lit(False))
    return q.select(
        "cnpj", "modalidade", "ano", "trimestre",
        F.col("total").cast("decimal(32,2)").alias("total"),
        F.round("own_mean", 2).alias("own_mean"), F.round("own_std", 2).alias("own_std"), F.round("own_z", 3).alias("own_z"),
        F.round("peer_median", 2).alias("peer_median"), F.round("peer_mad", 2).alias("peer_mad"),
        F.round("peer_z", 3).alias("peer_z"),
        flag_own.alias("flag_own_history"), flag_peer.alias("flag_peers"), (flag_own | flag_peer).alias("flagged"),
        "enough_history", enough_peers.alias("enough_peers"),
    )


def next_quarter_forecast(facts: DataFrame) -> DataFrame:
    """Each operator's expense in the quarter after the latest one of all facts, from a least-squares trend over its quarters.

    Uses Spark's regression aggregates (one pass, map-side combined). An operator with a single quarter is forecast at
    its last value. `quarters_silent` tells how many of the latest quarters it has no expenses in.
    """
    t = F.col("ano").cast("int") * 4 + F.col("trimestre").cast("int") - 1
    q = facts.groupBy("cnpj", t.alias("t")).agg(F.sum("vl_saldo_final").cast("double").alias("x"))
    latest = facts.agg(F.max(t)).scalar()
    g = q.groupBy("cnpj").agg(
        F.count("*").alias("n_quarters"),
        F.regr_slope("x", "t").alias("slope"),
        F.regr_intercept("x", "t").alias("intercept"),
        F.max_by("x", "t").alias("last_total"),
        F.max("t").alias("last_t"),
    ).withColumn("latest", latest)
    nt = F.col("latest") + 1
    use_trend = (F.col("n_quarters") >= 2) & F.col("slope").isNotNull()
    return g.select(
        "cnpj",
        F.floor(nt / 4).cast("smallint").alias("ano"),
        (nt % 4 + 1).cast("smallint").alias("trimestre"),
        F.round(F.when(use_trend, F.col("intercept") + F.col("slope") * nt).otherwise(F.col("last_total")), 2).cast("decimal(32,2)").alias("forecast"),
        F.when(use_trend, "linear_trend").otherwise("last_value").alias("method"),
        F.col("n_quarters").cast("bigint").alias("n_quarters"),
        F.round("slope", 2).alias("slope_per_quarter"),
        (F.col("latest") - F.col("last_t")).alias("quarters_silent"),
    )
