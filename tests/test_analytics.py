"""Clusters, sketches and forecasts against brute-force versions."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from balancete.operators.graph import connected_components
from balancete.plans.analytics import (
    approx_amount_quantiles,
    approx_operators_per_quarter,
    expense_anomaly_flags,
    next_quarter_forecast,
    operator_identity_clusters,
)
from balancete.plans.warehouse import ExpenseModel


def test_components_against_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "h"), ("h", "i"), ("i", "j")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for n in got:
        assert got[n] == find(n)


def test_identity_clusters_real_registry(spark, sf001):
    m = ExpenseModel.from_dir(spark, sf001)
    c = operator_identity_clusters(m.registry)
    assert c.count() == c.select("node_type", "node").distinct().count()
    bad = c.filter(F.col("cluster_id") > F.concat(F.col("node_type"), F.lit(":"), F.col("node")))
    assert bad.count() == 0  # the cluster id is the smallest node of its cluster


def test_sketches_within_bounds(spark, sf001):
    m = ExpenseModel.from_dir(spark, sf001)
    exact = {(r["ano"], r["trimestre"]): r["n"] for r in
             m.totals.groupBy("ano", "trimestre").agg(F.count_distinct("registro_ans").alias("n")).collect()}
    est = {(r["ano"], r["trimestre"]): r["operators"] for r in approx_operators_per_quarter(m.totals).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    facts = m.facts.collect()
    for r in approx_amount_quantiles(m.facts).collect():
        vals = sorted(f["vl_saldo_final"] for f in facts if (f["ano"], f["trimestre"]) == (r["ano"], r["trimestre"]))
        n = len(vals)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_forecast_matches_least_squares(spark, sf001):
    m = ExpenseModel.from_dir(spark, sf001)
    fc = {r["cnpj"]: r for r in next_quarter_forecast(m.facts).collect()}
    q = m.facts.groupBy("cnpj", "ano", "trimestre").agg(F.sum("vl_saldo_final").alias("t")).collect()
    by = {}
    for r in q:
        by.setdefault(r["cnpj"], []).append((r["ano"] * 4 + r["trimestre"] - 1, float(r["t"])))
    nt = max(t for pts in by.values() for t, _ in pts) + 1
    assert fc.keys() == by.keys()
    for cnpj, pts in by.items():
        pts.sort()
        if len(pts) >= 2:
            slope, icpt = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
            want = icpt + slope * nt
        else:
            want = pts[-1][1]
        assert abs(float(fc[cnpj]["forecast"]) - want) <= max(0.02, 1e-6 * abs(want))
        assert fc[cnpj]["ano"] * 4 + fc[cnpj]["trimestre"] - 1 == nt
        assert fc[cnpj]["quarters_silent"] == nt - 1 - pts[-1][0]


def test_long_chain_is_one_component(spark):
    edges = spark.range(500).selectExpr("id as src", "id + 1 as dst")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_jump_from_a_constant_history_is_flagged(spark):
    """Made-up operators: one jumps after seven equal quarters, one has too short a history."""
    rows = [("a", 2023 + q // 4, q % 4 + 1, Decimal(100)) for q in range(7)] + [("a", 2024, 4, Decimal(999_999))]
    rows += [("b", 2023, 1, Decimal(5)), ("b", 2023, 2, Decimal(900))]
    facts = spark.createDataFrame(rows, "cnpj string, ano smallint, trimestre smallint, vl_saldo_final decimal(22,2)")
    dimension = spark.createDataFrame([("a", "X"), ("b", "Y")], "cnpj string, modalidade string")
    found = {(r["cnpj"], r["ano"], r["trimestre"]): r for r in expense_anomaly_flags(facts, dimension).collect()}
    assert [k for k, r in found.items() if r["flagged"]] == [("a", 2024, 4)]
    assert not found["b", 2023, 2]["enough_history"] and found["a", 2024, 4]["enough_history"]
