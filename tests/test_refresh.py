"""Loads that write only what changed, on small rows made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from balancete.plans.load import FACTS, load_warehouse, read_warehouse_table, stored_quarters, unused_versions
from balancete.plans.refresh import refresh_changed_quarters, refresh_latest_quarters
from balancete.plans.warehouse import ExpenseModel
from ledger_rows import SCHEMA, line

CNPJ = "11222333000181"


@pytest.fixture()
def registry(spark):
    text = ";".join(["1", CNPJ, "Vida", "", "MEDICINA", *[""] * 5, "SP", *[""] * 9])
    return spark.createDataFrame([("operadoras_ativas.csv", 2, text)], "file_name string, line_no bigint, line string")


def facts(df):
    return sorted(map(tuple, df.collect()))


def files(folder) -> dict[str, int]:
    return {str(p): os.stat(p).st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_load_leaves_unchanged_quarters_alone(spark, registry, scratch):
    rows = [line("a.zip", "1T2025.csv", 2, "1", "EVENTOS", "10"), line("a.zip", "2T2025.csv", 2, "1", "EVENTOS", "20"), line("a.zip", "x/2T2025.csv", 2, "1", "EVENTOS", "20")]
    first = ExpenseModel(spark.createDataFrame(rows, SCHEMA), registry)
    load_warehouse(spark, first, scratch)
    before, manifest = files(scratch), stored_quarters(spark, scratch)
    assert facts(read_warehouse_table(spark, scratch, FACTS)) == facts(first.facts)
    second = ExpenseModel(spark.createDataFrame([*rows[:2], line("b.zip", "3T2025.csv", 2, "1", "EVENTOS", "5")], SCHEMA), registry)
    load_warehouse(spark, second, scratch)
    now = stored_quarters(spark, scratch)
    assert now["2025T1"] == manifest["2025T1"] and now["2025T2"]["path"] != manifest["2025T2"]["path"] and set(now) == {"2025T1", "2025T2", "2025T3"}
    assert before.items() <= files(scratch).items() and unused_versions(spark, scratch) == []
    assert facts(read_warehouse_table(spark, scratch, FACTS)) == facts(second.facts)


def test_load_without_facts(spark, registry, scratch):
    row = line("a.zip", "1T2025.csv", 2, "1", "EVENTOS", "10")
    full = ExpenseModel(spark.createDataFrame([row], SCHEMA), registry)
    empty = ExpenseModel(spark.createDataFrame([], SCHEMA), registry)
    for model, n in ((empty, 0), (full, 1), (empty, 0)):
        counts = {r.table_name: r.row_count for r in load_warehouse(spark, model, scratch).collect()}
        assert counts == {"operadoras": 1, FACTS: n, "despesas_agregadas": n}
        assert read_warehouse_table(spark, scratch, FACTS).dtypes == model.facts.dtypes
    assert len(unused_versions(spark, scratch)) == 2


def test_changed_quarters(spark, registry, scratch):
    rows = [
        line("a.zip", "1T2025.csv", 2, "1", "EVENTOS", "10", day=1), line("a.zip", "1T2025.csv", 3, "1", "EVENTOS", "1", day=9),  # lands with its first line
        line("a.zip", "2T2025.csv", 2, "1", "EVENTOS", "20", day=1), line("b.zip", "2T2025.csv", 2, "1", "EVENTOS", "20", day=5), line("b.zip", "3T2025.csv", 2, "1", "EVENTOS", "5", day=5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.trimestre: tuple(r)[2:] for r in refresh_changed_quarters(df, registry, f"{scratch}/a", "2025-04-03").collect()}
    assert found == {1: ("kept", 1, 1, 11, 11), 2: ("rewritten", 1, 2, 20, 40), 3: ("added", 0, 1, 0, 5)}
    assert sorted(os.path.basename(p) for p in Path(f"{scratch}/a/changed").glob("quarter=*")) == ["quarter=2025T2", "quarter=2025T3"]
    for time, action in (("2026-01-01", "kept"), ("2024-01-01", "added")):
        assert {r.action for r in refresh_changed_quarters(df, registry, f"{scratch}/{action}", time).collect()} == {action}


def test_latest_archives_alone_count(spark, registry, scratch):
    page = lambda *names: "".join(f'<a href="{n}">{n}</a>' for n in names)
    root = "https://dados.example/demonstracoes_contabeis/2025/"
    pages = spark.createDataFrame([(1, root, page("1T2025.zip", "2T2025.ZIP"))], "page_id long, url string, html string")
    rows = [line("2t2025.zip", "2T2025.csv", 2, "1", "EVENTOS", "10"), line("2t2025.zip", "1T2020.csv", 2, "1", "EVENTOS", "20"), line("1T2025.zip", "late_2T2025.csv", 2, "1", "EVENTOS", "99")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = refresh_latest_quarters(pages, df, registry, f"{scratch}/out", n=1).collect()
    assert [(r.razao_social, r.uf, r.total_despesas) for r in found] == [("Vida", "SP", 30)]
    assert {"despesas_consolidadas.csv", "despesas_consolidadas.csv.gz", "despesas_agregadas.csv", "despesas_agregadas.csv.gz"} <= set(os.listdir(f"{scratch}/out"))
    with pytest.raises(ValueError):
        refresh_latest_quarters(pages.limit(0), df, registry, f"{scratch}/none")
