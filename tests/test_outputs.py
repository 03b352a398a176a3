"""What the warehouse stages leave behind, read back from their files, on small rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from balancete.plans import outputs
from balancete.plans.load import ConstraintViolation
from balancete.plans.warehouse import ExpenseModel
from ledger_rows import SCHEMA, line

A, B = "11222333000181", "11444777000161"  # valid check digits


@pytest.fixture()
def model(spark):
    """Two companies named alike in one state, one elsewhere, a wrong CNPJ, a nameless one and an unknown registration."""
    a = "a.zip"
    ledger = [
        line(a, "1T2025.csv", 2, "1", "EVENTOS", "10,00"),
        line(a, "1T2025.csv", 3, "2", "EVENTOS", "10,01"),
        line(a, "1T2025.csv", 4, "3", "EVENTOS", "5,00"),
        line(a, "1T2025.csv", 5, "4", "EVENTOS", "7,00"),
        line(a, "1T2025.csv", 6, "5", "EVENTOS", "8,00"),
        line(a, "1T2025.csv", 7, "1", "RECEITA", "99,00"),
        line(a, "2T2025.csv", 2, "1", "EVENTOS", "10,01"),
        line(a, "2T2025.csv", 3, "2", "EVENTOS", "-1,00"),
    ]
    fields = lambda reg, cnpj, name, uf: ";".join([reg, cnpj, name, "", "MEDICINA", *[""] * 5, uf, *[""] * 9])
    registry = [fields("1", A, " Saúde ", "sp"), fields("2", B, "Saúde", "SP"), fields("3", "11222333000182", "Errada", "RJ"), fields("4", "11222333000262", " ", "RJ")]
    lines = [("operadoras_ativas.csv", n + 2, text) for n, text in enumerate(registry)]
    return ExpenseModel(spark.createDataFrame(ledger, SCHEMA), spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))


def test_summary_and_counts(spark, model, scratch):
    summary = outputs.expense_summary(model, f"{scratch}/out").collect()
    # 10.00, 10.01 and 10.01: the mean 10.00666... rounds up, the deviation is 0.0057...
    assert [tuple(r) for r in summary] == [("Saúde", "SP", Decimal("30.02"), Decimal("10.01"), Decimal("0.01"))]
    counts = {r.reason: r.row_count for r in spark.read.parquet(f"{scratch}/out/validation").collect()}
    assert counts == {"kept": 3, "amount": 1, "cnpj": 1, "name": 2}
    for suffix in ("csv", "csv.gz"):
        assert [r.razao_social for r in spark.read.csv(f"{scratch}/out/despesas_agregadas.{suffix}", sep=";", header=True).collect()] == ["Saúde"]


def test_totals_and_consolidated_rows(spark, model, scratch):
    totals = outputs.expense_totals(model, f"{scratch}/totals")
    assert totals.count() == spark.read.csv(f"{scratch}/totals/totals.csv", sep=";", header=True).count() == 7
    counts = {r.member: (r.lines, r.expense_lines) for r in spark.read.parquet(f"{scratch}/totals/line_counts").collect()}
    assert counts == {"1T2025.csv": (6, 5), "2T2025.csv": (2, 2)}
    rows = {(r.member, r.registro_ans): r.cnpj for r in outputs.consolidated_expenses(model, f"{scratch}/rows").collect()}
    assert len(rows) == 7 and rows["1T2025.csv", "2"] == B and rows["1T2025.csv", "5"] is None
    assert spark.read.csv(f"{scratch}/rows/despesas_consolidadas.csv.gz", sep=";", header=True).count() == 7


def test_facts_rejects_and_dimension(spark, model, scratch):
    facts = outputs.expense_facts(model, f"{scratch}/facts")
    rejects = spark.read.parquet(f"{scratch}/facts/rejects")
    assert facts.columns == model.facts.columns and facts.dtypes == model.facts.dtypes
    assert sorted(map(tuple, facts.collect()), key=str) == sorted(map(tuple, model.facts.collect()), key=str)
    assert facts.count() + rejects.count() == 7 and rejects.filter("reason is null").isEmpty()
    dimension = outputs.operator_dimension(model, f"{scratch}/dimension")
    assert {A, B} <= {r.cnpj for r in dimension.collect()}
    model.dimension = dimension.unionByName(dimension.limit(1))
    with pytest.raises(ConstraintViolation):
        outputs.operator_dimension(model, f"{scratch}/again")
