"""Warehouse load and exports: checks before publishing, idempotent reruns, exact CSV round trips."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.plans.load import ConstraintViolation, export_outputs, load_warehouse, read_warehouse_table
from balancete.plans.quality import check_constraints, orphan_facts
from balancete.plans.warehouse import ExpenseModel, upsert_operators
from balancete.sources.sinks import read_csv, write_csv


def test_load_is_idempotent_and_consistent(spark, sf001, scratch):
    m = ExpenseModel.from_dir(spark, sf001)
    first = {r["table_name"]: r["row_count"] for r in load_warehouse(spark, m, scratch).collect()}
    tables = {n: sorted(map(str, read_warehouse_table(spark, scratch, n).collect())) for n in first}
    second = {r["table_name"]: r["row_count"] for r in load_warehouse(spark, m, scratch).collect()}
    assert first == second
    for n in first:
        assert sorted(map(str, read_warehouse_table(spark, scratch, n).collect())) == tables[n]
    assert check_constraints(m.dimension, m.facts, m.summary_table).count() == 0
    assert orphan_facts(m.facts, m.dimension).count() == 0
    assert first["despesas_consolidadas"] == m.facts.count()


def test_failed_check_keeps_old_tables(spark, sf001, scratch):
    m = ExpenseModel.from_dir(spark, sf001)
    load_warehouse(spark, m, scratch)
    before = read_warehouse_table(spark, scratch, "operadoras").count()

    class Broken(ExpenseModel):
        @property
        def dimension(self):  # a duplicated CNPJ violates the unique rule
            d = super().dimension
            return d.unionByName(d.limit(1))

    with pytest.raises(ConstraintViolation):
        load_warehouse(spark, Broken(m.ledger_lines, m.registry_lines), scratch)
    assert read_warehouse_table(spark, scratch, "operadoras").count() == before


def test_csv_round_trip_keeps_decimals(spark, scratch):
    # made-up rows: quotes, separators and trailing zeros
    df = spark.createDataFrame(
        [("A; \"B\"", Decimal("1234.50"), None), (" pad ", Decimal("-0.01"), "x")], "n string, v decimal(22,2), s string"
    )
    path = os.path.join(scratch, "out.csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "1234.50" in text and text.splitlines()[0] == "n;v;s"


def test_export_outputs(spark, sf001, scratch):
    m = ExpenseModel.from_dir(spark, sf001)
    got = {r["name"]: r["row_count"] for r in export_outputs(spark, m, scratch).collect()}
    assert got["despesas_consolidadas.csv"] == got["despesas_consolidadas.csv.gz"] == m.consolidated.count()
    assert os.path.isdir(os.path.join(scratch, "despesas_agregadas.csv.gz"))


def test_upsert_rules(spark):
    cols = "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, situacao string"
    stored = spark.createDataFrame([("1", "A", "OLD", "M", "SP", "ATIVA"), ("2", "B", "B", None, None, "CANCELADA"),
                                    ("3", "C", "C", "X", "RJ", "ATIVA")], cols)
    inc = spark.createDataFrame([("1b", "A", "NEW", None, None, "CANCELADA"), ("2", "B", "B2", "Y", "MG", "ATIVA"),
                                 ("4", "D", "D", None, None, "ATIVA")], cols)
    once = {r["cnpj"]: tuple(r) for r in upsert_operators(stored, inc).collect()}
    assert once["A"] == ("1b", "A", "NEW", "M", "SP", "ATIVA")
    assert once["B"] == ("2", "B", "B2", "Y", "MG", "ATIVA") and once["C"][2] == "C" and once["D"][5] == "ATIVA"
    twice = {r["cnpj"]: tuple(r) for r in upsert_operators(upsert_operators(stored, inc), inc).collect()}
    assert twice == once
    empty = spark.createDataFrame([], cols)
    assert upsert_operators(empty, inc).count() == 3
