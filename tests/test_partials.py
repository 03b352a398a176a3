"""Summaries merged from stored partial aggregates equal those made from all rows."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

from balancete.plans import partials, reports
from balancete.plans.warehouse import ExpenseModel
from ledger_rows import SCHEMA, line

#: Made up for the tests; the check digits are right.
NAMES = {"1": ("11222333000181", "Vida", "SP"), "2": ("11444777000161", "Vida", "SP"), "3": ("00000000000191", "Lar", "")}


def model(spark, rows):
    registry = [("operadoras_ativas.csv", i, ";".join([reg, cnpj, name, "", "MEDICINA", *[""] * 5, uf, *[""] * 9])) for i, (reg, (cnpj, name, uf)) in enumerate(NAMES.items(), 2)]
    return ExpenseModel(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(registry, "file_name string, line_no bigint, line string"))


def near(found, wanted):
    """Equal rows, but for a cent of the deviation."""
    key = lambda r: (r.razao_social, r.uf)
    found, wanted = sorted(found.collect(), key=key), sorted(wanted.collect(), key=key)
    assert [tuple(r)[:4] for r in found] == [tuple(r)[:4] for r in wanted]
    for a, b in zip(found, wanted, strict=True):
        assert a.desvio_padrao == b.desvio_padrao or abs(a.desvio_padrao - b.desvio_padrao) <= Decimal("0.01")


def test_new_quarter_reads_only_its_rows(spark, scratch):
    rows = [line("a.zip", f"{q}T2025.csv", i, reg, "EVENTOS", amount) for q in (1, 2) for i, (reg, amount) in enumerate([("1", f"{q}00000000,01"), ("2", f"{q * q}"), ("3", "7")], 2)]
    first = model(spark, rows)
    near(partials.refresh_summary(spark, first, scratch), first.summary)
    for path in Path(scratch).glob("v-*/rows/quarter=2025T1/*.parquet"):
        os.truncate(path, 0)  # a refresh that read this quarter again would fail
    second = model(spark, [*rows, line("b.zip", "3T2025.csv", 2, "1", "EVENTOS", "100000000,04"), line("b.zip", "4T2025.csv", 2, "2", "EVENTOS", "-5"), line("b.zip", "5T2025.csv", 2, "3", "EVENTOS", "9")])
    near(partials.refresh_summary(spark, second, scratch), second.summary)  # the fourth quarter has no valid row, the fifth no fact
    assert sorted(partials.refresh_period_means(spark, second, scratch).collect()) == sorted(reports.period_mean(second.facts).collect())


def test_changed_removed_and_no_quarters(spark, scratch):
    rows = [line("a.zip", f"{q}T2025.csv", 2, "1", "EVENTOS", str(q)) for q in (1, 2, 3)]
    for chosen in (rows, rows[1:], [*rows[1:], line("c.zip", "2T2025.csv", 2, "1", "EVENTOS", "50")], []):
        m = model(spark, chosen)
        near(partials.refresh_summary(spark, m, scratch), m.summary)
    assert partials.refresh_period_means(spark, m, scratch).count() == 0


def test_summary_of_the_tables(spark, sf001, scratch):
    m = ExpenseModel.from_dir(spark, sf001)
    near(partials.refresh_summary(spark, m, scratch), m.summary)
