"""Reports and lookups against results worked out by hand, on facts made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from balancete.plans import lookups, quality, reports
from balancete.plans.warehouse import infer_missing_operators


@pytest.fixture(scope="module")
def facts(spark):
    """Operators a and b tie at 15.00; c has the most and no known state; e and f come last."""
    rows = [
        ("1", "a", "A", 2025, 1, D("10.00")),
        ("01", "a", "A antiga", 2025, 1, D("5.00")),
        ("2", "b", "B", 2025, 1, D("15.00")),
        ("3", "c", "C", 2025, 2, D("20.00")),
        ("4", "d", "D", 2025, 1, D("3.05")),
        ("5", "e", "E", 2025, 1, D("2.00")),
        ("6", "f", "F", 2024, 4, D("1.00")),
    ]
    return spark.createDataFrame(rows, "registro_ans string, cnpj string, razao_social string, ano smallint, trimestre smallint, vl_saldo_final decimal(22,2)")


@pytest.fixture(scope="module")
def dimension(spark):
    rows = [(n, c, c.upper(), m, uf, "ATIVA") for n, c, m, uf in [("1", "a", "M", "SP"), ("2", "b", None, "RJ"), ("3", "c", "M", None), ("4", "d", "M", "SP"), ("5", "e", "N", "MG"), ("6", "f", "N", "AC")]]
    return spark.createDataFrame(rows, "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, situacao string")


def test_statistics_report(facts, dimension):
    (row,) = reports.statistics_report(facts, dimension).collect()
    total, mean, operators, states = tuple(row)
    assert total == D("56.05") and abs(mean - D("56.05") / 7) < D("0.01")
    assert [tuple(o) for o in operators] == [("c", "C", D("20.00")), ("a", "A", D("15.00")), ("b", "B", D("15.00")), ("d", "D", D("3.05")), ("e", "E", D("2.00"))]
    assert [tuple(s) for s in states] == [("NI", D("20.00")), ("SP", D("18.05")), ("RJ", D("15.00")), ("MG", D("2.00")), ("AC", D("1.00"))]
    assert [r.cnpj for r in reports.top_operators(facts, dimension, 2).collect()] == ["c", "a"]


def test_expense_by_modality(facts, dimension):
    assert {tuple(r) for r in reports.expense_by_modality(facts, dimension).collect()} == {
        ("M", 2025, 1, D("18.05"), 2), ("NI", 2025, 1, D("15.00"), 1), ("M", 2025, 2, D("20.00"), 1), ("N", 2025, 1, D("2.00"), 1), ("N", 2024, 4, D("1.00"), 1)
    }


def test_missing_operators_take_their_lowest_fact_row(facts, dimension):
    found = infer_missing_operators(facts, dimension.filter("cnpj not in ('a', 'c')")).collect()
    assert {tuple(r) for r in found} == {("01", "a", "A antiga", None, None, "DESCONHECIDA"), ("3", "c", "C", None, None, "DESCONHECIDA")}


def test_unmatched_registrations_and_state_conflicts(spark):
    rows = [("z", "m", "7", 2025, 1, D("1.00"), None), ("z", "n", "7", 2025, 1, D("2.50"), None), ("z", "n", "8", 2025, 1, D("4.00"), "a")]
    consolidated = spark.createDataFrame(rows, "archive string, member string, registro_ans string, ano int, trimestre int, vl_saldo_final decimal(22,2), cnpj string")
    assert [tuple(r) for r in quality.unmatched_registrations(consolidated).collect()] == [("7", 1, D("3.50"), 2)]
    schema = "cnpj string, uf string, registro_ans string"
    by_state = spark.createDataFrame([("a", "SP", "1"), ("b", "SP", "2"), ("c", None, "3")], schema)
    preferred = spark.createDataFrame([("a", None, "9"), ("b", "SP", "8"), ("c", None, "3")], schema)
    assert [tuple(r) for r in quality.registry_state_conflicts(by_state, preferred).collect()] == [("a", "SP", None, "1", "9")]
