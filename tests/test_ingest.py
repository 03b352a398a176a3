"""Ledger ingestion on a small made-up ledger: member skips, whole-member drops, repeats and rounding."""

from __future__ import annotations

from decimal import Decimal

from balancete.plans.ingest import ingest_ledgers
from balancete.plans.quality import reject_bad_files, rejection_counts, require_columns
from balancete.plans.warehouse import ExpenseModel
from ledger_rows import SCHEMA, sample_lines


def test_ingest_totals(spark):
    lines = spark.createDataFrame(sample_lines(), SCHEMA)
    got = {(r["member"], r["registro_ans"]): (r["ano"], r["trimestre"], r["vl_saldo_final"])
           for r in ingest_ledgers(lines).collect()}
    assert got == {
        ("1T2025.csv", "100001"): (2025, 1, Decimal("1500.00")),
        ("1T2025.csv", "100002"): (2025, 1, Decimal("0.00")),
        ("1T2025.csv", "100005"): (2025, 1, Decimal("-0.01")),
        ("okbad_1T2025.csv", "100002"): (2025, 1, Decimal("3.00")),
        ("x/5T2025.csv", "100002"): (2025, 5, Decimal("7.00")),
    }


def test_member_checks(spark):
    lines = spark.createDataFrame(sample_lines(), SCHEMA)
    rc = {r["member"]: (r["header_ok"], list(r["missing"])) for r in require_columns(lines).collect()}
    assert rc["nodesc_1T2025.csv"] == (False, ["DESCRICAO"]) and rc["1T2025.csv"] == (True, [])
    bad = {r["member"]: (r["bad_amount_lines"], r["surplus_lines"], r["dropped"]) for r in reject_bad_files(lines).collect()}
    assert bad["bad_1T2025.csv"] == (1, 0, True) and bad["over_1T2025.csv"] == (0, 1, True)
    assert bad["okbad_1T2025.csv"] == (0, 0, False) and "leia-me.txt" not in bad and "nodesc_1T2025.csv" not in bad


def test_rejection_counts_add_up(spark):
    lines = spark.createDataFrame(sample_lines(), SCHEMA)
    reg = spark.createDataFrame(
        [("operadoras_ativas.csv", 1, "100001;11222333000181;ALFA;A;M;;;;;;SP"),
         ("operadoras_ativas.csv", 2, "100002;11222333000180;BETA;B;M;;;;;;RJ")],
        "file_name string, line_no bigint, line string",
    )
    m = ExpenseModel(lines, reg)
    rows = rejection_counts(lines, m.consolidated).collect()
    ingest = {(r["member"], r["reason"]): r["row_count"] for r in rows if r["stage"] == "ingest"}
    assert ingest[("1T2025.csv", "lines")] == 9 and ingest[("1T2025.csv", "expense_lines")] == 6
    assert ("bad_1T2025.csv", "lines") not in ingest
    val = {r["reason"]: r["row_count"] for r in rows if r["stage"] == "validate"}
    assert sum(val.values()) == m.consolidated.count()
    assert val["cnpj"] >= 1 and val["kept"] >= 1
