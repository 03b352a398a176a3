"""Audit jobs and landed registry files on small rows made up for the tests, and the growth report in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from balancete.plans import jobs
from balancete.plans.audits import balance_continuity, late_restatements, loss_ratio, operator_changes
from balancete.plans.ingest import ingest_ledgers
from balancete.plans.warehouse import ExpenseModel
from balancete.sources.registry_files import files_without_cnpj, read_registry_files, scan_registry_files
from ledger_rows import SCHEMA, line


def with_account(row, code):
    return (*row[:6], code, *row[7:])


def lines(spark):
    a, late = "a.zip", "b.zip"
    rows = [
        line(a, "1T2025.csv", 2, "1", "EVENTOS", "30,00"),
        with_account(line(a, "1T2025.csv", 3, "01", "RECEITA", "90,00"), " 311 "),
        with_account(line(a, "1T2025.csv", 3, "01", "RECEITA", "90,00"), " 311 "),  # a repeated line
        with_account(line(a, "1T2025.csv", 4, "2", "RECEITA", "abc"), "31"),  # bad amount: no value, but a premium line
        with_account(line(a, "1T2025.csv", 5, "3", "EVENTOS", "-5,00"), "31"),  # counts on both sides
        line(late, "x/1T2025.csv", 2, "1", "EVENTOS", "0,01", day=9),
        with_account(line(late, "bad_1T2025.csv", 2, "1", "RECEITA", "50,00"), "31"),
        line(late, "bad_1T2025.csv", 3, "1", "EVENTOS", "abc"),  # drops the file with its premium
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_loss_ratio(spark):
    df = lines(spark)
    found = {r.registro_ans: tuple(r)[3:] for r in loss_ratio(df, ingest_ledgers(df)).collect()}
    assert found == {
        "1": (Decimal("30.01"), Decimal("90.00"), Decimal("33.34")),
        "2": (Decimal("0.00"), Decimal("0.00"), None),
        "3": (Decimal("-5.00"), Decimal("-5.00"), None),
    }


def test_late_restatements(spark):
    df = lines(spark)
    assert [tuple(r) for r in late_restatements(df, ingest_ledgers(df)).collect()] == [
        ("1", 2025, 1, Decimal("30.00"), Decimal("0.01"), 1, dt.datetime(2025, 4, 9))
    ]


def test_operator_changes_swap(spark):
    schema = "cnpj string, registro_ans string, razao_social string, modalidade string, uf string, situacao string"
    old = spark.createDataFrame([("1", "7", "A", None, "SP", "ATIVA"), ("2", "8", "B", "M", "SP", "ATIVA"), ("3", None, "C", None, None, "ATIVA")], schema)
    new = spark.createDataFrame([("1", "07", "A", "M", "SP", "ATIVA"), ("3", None, "C", None, None, "ATIVA"), ("4", "9", "D", "M", "SP", "ATIVA")], schema)
    found = {tuple(r) for r in operator_changes(old, new).collect()}
    assert found == {("1", "changed", "registro_ans", "7", "07"), ("1", "changed", "modalidade", None, "M"), ("2", "removed", "cnpj", "2", None), ("4", "added", "cnpj", None, "4")}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in operator_changes(new, old).collect()} == {(c, swap[k], a, n, o) for c, k, a, o, n in found}


def test_landed_registry_files(spark):
    files = {
        "cadastros/ativas.CSV": '\r\nUF;"Cnpj";outra;RAZÃO SOCIAL\r\nsp;11.222;"x;y";"A ""B"" Ltda"\r\n\r\nrj;;z;C\r\nmg;33',
        "cadastros/sub/operadoras_canceladas.txt": "REG_ANS;CNPJ_OPERADORA\n 7 ;44\n",
        "cadastros/sem.csv": "UF;NOME\nSP;A\n",
        "cadastros/vazio.csv": "",
        "contabeis/1T2025.csv": "CNPJ\n1\n",
    }
    df = spark.createDataFrame([(p, bytearray(t.encode("latin-1"))) for p, t in files.items()], "path string, content binary")
    found = scan_registry_files(df)
    by_file = defaultdict(list)
    for r in found.orderBy("line_no").collect():
        by_file[r.path].append(r.line)
    assert by_file == {p: t.replace("\r\n", "\n").removesuffix("\n").split("\n") for p, t in files.items() if t and p.startswith("cadastros")}
    assert [r.path for r in files_without_cnpj(found).collect()] == ["cadastros/sem.csv"]
    rows = {(r.path.split("/")[-1], r.line_no): tuple(r)[2:] for r in read_registry_files(found).collect()}
    assert rows == {
        ("ativas.CSV", 3): ("ATIVA", None, "11222", 'A "B" Ltda', None, "SP"),
        ("ativas.CSV", 6): ("ATIVA", None, "33", None, None, "MG"),
        ("operadoras_canceladas.txt", 2): ("CANCELADA", "7", "44", None, None, None),
    }


def test_growth_report_in_plain_python(spark, sf001):
    """Each operator's first and last fact row by period, registration and amount, compared without Spark."""
    facts = ExpenseModel.from_dir(spark, sf001).facts.collect()
    rows = defaultdict(list)
    for r in facts:
        rows[r.cnpj].append((r.ano * 10 + r.trimestre, r.registro_ans, r.vl_saldo_final))
    wanted = []
    for cnpj, name in {(r.cnpj, r.razao_social) for r in facts}:
        (first, _, a), (last, _, b) = min(rows[cnpj]), max(rows[cnpj])
        if a:
            percent = ((b - a) / a * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
            wanted.append((-percent, cnpj, name, first, last, a, b))
    found = [tuple(r) for r in jobs.top_growth(spark, sf001).collect()]
    assert found == [(*w[1:], -w[0]) for w in sorted(wanted)[:5]]


def test_balance_continuity(spark):
    a = "a.zip"
    account = lambda member, no, code, opening, closing, reg="1": (*line(a, member, no, reg, "RECEITA", closing)[:6], code, "RECEITA", opening, closing, *line(a, member, no, reg, "", "")[10:])
    rows = [
        account("1T2025.csv", 2, "31", "5,00", "10,00"),
        account("1T2025.csv", 2, "31", "5,00", "10,00"),  # a repeated line
        account("x/1T2025.csv", 2, " 31 ", "0", "1,50", "01"),
        account("1T2025.csv", 3, "41", "0", "abc"),  # no expense line, so its bad balance counts as 0
        account("2T2025.csv", 2, "31", "11,50", "20,00"),
        account("2T2025.csv", 3, "41", "-0,25", "7,00"),
        account("2T2025.csv", 4, "51", "9,00", "9,00"),  # new in this quarter
        account("2T2025.csv", 5, " ", "9,00", "9,00"),
        account("4T2025.csv", 2, "31", "1,00", "1,00"),  # nothing in the quarter before
        account("1T2026.csv", 2, "31", "2,00", "1,00"),
        account("3T2025.csv", 2, "31", "3,00", "1,00"),
        line(a, "3T2025.csv", 3, "1", "EVENTOS", "abc"),  # drops the file
    ]
    assert [tuple(r) for r in balance_continuity(spark.createDataFrame(rows, SCHEMA)).collect()] == [("1", 2025, 2, 2, 1, Decimal("0.250000"))]
