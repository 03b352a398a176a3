"""Fields far longer than usual in registry lines and archives; all rows are made up for the test."""

from __future__ import annotations

from balancete.sources.archives import scan_ledger_archives
from balancete.sources.registry import parse_registries
from test_archives import make_zip

LONG = "EVENTOS; " * 25_000


def test_registry_line_with_a_long_quoted_name(spark):
    line = f'123;11222333000181;"{LONG}""x""";"";Cooperativa;;;;;;SP'
    df = spark.createDataFrame([("operadoras_ativas.csv", 2, line), ("operadoras_ativas.csv", 3, "124;11222333000182;B")], "file_name string, line_no long, line string")
    rows = {r.registro_ans: r for r in parse_registries(df).collect()}
    assert rows["123"].razao_social == LONG + '"x"' and rows["123"].uf == "SP" and rows["124"].uf is None


def test_archive_with_a_long_description(spark):
    text = f'REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n1;"{LONG}";2,00\r\n2;EVENTOS;3,00\r\n'
    df = spark.createDataFrame([("a.zip", bytearray(make_zip({"1T2025.csv": text})))], "archive_name string, content binary")
    rows = sorted(scan_ledger_archives(df).collect(), key=lambda r: r.line_no)
    assert [(r.reg_ans, r.descricao, r.error) for r in rows] == [("1", LONG, None), ("2", "EVENTOS", None)]
