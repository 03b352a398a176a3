"""Landed ledger files made up for the tests: text and workbooks, loose and in archives, broken ones included."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest

from balancete.plans.landed import NoUsableFile, ingest_landed_files
from balancete.sources.landed_ledgers import scan_ledger_workbooks

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
KIND = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def zipped(members: dict[str, bytes | str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name, content.encode("latin-1") if isinstance(content, str) else content)
    return out.getvalue()


def workbook(rows: str, texts: str = "") -> bytes:
    """A workbook whose sheet `Saldos`, listed first, has these rows; its second sheet comes first by file name."""
    link = lambda i, kind, target: f'<Relationship Id="{i}" Type="{KIND}/{kind}" Target="{target}"/>'
    return zipped(
        {
            "_rels/.rels": f"<Relationships {LINKS}>{link('r', 'officeDocument', 'xl/workbook.xml')}</Relationships>",
            "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{KIND}"><sheets><sheet name="Saldos" r:id="b"/><sheet name="Notas" r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships {LINKS}>{link('a', 'worksheet', 'worksheets/sheet1.xml')}"
            f"{link('b', 'worksheet', '/xl/worksheets/sheet2.xml')}{link('c', 'sharedStrings', 'sharedStrings.xml')}</Relationships>",
            "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
            "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
            "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
        }
    )


def text(value: str, at: str = "") -> str:
    return f'<c t="inlineStr"{at and f" r={chr(34)}{at}{chr(34)}"}><is><t>{value}</t></is></c>'


HEADS = f'<row r="1">{text("VL_SALDO_FINAL")}{text("REG_ANS")}{text("DESCRICAO")}</row>'


def landed(spark, files: dict[str, bytes | str]):
    rows = [(p, bytearray(c.encode("latin-1") if isinstance(c, str) else c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_workbook_cells(spark):
    rows = (
        HEADS
        + '<row r="2"><c r="A2"><v>1.0000005</v></c><c r="B2"><v>3.26305E5</v></c><c r="C2" t="s"><v>0</v></c></row>'
        + f'<row r="4"><c r="A4"/>{text("", "B4")}</row>'
        + f'<row r="7">{text(" 1.234,5 ", "A7")}{text("007", "B7")}</row>'
        + f'<row>{text("abc")}</row><row r="9">{text("beyond", "AB9")}</row>'
    )
    shared = '<si><r><t>EVEN</t></r><r><t xml:space="preserve">TOS </t></r><rPh><t>x</t></rPh></si>'
    files = {
        "contabeis/a/1T2025.XLSX": workbook(rows, shared),
        "contabeis/no_header.xlsx": workbook('<row r="2"><c><v>5</v></c></row>'),
        "contabeis/in.zip": zipped({"x/ok.xlsx": workbook(HEADS), "bad.xlsx": b"none", "1T2025.csv": HEADER}),
        "contabeis/cut.zip": b"PK",
        "cadastros/1T2025.xlsx": workbook(rows, shared),
    }
    found = {tuple(r)[:3]: tuple(r)[3:7] for r in scan_ledger_workbooks(landed(spark, files)).collect()}
    name = ("contabeis/a/1T2025.XLSX", "1T2025.XLSX")
    assert found == {
        (*name, 2): ("326305", "EVENTOS ", Decimal("1.000001"), False),
        (*name, 7): ("007", None, Decimal("1234.500000"), False),
        (*name, 8): (None, None, None, True),
        (*name, 9): (None, None, None, False),
        ("contabeis/no_header.xlsx", "no_header.xlsx", 2): (None, None, None, False),
        ("contabeis/in.zip", "bad.xlsx", None): (None,) * 4,
        ("contabeis/cut.zip", None, None): (None,) * 4,
    }


def test_totals_and_report(spark, scratch):
    good = f'{HEADER}\r\n01;"EVENTOS; ""x""\r\ny";1.000,005\r\n1;RECEITA;abc\r\n\r\n1;eventos;N/A\r\n;EVENTOS;9\r\n2;EVENTOS;\r\n'
    files = {
        "contabeis/1T2025.csv": good,
        "contabeis/copy/1T2025.csv": good,
        "contabeis/a.ZIP": zipped({"d/2T2025.TXT": f"DESCRICAO;VL_SALDO_FINAL;REG_ANS\nSINISTROS;2;{'0' * 200_000}3", "2T2025.xlsx": workbook(HEADS + f'<row r="2"><c><v>-3.5</v></c>{text("4")}{text("EVENTOS")}</row>'), "2T2025_b.xlsx": b""}),
        "contabeis/surplus_1T2025.csv": f"{HEADER}\n1;RECEITA;1;x\n1;EVENTOS;1",
        "contabeis/bad_1T2025.csv": f"{HEADER}\n1;EVENTOS;abc",
        "contabeis/1t2025.csv": f"{HEADER}\n1;EVENTOS;1",
        "contabeis/3T2025.csv": "REG_ANS;VL_SALDO_FINAL\n1;1",
        "contabeis/4T2025.csv": "",
        "contabeis/1T2025.pdf": "x",
    }
    totals = ingest_landed_files(landed(spark, files), f"{scratch}/out")
    assert sorted(tuple(r) for r in totals.collect()) == [
        ("contabeis/1T2025.csv", "1T2025.csv", "1", 2025, 1, Decimal("1000.01")),
        ("contabeis/1T2025.csv", "1T2025.csv", "2", 2025, 1, Decimal("0.00")),
        ("contabeis/a.ZIP", "2T2025.xlsx", "4", 2025, 2, Decimal("-3.50")),
        ("contabeis/a.ZIP", "d/2T2025.TXT", "3", 2025, 2, Decimal("2.00")),
        ("contabeis/copy/1T2025.csv", "1T2025.csv", "1", 2025, 1, Decimal("1000.01")),
        ("contabeis/copy/1T2025.csv", "1T2025.csv", "2", 2025, 1, Decimal("0.00")),
    ]
    report = spark.read.csv(f"{scratch}/out/files.csv", sep=";", header=True).collect()
    reasons = {r.path.removeprefix("contabeis/") + ":" + r.member: (r.reason or "").partition(":")[0] for r in report}
    assert {k: v for k, v in reasons.items() if v} == {
        "a.ZIP:2T2025_b.xlsx": "unreadable",
        "surplus_1T2025.csv:surplus_1T2025.csv": "more fields than the header",
        "bad_1T2025.csv:bad_1T2025.csv": "unparsable amount",
        "1t2025.csv:1t2025.csv": "no period in the name",
        "3T2025.csv:3T2025.csv": "missing columns",
        "4T2025.csv:4T2025.csv": "missing columns",
    }
    assert {(r.lines, r.expense_lines) for r in report if r.member == "1T2025.csv"} == {("5", "4")}
    assert spark.read.csv(f"{scratch}/out/totals.csv", sep=";", header=True).count() == 6


def test_no_usable_file_fails(spark, scratch):
    with pytest.raises(NoUsableFile):
        ingest_landed_files(landed(spark, {"contabeis/1T2025.csv": "A;B\n1;2"}), f"{scratch}/out")
