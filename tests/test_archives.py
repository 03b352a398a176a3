"""ZIP archive scanning on archives built by the test, a truncated one included."""

from __future__ import annotations

import io
import zipfile

from balancete.sources.archives import scan_ledger_archives
from balancete.streaming.archive_ingest import ingest_new_archives


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("latin-1"))
    return buf.getvalue()


def archives(spark):
    a = make_zip({
        "1T2025.csv": "DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n2025-01-01;\"100001\";\"EVENTOS; A\";1,00\r\n\r\n"
                      "2025-01-01;100002;SINISTROS;\r\n",
        "sub/dir/extra.TXT": "VL_SALDO_FINAL;REG_ANS;DESCRICAO\r\n2,50;100003;Assistência\r\n",
        "notes.pdf": "x",
    })
    broken = make_zip({"2T2025.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n1;2;3\r\n"})[:40]  # truncated on purpose
    return spark.createDataFrame(
        [("a.zip", "u1", bytearray(a)), ("b.zip", "u2", bytearray(broken))], "archive_name string, url string, content binary"
    )


def test_scan(spark):
    rows = {(r["archive_name"], r["member"], r["line_no"]): r for r in scan_ledger_archives(archives(spark)).collect()}
    assert rows[("a.zip", "1T2025.csv", 2)]["descricao"] == "EVENTOS; A"
    assert rows[("a.zip", "1T2025.csv", 4)]["vl_saldo_final"] == ""
    assert ("a.zip", "1T2025.csv", 3) not in rows  # blank line
    assert rows[("a.zip", "sub/dir/extra.TXT", 2)]["reg_ans"] == "100003"
    assert rows[("a.zip", "sub/dir/extra.TXT", 2)]["descricao"] == "Assistência"
    bad = [r for k, r in rows.items() if k[0] == "b.zip"]
    assert len(bad) == 1 and bad[0]["error"] and bad[0]["member"] is None
    assert all(r["error"] is None for k, r in rows.items() if k[0] == "a.zip")


def test_incremental_ingest_resumes_without_repeats(spark, scratch):
    arch = archives(spark)
    first = ingest_new_archives(spark, arch, scratch, archives_per_run=1)
    assert {r["archive_name"] for r in first.collect()} == {"a.zip"}
    second = ingest_new_archives(spark, arch, scratch)
    third = ingest_new_archives(spark, arch, scratch)
    want = sorted(map(tuple, scan_ledger_archives(arch).drop("error").collect()), key=str)
    for run in (second, third):
        got = sorted(map(tuple, run.drop("error").collect()), key=str)
        assert got == want


def test_replaced_archive_is_taken_in_once(spark, scratch):
    """Contents made up for the test: two versions of an archive, and bytes that are no archive."""
    schema = "archive_name string, url string, content binary"
    versions = [make_zip({"1T2025.csv": f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n1;EVENTOS;{n}\r\n"}) for n in (10, 20)]
    other = make_zip({"2T2025.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n2;EVENTOS;5\r\n"})

    def run(content):
        rows = ingest_new_archives(spark, spark.createDataFrame([("a.zip", "u", bytearray(content)), ("b.zip", "u", bytearray(other))], schema), scratch).collect()
        return sorted((r.archive_name, r.vl_saldo_final or "", r.error is None) for r in rows)

    b = ("b.zip", "5", True)
    assert run(versions[0]) == run(versions[0]) == [("a.zip", "10", True), b]
    for _ in range(2):  # a failed one is tried again, and the last good rows stay
        assert run(b"broken") == [("a.zip", "", False), ("a.zip", "10", True), b]
    assert run(versions[1]) == run(versions[1]) == [("a.zip", "20", True), b]
    assert run(versions[0]) == [("a.zip", "10", True), b]  # back to an earlier content
