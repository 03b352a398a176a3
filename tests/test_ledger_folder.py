"""A real folder of landed files gives the same as the table of their contents, also when text files are read in parts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from balancete.plans.landed import file_report, ingest_landed_files, ingest_landed_rows, load_landed_warehouse
from balancete.session import read_table
from balancete.sources.ledger_folder import landed_files, read_ledger_folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def small_parts(spark):
    """Files are cut into parts of some hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def land(files: dict[str, bytes], folder: str) -> str:
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return folder


def test_folder_equals_table(spark, sf001, scratch, small_parts):
    table = read_table(spark, sf001, "landed_files")
    folder = land({r.path: bytes(r.content) for r in table.collect()}, f"{scratch}/with a blank+plus")
    wanted = ingest_landed_files(table, f"{scratch}/table")
    report = rows(file_report(spark.read.parquet(f"{scratch}/table/sums")))
    for large in (10**9, 400):
        found = ingest_landed_rows(read_ledger_folder(spark, folder, large), f"{scratch}/folder-{large}")
        assert rows(found) == rows(wanted)
        assert rows(file_report(spark.read.parquet(f"{scratch}/folder-{large}/sums"))) == report


def test_line_ends_inside_fields_across_parts(spark, scratch, small_parts):
    header = b"CD;REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n"
    text = b"".join(b'1;%d;"EVENTOS ""%s"" \n;;\r\n";1,00\r\n' % (k % 3 + 1, b"x\n" * (k * 37 % 400)) for k in range(40))
    files = {"contabeis/1T2025.csv": header + text, "contabeis/a/2T2025.TXT": header + b"1;1;EVENTOS;1,00\n\n" * 60 + b"1;1;EVENTOS;1,00", "contabeis/3T2025.csv": header + b"1;1;EVENTOS;1,00;9\n" * 30}
    folder = land(files, scratch + "/landed")
    found = [rows(ingest_landed_rows(read_ledger_folder(spark, folder, large), f"{scratch}/{large}")) for large in (10**9, 10)]
    assert found[0] == found[1] and len(found[0]) == 4


def test_warehouse_from_a_folder(spark, sf001, scratch):
    table = read_table(spark, sf001, "landed_files")
    folder = land({r.path: bytes(r.content) for r in table.collect()}, f"{scratch}/landed")
    first = rows(load_landed_warehouse(table, f"{scratch}/a", f"{scratch}/a-out"))
    assert first == rows(load_landed_warehouse(landed_files(spark, folder), f"{scratch}/b", f"{scratch}/b-out")) and first
    assert {"files.csv", "skipped_registries.csv"} <= set(os.listdir(f"{scratch}/b-out"))
