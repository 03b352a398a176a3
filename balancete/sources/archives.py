"""Raw ledger ZIP archives expanded into member lines on the executors.

Spark has no ZIP reader, so each archive is opened with `zipfile` inside
`mapInPandas`: its checksums are verified first, then members are streamed line
by line through the CSV module, and output is yielded in bounded batches. An archive that
cannot be read yields exactly one error row and never fails the job.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_SCHEMA = (
    "archive_name string, member string, line_no bigint, reg_ans string, descricao string, "
    "vl_saldo_final string, error string"
)
MEMBER_SUFFIXES = (".csv", ".txt")
# ledger fields taken from each member, bound by header name
FIELDS = {"reg_ans": "REG_ANS", "descricao": "DESCRICAO", "vl_saldo_final": "VL_SALDO_FINAL"}
_BATCH = 20_000


def _members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(MEMBER_SUFFIXES)]


def _check(zf: zipfile.ZipFile) -> None:
    """Read every member once, which verifies its checksum, and keep nothing."""
    for info in _members(zf):
        with zf.open(info) as raw:
            while raw.read(1 << 20):
                pass


def _archive_rows(name: str, zf: zipfile.ZipFile) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)  # a description may be of any length
    for info in _members(zf):
        with zf.open(info) as raw:
            reader = csv.reader(io.TextIOWrapper(raw, encoding="latin-1", newline=""), delimiter=";", quotechar='"')
            places: list[int | None] | None = None
            start = 1
            for rec in reader:
                line_no, start = start, reader.line_num + 1
                if not rec or rec == [""]:
                    continue
                if places is None:
                    places = [rec.index(v) if v in rec else None for v in FIELDS.values()]
                    continue
                yield (name, info.filename, line_no, *(rec[i] if i is not None and i < len(rec) else None for i in places), None)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["archive_name", "member", "line_no", *FIELDS, "error"])
    return out.astype({"line_no": "Int64"})


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                _check(zf)
            except Exception as e:  # any unreadable archive becomes one error row
                yield _frame([(name, None, None, None, None, None, f"{type(e).__name__}: {e}")])
                continue
            rows = _archive_rows(name, zf)
            while chunk := list(islice(rows, _BATCH)):
                yield _frame(chunk)


def scan_ledger_archives(archives: DataFrame) -> DataFrame:
    """One row per data line of every .csv/.txt member of every archive; one error row per bad archive.

    Archives are spread one per partition slot by name, since a ZIP is not
    splittable and its members are read whole by one task.
    """
    a = archives.select("archive_name", "content")
    return a.repartition("archive_name").mapInPandas(_scan, SCAN_SCHEMA)
