"""Ledger files of a landing folder, text or workbook, loose or inside ZIP archives, read line by line on the executors.

Spark reads neither ZIP archives nor workbooks, so each file is opened inside `mapInArrow`. A file is tested before its
first line is given out: one that can't be read yields a single error row, whatever else its archive holds.
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
import zipfile
from collections import deque
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import amount_is_bad, parse_amount
from balancete.functions.amounts import AMOUNT_TYPE
from balancete.sources.ledger import REQUIRED_LEDGER_COLUMNS

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEDGER_FOLDER = "contabeis/"
TEXT, WORKBOOK, ARCHIVE = (".csv", ".txt"), (".xlsx",), (".zip",)
ROWS = (
    "path string, member string, line_no bigint, reg_ans string, descricao string, amount_text string, "
    "amount_number string, surplus boolean, missing string, error string"
)
_ARROW = pa.schema(
    [(n, {"bigint": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in (c.split() for c in ROWS.split(", "))]
)
_BATCH = 20_000
_EXACT = Context(prec=400, rounding=ROUND_HALF_UP)


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Kind and name of each part that a part of the workbook refers to, by reference."""
    folder, name = posixpath.split(part)
    links = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {x.get("Id"): (x.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, x.get("Target")))[1:]) for x in links}


def _text(item: ElementTree.Element) -> str:
    """Text of a string item, formatted runs joined, without reading aids."""
    return "".join(t.text or "" for t in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")])


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements of that name in turn; each is forgotten when the next one is read."""
    with book.open(part) as raw:
        parents: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(raw, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag.rpartition("}")[2] == name:
                yield element
                parents[-1].clear()


def _column(reference: str) -> int:
    """Column number, from 0, of a cell reference such as `AB12`."""
    n = 0
    for letter in filter(str.isalpha, reference):
        n = n * 26 + ord(letter) - 64
    return n - 1


def workbook_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | Decimal]]]:
    """Number and non-empty cells of each row of the sheet that the workbook lists first."""
    book = zipfile.ZipFile(io.BytesIO(content))
    main = next(name for kind, name in _related(book, "").values() if kind == "officeDocument")
    parts = _related(book, main)
    first = next(_elements(book, main, "sheet"))
    sheet = parts[next(v for k, v in first.items() if k.endswith("}id"))][1]
    texts = [_text(item) for kind, name in parts.values() if kind == "sharedStrings" for item in _elements(book, name, "si")]
    number = 0
    for row in _elements(book, sheet, "row"):
        number = int(row.get("r", number + 1))
        cells, at = {}, -1
        for cell in row.findall("{*}c"):
            at = _column(cell.get("r")) if cell.get("r") else at + 1
            kind = cell.get("t", "n")
            value = _text(cell.find("{*}is")) if kind == "inlineStr" else cell.findtext("{*}v")
            if value:
                value = texts[int(value)] if kind == "s" else Decimal(value) if kind == "n" else value
            if value not in (None, ""):
                cells[at] = value
        yield number, cells


def text_rows(file: io.BufferedIOBase) -> Iterator[tuple[int, dict[int, str]]]:
    """Line number and fields of each record of a ';'-separated Latin-1 file; blank lines are left out."""
    csv.field_size_limit(sys.maxsize)  # a description may be of any length
    reader = csv.reader(io.TextIOWrapper(file, encoding="latin-1", newline=""), delimiter=";", quotechar='"')
    start = 1
    for record in reader:
        line_no, start = start, reader.line_num + 1
        if record and record != [""]:
            yield line_no, dict(enumerate(record))


def _written(value: str | Decimal | None) -> str | None:
    """A cell as text; whole numbers in plain digits."""
    if isinstance(value, Decimal):
        return format(value.to_integral_value(), "f") if value == value.to_integral_value() else str(value)
    return value


def _ledger_rows(name: str, open_file: Callable[[], io.BufferedIOBase]) -> Iterator[tuple]:
    """One row that names the missing columns, then one for each line: number, fields, and whether it has surplus ones."""
    workbook = name.lower().endswith(WORKBOOK)
    with open_file() as file:
        if workbook:
            content = file.read()
            deque(workbook_rows(content), maxlen=0)
            rows = workbook_rows(content)
        else:
            while file.read(1 << 20):  # verifies the checksum of an archive's member
                pass
            file.seek(0)
            rows = text_rows(file)
        header: dict[int, str | Decimal] = {}
        for number, cells in islice(rows, 1):
            if workbook and number > 1:  # the header's row is empty
                rows = chain([(number, cells)], rows)
            else:
                header = cells
        columns = {name: at for at, name in reversed(header.items())}
        yield None, None, None, None, None, None, ",".join(c for c in REQUIRED_LEDGER_COLUMNS if c not in columns), None
        for number, cells in rows:
            if not cells:
                continue
            registration, description, amount = (cells.get(columns.get(c)) for c in REQUIRED_LEDGER_COLUMNS)
            is_number = isinstance(amount, Decimal)
            exact = format(amount.quantize(Decimal("0.000001"), context=_EXACT), "f") if is_number else None
            yield number, _written(registration), _written(description), None if is_number else amount, exact, not workbook and len(cells) > len(header), None, None


def _file_rows(path: str, content: bytes, kinds: tuple[str, ...]) -> Iterator[tuple]:
    failed = lambda e: (*[None] * 7, f"{type(e).__name__}: {e}")
    if path.lower().endswith(ARCHIVE):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception as e:  # whatever is wrong with it, the other files are still read
            yield path, None, *failed(e)
            return
        members = {i.filename: lambda i=i: archive.open(i) for i in archive.infolist() if i.filename.lower().endswith(kinds)}
    else:
        members = {posixpath.basename(path): lambda: io.BytesIO(content)}
    for name, open_file in members.items():
        try:
            for row in _ledger_rows(name, open_file):
                yield path, name, *row
        except Exception as e:
            yield path, name, *failed(e)


def read_ledger_files(files: DataFrame, kinds: tuple[str, ...] = TEXT + WORKBOOK) -> DataFrame:
    """The lines of all ledger files of these kinds, as `ROWS`, from a table of (path, content).

    Every readable file has one row without a line number, in which `missing` lists required columns it lacks. An
    unreadable file or archive has one row with its error; an archive's has no member. Amounts are text or, from
    number cells, exact decimals with six places.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = _file_rows(path.as_py(), content.as_py() or b"", kinds)
                while chunk := list(islice(rows, _BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk, strict=True), _ARROW.types, strict=True)], schema=_ARROW)

    name = F.lower("path")
    wanted = F.lit(False)
    for suffix in kinds + ARCHIVE:
        wanted = wanted | name.endswith(suffix)
    chosen = files.filter(F.col("path").startswith(LEDGER_FOLDER) & wanted).select("path", "content")
    return chosen.repartition("path").mapInArrow(read, ROWS)


def amount_of(rows: DataFrame) -> tuple[F.Column, F.Column]:
    """(amount, whether it is text that doesn't parse) of the rows of `read_ledger_files`."""
    return F.coalesce(rows["amount_number"].try_cast(AMOUNT_TYPE), parse_amount(rows["amount_text"])), amount_is_bad(rows["amount_text"])


def scan_ledger_workbooks(files: DataFrame) -> DataFrame:
    """One row for each non-empty row of each ledger workbook's first sheet below its header; one for each unreadable file."""
    rows = read_ledger_files(files, WORKBOOK).filter("line_no is not null or error is not null")
    amount, bad = amount_of(rows)
    return rows.select("path", "member", "line_no", "reg_ans", "descricao", amount.alias("amount"), F.when(F.col("line_no").isNotNull(), bad).alias("bad"), "error")
