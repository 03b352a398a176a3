"""Ledger files of a real folder, in which large text files are read by many tasks.

Small files, archives and workbooks are read whole, see `landed_ledgers`. Large text files are read as lines, a part of
a file in each task. As a quoted field may hold line ends, a line begins a record only if the quotes before it in its file
are even in number. They are counted for each part, so no task needs to see a whole file; in files without such
fields every line is a record, and nothing is shuffled but one row for each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions import split_quoted
from balancete.session import path_within
from balancete.sources.landed_ledgers import LEDGER_FOLDER, ROWS, TEXT, read_ledger_files
from balancete.sources.ledger import REQUIRED_LEDGER_COLUMNS

#: Text files of more bytes are read by several tasks.
LARGE = 64 << 20
_PART = ["file", "part"]


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, landed_at, length, content) of all files below a folder; `path` is the one within it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(path_within(spark, folder, F.col("path")).alias("path"), F.col("modificationTime").alias("landed_at"), "length", "content")


def _records(lines: DataFrame) -> DataFrame:
    """(file, first, record) from (file, part, row, line): lines joined to records where quoted fields hold line ends."""
    lines = lines.withColumn("odd", F.length(F.regexp_replace("line", '[^"]', "")) % 2)
    parts = lines.groupBy(*_PART).agg(F.sum("odd").alias("quotes"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = parts.withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0))).withColumn("any", F.max("quotes").over(Window.partitionBy("file")) > 0)
    placed = lines.join(parts.drop("quotes"), _PART)
    whole = placed.filter(~F.col("any")).select("file", F.struct("part", "row").alias("first"), F.col("line").alias("record"))
    # in files with line ends inside fields: quotes before each line, then each open line's latest beginning
    upto = Window.partitionBy(*_PART).orderBy("row")
    open_at = (F.col("before") + F.sum("odd").over(upto) - F.col("odd")) % 2
    broken = placed.filter("any").withColumn("inside", open_at == 1)
    begin = F.last(F.when(~F.col("inside"), F.struct("part", "row")), ignorenulls=True)
    broken = broken.withColumn("own", begin.over(upto))
    # a part may begin inside a record of an earlier one
    latest = broken.groupBy(*_PART).agg(F.max("own").alias("latest"))
    carried = latest.withColumn("carried", F.last("latest", ignorenulls=True).over(before)).drop("latest")
    joined = broken.join(carried, _PART).withColumn("first", F.coalesce("own", "carried"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "row", "line"))), lambda x: x["line"]), "\n")
    return whole.unionByName(joined.groupBy("file", "first").agg(text.alias("record")))


def read_large_ledgers(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The lines of large ';'-separated Latin-1 ledgers in a folder, as `ROWS`; `paths` are those within it."""
    raw = spark.read.option("lineSep", "\n").text([f"{folder.rstrip('/')}/{p}" for p in paths])
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    line = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    lines = raw.select(
        path_within(spark, folder, name).alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace(line, "\r$", "").alias("line"),
    )
    records = _records(lines).filter("record != ''")
    header = records.groupBy("file").agg(F.min(F.struct("first", "record")).alias("h")).select("file", F.col("h.first").alias("header_at"), split_quoted("h.record").alias("header"))
    at = {c: F.array_position("header", F.lit(c)).cast("int") for c in REQUIRED_LEDGER_COLUMNS}
    missing = F.array_join(F.array_except(F.array(*map(F.lit, REQUIRED_LEDGER_COLUMNS)), "header"), ",")
    fields = records.join(F.broadcast(header), "file").withColumn("fields", split_quoted("record"))  # one header for each large file
    is_line = F.col("first") > F.col("header_at")
    value = lambda c: F.when(is_line & (at[c] > 0), F.get("fields", at[c] - 1))
    registration, description, amount = (value(c) for c in REQUIRED_LEDGER_COLUMNS)
    found = [
        F.col("file"), F.substring_index("file", "/", -1), F.when(is_line, F.col("first.row") + 1), registration, description, amount,
        F.lit(None), F.when(is_line, F.size("fields") > F.size("header")), F.when(~is_line, missing), F.lit(None),
    ]
    return fields.select(*[v.cast(kind).alias(name) for v, (name, kind) in zip(found, (c.split() for c in ROWS.split(", ")), strict=True)])


def read_ledger_folder(spark: SparkSession, folder: str, large: int = LARGE) -> DataFrame:
    """The lines of all ledger files below a folder, as `ROWS`; see `read_ledger_files`."""
    files = landed_files(spark, folder)
    name = F.lower("path")
    is_large = F.col("path").startswith(LEDGER_FOLDER) & (name.endswith(TEXT[0]) | name.endswith(TEXT[1])) & (F.col("length") > large)
    paths = [r["path"] for r in files.filter(is_large).select("path").collect()]  # names of large files alone; no content is read
    rows = read_ledger_files(files.filter(~is_large))
    return rows.unionByName(read_large_ledgers(spark, folder, paths)) if paths else rows
