"""Operator registries as landed files: raw bytes to text lines, and lines to one registry whatever the columns are called.

The files differ in the names, order and set of their columns. Each file's header tells where the five columns of
interest stand; everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import blank_to_null, digits_only, normalize_state, repair_encoding, split_quoted, strip_ws

REGISTRY_FOLDER = "cadastros/"

# Names under which a column appears, in upper case.
COLUMN_NAMES = {
    "registro_ans": ("REGISTRO_OPERADORA", "REGISTRO_ANS", "REG_ANS", "REGISTROANS"),
    "cnpj": ("CNPJ", "CNPJ_OPERADORA", "CNPJ OPERADORA"),
    "razao_social": ("RAZAO_SOCIAL", "RAZAOSOCIAL", "RAZÃO SOCIAL"),
    "modalidade": ("MODALIDADE",),
    "uf": ("UF",),
}


def scan_registry_files(files: DataFrame) -> DataFrame:
    """(path, line_no, line) of every line of the .csv and .txt files under `cadastros/`, exactly as written.

    Files are Latin-1 and lines end at LF or CRLF; nothing follows a final line end.
    """
    name = F.lower("path")
    chosen = files.filter(F.col("path").startswith(REGISTRY_FOLDER) & (name.endswith(".csv") | name.endswith(".txt")))
    lines = F.split(F.decode("content", "ISO-8859-1"), "\r?\n", -1)
    rows = chosen.select("path", F.size(lines).alias("lines"), F.posexplode(lines).alias("place", "line"))
    ended = (F.col("place") == F.col("lines") - 1) & (F.col("line") == "")
    return rows.filter(~ended).select("path", (F.col("place") + 1).cast("bigint").alias("line_no"), "line")


def file_columns(lines: DataFrame) -> DataFrame:
    """One row per file: its path, its header's line number, and the place of each column from 1, or 0 if it has none."""
    header = lines.filter(strip_ws("line") != "").groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("h"))
    names = header.select("path", F.col("h.line_no").alias("header_no"), F.transform(split_quoted("h.line"), lambda n: F.upper(strip_ws(n))).alias("names"))
    place = lambda known: F.array_position(F.transform("names", lambda n: n.isin(*known)), F.lit(True)).cast("int")
    return names.select("path", "header_no", *[place(known).alias(f"{c}_at") for c, known in COLUMN_NAMES.items()])


def files_without_cnpj(lines: DataFrame) -> DataFrame:
    """Paths of the files that give no registry rows because no column holds the CNPJ."""
    return file_columns(lines).filter("cnpj_at = 0").select("path")


def read_registry_files(lines: DataFrame) -> DataFrame:
    """One registry of the lines of all files, one row per line with a CNPJ; a column that a file lacks is null."""
    known = file_columns(lines).filter("cnpj_at > 0")
    rows = lines.filter(strip_ws("line") != "").join(known, "path").filter("line_no > header_no").withColumn("fields", split_quoted("line"))
    raw = {c: F.when(F.col(f"{c}_at") > 0, F.get("fields", F.col(f"{c}_at") - 1)) for c in COLUMN_NAMES}
    rows = rows.select("path", "line_no", *[v.alias(c) for c, v in raw.items()])
    cnpj = digits_only("cnpj")
    return rows.select(
        "path",
        "line_no",
        F.when(F.substring_index("path", "/", -1).contains("canceladas"), "CANCELADA").otherwise("ATIVA").alias("situacao"),
        blank_to_null("registro_ans").alias("registro_ans"),
        F.when(cnpj != "", cnpj).alias("cnpj"),
        blank_to_null(repair_encoding("razao_social")).alias("razao_social"),
        blank_to_null(repair_encoding("modalidade")).alias("modalidade"),
        normalize_state("uf").alias("uf"),
    ).filter(F.col("cnpj").isNotNull())
