"""Operator registry lines: raw ';'-separated, '"'-quoted text lines of two files.

`operadoras_ativas.csv` lists active operators and `operadoras_canceladas.csv`
cancelled ones. A ';' inside a quoted name does not shift later fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import blank_to_null, digits_only, normalize_state, repair_encoding, split_quoted, strip_ws

# Registry file name -> status of the operators it lists.
STATUS_BY_FILE = {"operadoras_ativas.csv": "ATIVA", "operadoras_canceladas.csv": "CANCELADA"}


def registry_fields(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their raw fields 1, 2, 3, 5 and 11 and status.

    Header lines are those whose field 1 starts with REGISTRO or field 2 with
    CNPJ, ignoring case; they may repeat in mid-file.
    """
    status = F.coalesce(*[F.when(F.col("file_name") == f, F.lit(s)) for f, s in STATUS_BY_FILE.items()])
    # exploding one array keeps Spark from splitting the line anew wherever a field is used
    parsed = lines.filter(strip_ws("line") != "").select(
        "file_name", "line_no", status.alias("situacao"), F.explode(F.array(split_quoted("line"))).alias("fields")
    )

    def field(i: int) -> F.Column:
        return F.get("fields", F.lit(i - 1))

    header = F.coalesce(F.upper(strip_ws(field(1))).startswith("REGISTRO"), F.lit(False)) | F.coalesce(
        F.upper(strip_ws(field(2))).startswith("CNPJ"), F.lit(False)
    )

    return parsed.filter(~header).select(
        "file_name",
        "line_no",
        "situacao",
        field(1).alias("raw_registro"),
        field(2).alias("raw_cnpj"),
        field(3).alias("raw_name"),
        field(5).alias("raw_modalidade"),
        field(11).alias("raw_uf"),
    )


def parse_registries(lines: DataFrame) -> DataFrame:
    """Typed registry rows, one per kept line (repeated lines stay separate rows).

    registro_ans is trimmed; cnpj keeps digits only; names are repaired for
    mis-decoded UTF-8 and trimmed of all white space; uf is normalised to two
    letters. Blank values are null and rows without a CNPJ are dropped.
    """
    f = registry_fields(lines)
    cnpj = digits_only("raw_cnpj")
    return f.select(
        "file_name",
        "line_no",
        "situacao",
        blank_to_null("raw_registro").alias("registro_ans"),
        F.when(cnpj != "", cnpj).alias("cnpj"),
        blank_to_null(repair_encoding("raw_name")).alias("razao_social"),
        blank_to_null(repair_encoding("raw_modalidade")).alias("modalidade"),
        normalize_state("raw_uf").alias("uf"),
    ).filter(F.col("cnpj").isNotNull())
