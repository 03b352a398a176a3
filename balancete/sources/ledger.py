"""Ledger lines: one row per data line of a ';'-separated ledger member file.

The raw table carries, per line, the member's header, the fields bound by
header name, and an `overflow` field holding any surplus value past the
header's last column. This module derives the per-line facts that ingestion
needs, as native expressions, so the heavy table is read once, column-pruned,
and never sent through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import amount_is_bad, member_period, parse_amount, registration_key
from balancete.functions.amounts import amount_text

# Columns a ledger header must name exactly (case-sensitive) to be ingested.
REQUIRED_LEDGER_COLUMNS = ("REG_ANS", "DESCRICAO", "VL_SALDO_FINAL")

# Account descriptions that mark expense lines; matched ignoring ASCII case only.
EXPENSE_KEYWORDS = ("EVENTOS", "SINISTROS", "ASSISTENC")

LINE_KEY = ["archive", "member", "line_no"]
MEMBER_KEY = ["archive", "member"]


def missing_columns(header_col="header", required=REQUIRED_LEDGER_COLUMNS):
    """Array of the required names absent from a ';'-separated header, in the required order."""
    return F.array_except(F.array(*[F.lit(c) for c in required]), F.split(F.col(header_col), ";"))


def header_has_required(header_col="header", required=REQUIRED_LEDGER_COLUMNS):
    """True when the header names every required column: a plain substring search per name."""
    h = F.concat(F.lit(";"), F.col(header_col), F.lit(";"))
    cond = F.lit(True)
    for c in required:
        cond = cond & h.contains(f";{c};")
    return cond


def is_expense(descricao_col="descricao", keywords=EXPENSE_KEYWORDS):
    """Description contains a keyword, ignoring ASCII case (accented letters differ); null fails."""
    pattern = "(?i)" + "|".join(keywords)
    return F.coalesce(F.col(descricao_col).rlike(pattern), F.lit(False))


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add per-line derived columns.

    header_ok, ano, trimestre (from the member name), expense, amount, bad
    (amount present but unparsable), surplus (overflow present) and
    registro_ans (registration key: trimmed, leading zeros removed).
    """
    ano, tri = member_period("member")
    t = lines.select(
        *LINE_KEY,
        header_has_required().alias("header_ok"),
        ano.alias("ano"),
        tri.alias("trimestre"),
        is_expense().alias("expense"),
        amount_text("vl_saldo_final").alias("_t"),
        F.col("overflow").isNotNull().alias("surplus"),
        registration_key("reg_ans").alias("registro_ans"),
    )
    return t.select(
        *LINE_KEY, "header_ok", "ano", "trimestre", "expense",
        parse_amount("_t", trimmed=True).alias("amount"),
        amount_is_bad("_t", trimmed=True).alias("bad"),
        "surplus", "registro_ans",
    )


def member_attributes(lines: DataFrame) -> DataFrame:
    """One row per member: header_ok, ano, trimestre (all lines of a member share its header).

    Reads three low-cardinality columns; the result has one row per member file.
    """
    ano, tri = member_period("member")
    m = lines.groupBy(*MEMBER_KEY).agg(F.first("header").alias("header"))
    return m.select(*MEMBER_KEY, header_has_required().alias("header_ok"), ano.alias("ano"), tri.alias("trimestre"))


def ingestible_lines(lines: DataFrame) -> DataFrame:
    """Lines of members with the required header columns and a period, with ano and trimestre."""
    ano, tri = member_period("member")
    return lines.filter(header_has_required()).withColumn("ano", ano).withColumn("trimestre", tri).filter(F.col("ano").isNotNull())


def expense_or_surplus_lines(lines: DataFrame) -> DataFrame:
    """Ingestible lines that matter for totals (expense lines, surplus lines), parsed.

    Amount and registration are parsed only after the cheap filters.
    """
    a = ingestible_lines(lines).select(
        *LINE_KEY, "ano", "trimestre", "reg_ans", "vl_saldo_final",
        is_expense().alias("expense"), F.col("overflow").isNotNull().alias("surplus"),
    ).filter(F.col("expense") | F.col("surplus"))
    t = a.select(
        *LINE_KEY, "ano", "trimestre", "expense", "surplus",
        registration_key("reg_ans").alias("registro_ans"),
        F.when(F.col("expense"), amount_text("vl_saldo_final")).alias("_t"),
    )
    return t.select(
        *LINE_KEY, "ano", "trimestre", "expense", "surplus", "registro_ans",
        parse_amount("_t", trimmed=True).alias("amount"),
        F.coalesce(amount_is_bad("_t", trimmed=True), F.lit(False)).alias("bad"),
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line identity (archive, member, line_no).

    Copies of a line are equal in every column, and every derived column is
    a function of the line, so a whole-row distinct over the narrow derived
    columns keeps exactly one row per identity. It hash-aggregates with no
    buffer (no sort), and its keys include the nearly unique line identity,
    so the shuffle is free of skew even when one operator holds a large share
    of all lines.
    """
    return df.distinct()
