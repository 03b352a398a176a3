"""Ledger ingestion: raw ledger lines to expense totals per operator, period and member.

Plan shape: one scan of the ledger table (only the columns used), a filter
on the member's header and period, a skew-free de-duplication shuffle on the
line identity, then a map-side-combined aggregation per (archive, member,
registration). The rule that drops a whole member on one bad line is applied
to the small aggregated result, not to the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.sources.ledger import MEMBER_KEY, distinct_lines, expense_or_surplus_lines

TOTALS_COLUMNS = ["archive", "member", "registro_ans", "ano", "trimestre", "vl_saldo_final"]


def member_group_stats(lines: DataFrame) -> DataFrame:
    """Per (archive, member, registration): expense sum and counts of expense, bad and surplus lines.

    Lines that are neither expenses nor surplus carry nothing needed and are
    dropped before the shuffle.
    """
    d = distinct_lines(expense_or_surplus_lines(lines))
    return d.groupBy("archive", "member", "registro_ans", "ano", "trimestre").agg(
        F.sum(F.when(F.col("expense"), F.col("amount"))).alias("total"),
        F.count_if(F.col("expense")).alias("expense_lines"),
        F.count_if(F.col("expense") & F.col("bad")).alias("bad_lines"),
        F.count_if(F.col("surplus")).alias("surplus_lines"),
    )


def ingest_ledgers(lines: DataFrame) -> DataFrame:
    """Expense totals, one row per (archive, member, registro_ans).

    A member is dropped whole when any of its expense lines has an unparsable
    amount or any line has a surplus field. Totals are rounded half away from
    zero to cents; a group whose amounts are all missing totals 0.00.
    """
    g = member_group_stats(lines)
    w = Window.partitionBy(*MEMBER_KEY)
    flagged = g.withColumn("_member_bad", F.sum(F.col("bad_lines") + F.col("surplus_lines")).over(w))
    kept = flagged.filter(
        (F.col("_member_bad") == 0) & F.col("registro_ans").isNotNull() & (F.col("expense_lines") > 0)
    )
    return kept.select(
        "archive",
        "member",
        "registro_ans",
        "ano",
        "trimestre",
        F.coalesce(F.round(F.col("total"), 2), F.lit(0)).cast("decimal(22,2)").alias("vl_saldo_final"),
    )
