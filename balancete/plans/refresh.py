"""Refreshes that touch only a part: the latest published archives, or the quarters that new files change."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.plans import outputs
from balancete.plans.warehouse import ExpenseModel, build_expense_facts
from balancete.sources.ledger import MEMBER_KEY
from balancete.sources.listing import latest_archives
from balancete.sources.quarters import write_quarters
from balancete.sources.sinks import write_table

LANDED_BEFORE = "2025-11-01 00:00:00"
CHANGES = (
    "ano smallint, trimestre smallint, action string, facts_before bigint, facts_after bigint, total_before decimal(32,2), total_after decimal(32,2)"
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def refresh_latest_quarters(pages: DataFrame, lines: DataFrame, registry_lines: DataFrame, out: str, n: int = 3) -> DataFrame:
    """Summary of the expenses in the `n` latest listed archives alone, with its files below `out`.

    Lines of other archives aren't read beyond their archive's name. Fails when no archive is listed.
    """
    names = [r["file_name"] for r in latest_archives(pages, n).collect()]  # at most n
    chosen = lines.filter(F.translate("archive", _UPPER, _LOWER).isin([x.translate(str.maketrans(_UPPER, _LOWER)) for x in names]))
    return outputs.refreshed_summary(ExpenseModel(chosen, registry_lines), out)


def refresh_changed_quarters(lines: DataFrame, registry_lines: DataFrame, out: str, landed_before: str = LANDED_BEFORE) -> DataFrame:
    """Store the facts of the member files that landed before a time, then bring them up to date with all files.

    Returns what became of each quarter. Only added and rewritten quarters are written the second time; the files of
    the others stay. The ledger is ingested once, as a member file gives the same facts whenever it is read.
    """
    landed = lines.groupBy(*MEMBER_KEY).agg(F.min("landed_at").alias("landed_at"))  # one row for each member file
    rows = write_table(ExpenseModel(lines, registry_lines).consolidated.join(landed, MEMBER_KEY), f"{out}/consolidated")
    stored = write_quarters(build_expense_facts(rows.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp"))), f"{out}/stored", {})
    fresh = write_quarters(build_expense_facts(rows), f"{out}/changed", stored)
    changes = []
    for quarter, now in fresh.items():
        year, number = quarter.split("T")
        before = stored.get(quarter)
        action = "added" if not before else "kept" if now["path"] == before["path"] else "rewritten"
        changes.append((int(year), int(number), action, before["rows"] if before else 0, now["rows"], Decimal(before["total"] if before else 0), Decimal(now["total"])))
    return lines.sparkSession.createDataFrame(changes, CHANGES)
