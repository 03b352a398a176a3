"""Expense totals of the ledger files in a landing folder, with a report of what became of each file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import member_period, registration_key
from balancete.plans.load import load_warehouse
from balancete.plans.warehouse import ExpenseModel, build_expense_facts
from balancete.sources.landed_ledgers import amount_of, read_ledger_files
from balancete.sources.ledger import MEMBER_KEY, is_expense
from balancete.sources.registry_files import files_without_cnpj, read_registry_files, scan_registry_files
from balancete.sources.sinks import write_csv, write_table

FILE = ["path", "member"]


class NoUsableFile(RuntimeError):
    """No ledger file could be used."""


def registration_sums(rows: DataFrame) -> DataFrame:
    """Per file and registration: expenses, numbers of lines, and what tells against the file."""
    amount, bad = amount_of(rows)
    lines = rows.select(*FILE, "line_no", registration_key("reg_ans").alias("registro_ans"), is_expense().alias("expense"), amount.alias("amount"), bad.alias("bad"), "surplus", "missing", "error")
    return lines.groupBy(*FILE, "registro_ans").agg(
        F.sum(F.when(F.col("expense"), F.col("amount"))).alias("total"),
        F.count("line_no").alias("lines"),
        F.count_if("expense").alias("expense_lines"),
        F.count_if(F.col("expense") & F.col("bad")).alias("bad_lines"),
        F.count_if("surplus").alias("surplus_lines"),
        F.max("missing").alias("missing"),
        F.max("error").alias("error"),
    )


def file_report(sums: DataFrame) -> DataFrame:
    """Each file's lines before and after the expense filter, and why it isn't used; the reason of a used file is null."""
    counts = [F.sum(c).alias(c) for c in ("lines", "expense_lines", "bad_lines", "surplus_lines")]
    files = sums.groupBy(*FILE).agg(*counts, F.max("missing").alias("missing"), F.max("error").alias("error"))
    reason = (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), "error"))
        .when(F.col("missing") != "", F.concat(F.lit("missing columns: "), "missing"))
        .when(member_period("member")[0].isNull(), "no period in the name")
        .when(F.col("bad_lines") > 0, "unparsable amount")
        .when(F.col("surplus_lines") > 0, "more fields than the header")
    )
    return files.select(*FILE, "lines", "expense_lines", reason.alias("reason"))


def expense_totals(sums: DataFrame) -> DataFrame:
    """Expenses per usable file and registration, rounded half away from zero to cents; without any amount they are 0.00."""
    used = file_report(sums).filter("reason is null").select(*FILE)
    ano, trimestre = member_period("member")
    kept = sums.filter("registro_ans is not null and expense_lines > 0").join(used, FILE, "left_semi")
    return kept.select(*FILE, "registro_ans", ano.alias("ano"), trimestre.alias("trimestre"), F.coalesce(F.round("total", 2), F.lit(0)).cast("decimal(22,2)").alias("vl_saldo_final"))


def ingest_landed_files(files: DataFrame, out: str) -> DataFrame:
    """Read the landed ledger files once and return their expense totals.

    Below `out` are then the totals (`totals.csv`), the report of all files (`files.csv`), and the sums from which
    both are made. Fails when no file is usable.
    """
    return ingest_landed_rows(read_ledger_files(files), out)


def ingest_landed_rows(rows: DataFrame, out: str) -> DataFrame:
    """The same from rows already read, see `read_ledger_files` and `read_ledger_folder`."""
    sums = write_table(registration_sums(rows), f"{out}/sums")
    report = file_report(sums)
    write_csv(report, f"{out}/files.csv")
    kinds = {r.kind: r["count"] for r in report.groupBy(F.substring_index("reason", ":", 1).alias("kind")).count().collect()}
    if None not in kinds:
        raise NoUsableFile(f"no usable ledger file; see {out}/files.csv")
    if len(kinds) > 1:
        logging.getLogger(__name__).warning("ledger files left out: %s; see %s/files.csv", {k: n for k, n in kinds.items() if k}, out)
    totals = expense_totals(sums)
    write_csv(totals, f"{out}/totals.csv")
    return totals


def load_landed_warehouse(files: DataFrame, root: str, out: str) -> DataFrame:
    """Build the warehouse under `root` from the ledger and registry files of a landing folder; return its facts with their files.

    `files` is a table of (path, content), or `landed_files` of a real folder. Below `out` are the reports: what became of
    each ledger file (`files.csv`), the registry files without a CNPJ column (`skipped_registries.csv`), and the
    consolidated rows. The warehouse itself has the rows that failed a load rule.
    """
    lines = scan_registry_files(files)
    write_csv(files_without_cnpj(lines), f"{out}/skipped_registries.csv")
    model = ExpenseModel(files, lines)
    model.totals = ingest_landed_files(files, out).withColumnsRenamed(dict(zip(FILE, MEMBER_KEY)))
    model.registry = write_table(read_registry_files(lines), f"{out}/registry")
    model.consolidated = write_table(model.consolidated, f"{out}/consolidated")
    load_warehouse(files.sparkSession, model, root)
    return build_expense_facts(model.consolidated.withColumnsRenamed(dict(zip(MEMBER_KEY, FILE))), (*FILE,))
