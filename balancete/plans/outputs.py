"""Warehouse stages that leave their result behind: computed once, written below a new folder `out`, and returned from there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.plans.load import ConstraintViolation
from balancete.plans.quality import ingest_line_counts, orphan_facts
from balancete.plans.warehouse import ExpenseModel, upsert_operators, validation_reason
from balancete.sources.sinks import write_csv, write_csv_twice, write_table


def _with_stored_rows(model: ExpenseModel, out: str) -> ExpenseModel:
    """The model with its consolidated rows written, so that several tables come from one ingestion."""
    stored = ExpenseModel(model.ledger_lines, model.registry_lines)
    stored.consolidated = write_table(model.consolidated, f"{out}/consolidated")
    return stored


def expense_totals(model: ExpenseModel, out: str) -> DataFrame:
    """Ledger totals, also as `totals.csv`; `line_counts` has each member's lines before and after the expense filter."""
    write_table(ingest_line_counts(model.ledger_lines), f"{out}/line_counts")
    totals = write_table(model.totals, f"{out}/totals")
    write_csv(totals, f"{out}/totals.csv")
    return totals


def consolidated_expenses(model: ExpenseModel, out: str) -> DataFrame:
    """Totals with CNPJ and legal name, also as CSV with a compressed copy."""
    rows = write_table(model.consolidated, f"{out}/consolidated")
    write_csv_twice(rows, f"{out}/despesas_consolidadas")
    return rows


def expense_summary(model: ExpenseModel, out: str) -> DataFrame:
    """Summary of the valid rows, also as CSV with a compressed copy; `validation` counts rows by the first rule they fail."""
    return _summary_files(_with_stored_rows(model, out), out)


def _summary_files(model: ExpenseModel, out: str) -> DataFrame:
    write_table(model.consolidated.groupBy(validation_reason().alias("reason")).agg(F.count("*").alias("row_count")), f"{out}/validation")
    summary = write_table(model.summary, f"{out}/summary").orderBy(F.desc("total_despesas"), "razao_social", "uf")
    write_csv_twice(summary, f"{out}/despesas_agregadas")
    return summary


def refreshed_summary(model: ExpenseModel, out: str) -> DataFrame:
    """The summary with all files of a refresh: consolidated rows and summary as CSV, each with a compressed copy."""
    model = _with_stored_rows(model, out)
    write_csv_twice(model.consolidated, f"{out}/despesas_consolidadas")
    return _summary_files(model, out)


def expense_facts(model: ExpenseModel, out: str) -> DataFrame:
    """Facts by year and quarter; `rejects` has the rows that fail a load rule. Fails if a fact's CNPJ is no operator's."""
    model = _with_stored_rows(model, out)
    write_table(model.rejects, f"{out}/rejects")
    facts = write_table(model.facts, f"{out}/facts", ("ano", "trimestre"))
    if orphans := orphan_facts(facts, model.dimension).count():
        raise ConstraintViolation([{"table_name": "despesas_consolidadas", "rule": "cnpj_known", "violations": orphans}])
    return facts


def operator_dimension(model: ExpenseModel, out: str) -> DataFrame:
    """The dimension. Fails unless each CNPJ has 14 characters and is there once."""
    dimension = write_table(model.dimension, f"{out}/operadoras")
    wrong = dimension.groupBy("cnpj").count().filter("count > 1 or cnpj is null or length(cnpj) != 14").count()
    if wrong:
        raise ConstraintViolation([{"table_name": "operadoras", "rule": "cnpj", "violations": wrong}])
    return dimension


def summary_table(model: ExpenseModel, out: str) -> DataFrame:
    """The summary as the warehouse stores it."""
    return write_table(model.summary_table, f"{out}/despesas_agregadas")


def merged_operators(stored: DataFrame, model: ExpenseModel, out: str) -> DataFrame:
    """The stored dimension merged with the fresh registry, in a new place; the stored one stays as it is."""
    return write_table(upsert_operators(stored, model.registry_operators), f"{out}/operadoras")
