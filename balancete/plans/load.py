"""Loading the warehouse: checks first, then the tables in a new version, then one pointer.

Only when no rule is violated are the tables written, together in a new version
directory, and one pointer moved to it. A failed check or a stop on the way leaves
the old tables current, all from one load, and a rerun publishes identical ones.
Facts are stored by quarter: a new version takes over the files of quarters that
didn't change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from balancete.plans.quality import check_constraints
from balancete.plans.warehouse import ExpenseModel
from balancete.session import list_dirs, store
from balancete.sources.quarters import Manifest, load_manifest, read_quarters, save_manifest, write_quarters
from balancete.sources.sinks import VersionedTable, write_csv_twice, write_table

FACTS = "despesas_consolidadas"
TABLES = ("operadoras", FACTS, "despesas_agregadas")
REJECTS = "despesas_rejeitadas"
FACT_SCHEMA = "registro_ans string, cnpj string, razao_social string, ano smallint, trimestre smallint, vl_saldo_final decimal(22,2)"


class ConstraintViolation(RuntimeError):
    def __init__(self, violations: list):
        super().__init__(f"constraint violations: {violations}")
        self.violations = violations


def load_warehouse(spark: SparkSession, model: ExpenseModel, root: str, strict: bool = True) -> DataFrame:
    """Replace the three warehouse tables under `root` after the checks pass; return their row counts.

    The consolidated rows are stored once, and checks and tables are made from them. Nothing is written under
    `root` when a check fails.
    """
    held = store(model.consolidated, "load")
    registry = model.registry
    model = type(model)(model.ledger_lines, model.registry_lines)
    model.consolidated, model.registry = held.frame, registry
    violations = check_constraints(model.dimension, model.facts, model.summary_table).collect()
    if violations and strict:
        held.discard()
        raise ConstraintViolation([r.asDict() for r in violations])
    version = f"{root}/v-{uuid.uuid4().hex}"
    model.dimension.sortWithinPartitions("cnpj").write.parquet(f"{version}/operadoras")
    save_manifest(spark, write_quarters(model.facts, f"{version}/{FACTS}", stored_quarters(spark, root)), f"{version}/{FACTS}.json")
    model.summary_table.write.parquet(f"{version}/despesas_agregadas")
    # rows that failed the fact load rules, each with the first rule it failed
    model.rejects.write.parquet(f"{version}/{REJECTS}")
    VersionedTable(spark, root).publish(version)
    held.discard()
    counts = [(n, read_warehouse_table(spark, root, n).count()) for n in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_quarters(spark: SparkSession, root: str) -> Manifest:
    """The manifest of the published facts; empty before the first load."""
    version = VersionedTable(spark, root).current()
    return load_manifest(spark, f"{version}/{FACTS}.json") or {} if version else {}


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the warehouse as last published; all its tables come from the same load."""
    version = VersionedTable(spark, root).current()
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    if name == FACTS:
        return read_quarters(spark, stored_quarters(spark, root), FACT_SCHEMA)
    return spark.read.parquet(f"{version}/{name}")


def unused_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of older versions from which the published warehouse reads nothing.

    They are never deleted here, as a query may still read them; delete them when none can.
    """
    used = {VersionedTable(spark, root).current(), *[q["path"].rsplit("/", 2)[0] for q in stored_quarters(spark, root).values()]}
    return [path for name in list_dirs(spark, root) if name.startswith("v-") and (path := f"{root}/{name}") not in used]


def export_outputs(spark: SparkSession, model: ExpenseModel, root: str) -> DataFrame:
    """Write consolidated expenses and the summary as CSV, each with a gzip copy; return names and counts."""
    outputs = {
        "despesas_consolidadas": model.consolidated,
        "despesas_agregadas": model.summary,
    }
    rows = []
    for name, df in outputs.items():
        data = write_table(df, f"{root}/_staged/{name}")
        write_csv_twice(data, f"{root}/{name}")
        n = data.count()
        rows += [(f"{name}.csv", n), (f"{name}.csv.gz", n)]
    return spark.createDataFrame(rows, "name string, row_count bigint")
