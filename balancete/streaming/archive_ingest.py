"""Incremental archive ingest: only archives whose content wasn't processed before, exactly once each.

An archive is known by its name and a digest of its content. Each run scans the
archives that are new or were replaced into its own run directory, then commits
the names and digests of those it read successfully, with that run's id. The
result is the rows of each archive's latest commit plus this run's error rows. So
a run stopped before its commit adds nothing, a replaced archive's old rows go when
the new ones are there, and a corrupt archive is reported and tried again on every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import list_dirs, store
from balancete.sources.archives import scan_ledger_archives

SCAN_COLUMNS = ["archive_name", "member", "line_no", "reg_ans", "descricao", "vl_saldo_final", "error"]


COMMIT_SCHEMA = "archive_name string, digest string, run_id string, run_no bigint"


def _committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest commit of each archive: its digests and run."""
    if not list_dirs(spark, f"{state_dir}/commits"):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{state_dir}/commits/*")
    latest = commits.groupBy("archive_name").agg(F.max(F.struct("run_no", "run_id")).alias("latest"))
    return commits.join(latest.select("archive_name", "latest.run_id"), ["archive_name", "run_id"]).select("archive_name", "digest", "run_id", "run_no")


def ingest_new_archives(
    spark: SparkSession, archives: DataFrame, state_dir: str, archives_per_run: int | None = None
) -> DataFrame:
    """Run once over the archives that are new or replaced; return all rows ingested so far, once each.

    `archives_per_run` bounds how many archives one run takes (in name order);
    later runs take the rest. The rows of a replaced archive stay until the new one is read successfully.
    """
    known = archives.select("archive_name", F.sha2("content", 256).alias("digest"))
    done = _committed(spark, state_dir).select("archive_name", "digest")
    same = known["archive_name"].eqNullSafe(done["archive_name"]) & known["digest"].eqNullSafe(done["digest"])
    names = known.join(done, same, "left_anti").select("archive_name").distinct()
    if archives_per_run:
        names = names.orderBy("archive_name").limit(archives_per_run)
    run_id, run_no = uuid.uuid4().hex, len(list_dirs(spark, f"{state_dir}/runs"))
    chosen = store(names, "archive_names")  # the same ones for the scan and the commit
    todo = archives.join(chosen.frame, "archive_name", "left_semi")
    out = f"{state_dir}/runs/run_id={run_id}"
    scan_ledger_archives(todo).write.mode("errorifexists").parquet(out)
    bad = spark.read.parquet(out).filter(F.col("error").isNotNull()).select("archive_name")
    good = known.join(chosen.frame, "archive_name", "left_semi").join(bad, "archive_name", "left_anti")  # those without a data line too
    # the commit: only after the run's rows are durably written
    good.select("archive_name", "digest", F.lit(run_id).alias("run_id"), F.lit(run_no).cast("bigint").alias("run_no")).write.mode(
        "errorifexists"
    ).parquet(f"{state_dir}/commits/{run_id}")
    chosen.discard()
    return ingested_rows(spark, state_dir, run_id)


def ingested_rows(spark: SparkSession, state_dir: str, run_id: str) -> DataFrame:
    done = _committed(spark, state_dir)
    runs = spark.read.parquet(f"{state_dir}/runs")
    kept = runs.join(done, ["archive_name", "run_id"], "left_semi").select(*SCAN_COLUMNS)
    errors = runs.filter((F.col("run_id") == run_id) & F.col("error").isNotNull()).select(*SCAN_COLUMNS)
    return kept.unionByName(errors)
