"""Jobs run twice over the same data go on from their first run."""

from __future__ import annotations

import os

import pytest

from balancete.plans import jobs
from balancete.plans.ingest import ingest_ledgers
from balancete.plans.load import read_warehouse_table
from balancete.session import state_dir
from ledger_rows import SCHEMA, line


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_ingest_reads_no_committed_archive(spark, sf001, scratch):
    first = rows(jobs.incremental_archive_ingest(spark, sf001, scratch))
    assert rows(jobs.incremental_archive_ingest(spark, sf001, scratch)) == first
    runs = sorted(os.listdir(f"{scratch}/runs"), key=lambda d: os.path.getmtime(f"{scratch}/runs/{d}"))
    again = spark.read.parquet(*[f"{scratch}/runs/{runs[-1]}"])
    assert len(runs) == 2 and again.filter("error is null").count() == 0


@pytest.mark.parametrize("job", ["stream_ledger_totals", "stream_registry_upsert", "request_rate_by_hour"])
def test_streams_resume(spark, sf001, scratch, job):
    first = rows(getattr(jobs, job)(spark, sf001, scratch))
    assert first and rows(getattr(jobs, job)(spark, sf001, scratch)) == first


def test_second_load_replaces_the_tables(spark, sf001):
    first = rows(jobs.load_warehouse(spark, sf001))
    root = state_dir(spark, "warehouse", sf001)
    before = rows(read_warehouse_table(spark, root, "operadoras"))
    assert rows(jobs.load_warehouse(spark, sf001)) == first
    assert rows(read_warehouse_table(spark, root, "operadoras")) == before


def test_replaced_file_begins_anew(spark, scratch):
    """A ledger file replaced under its name gives the totals of batch ingestion; an unchanged one resumes."""
    lines = [line("a.zip", f"{k}T2025.csv", 2, "1", "EVENTOS", "10") for k in (1, 2, 3)]
    for chosen in (lines[:2], lines[:2], lines[2:]):
        spark.createDataFrame(chosen, SCHEMA).write.mode("overwrite").parquet(f"{scratch}/ledger_lines.parquet")
        assert rows(jobs.stream_ledger_totals(spark, scratch)) == rows(ingest_ledgers(spark.read.parquet(f"{scratch}/ledger_lines.parquet")))
