"""Streaming jobs: after all input has arrived, in several batches and across a restart, they equal the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from balancete.plans.ingest import ingest_ledgers
from balancete.plans.warehouse import upsert_operators
from balancete.operators.dedup import dedup_prefer_active
from balancete.session import read_table
from balancete.sources.ledger import LINE_KEY, annotate_lines
from balancete.sources.registry import parse_registries
from balancete.sources.sinks import BatchVersions
from balancete.streaming import ledger_totals
from balancete.streaming.ledger_totals import fold_members, ledger_totals_result, start_ledger_totals
from balancete.streaming.registry_upsert import run_registry_upsert
from balancete.streaming.request_rate import hourly_counts, run_request_rate
from compare import same_rows
from ledger_rows import SCHEMA, sample_lines


def write_parts(df, folder, n, order):
    """Split a table into n files landed one after another (by `order`)."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order)))
    for i in range(1, n + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def test_more_lines_of_one_member_make_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger_totals, "TASK_LINES", 20, raising=False)
    one = sample_lines()[0]
    lines = spark.createDataFrame([one], SCHEMA).drop("line_no").crossJoin(spark.range(1, 401).withColumnRenamed("id", "line_no")).select(*[f[0] for f in spark.createDataFrame([one], SCHEMA).dtypes])
    lines.coalesce(1).write.parquet(f"{scratch}/src")
    start_ledger_totals(spark, f"{scratch}/src", lines.schema, f"{scratch}/state").awaitTermination()
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/state/lines").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 40
    ok, msg = same_rows(ledger_totals_result(spark, f"{scratch}/state").collect(), ingest_ledgers(lines).collect())
    assert ok, msg


def test_ledger_totals_stream_with_restart(spark, scratch, sf001):
    lines = read_table(spark, sf001, "ledger_lines").unionByName(spark.createDataFrame(sample_lines(), SCHEMA))
    src = os.path.join(scratch, "src")
    write_parts(lines, src, 6, ["landed_at", "archive", "member", "line_no"])
    state = os.path.join(scratch, "state")
    schema = lines.schema
    files = sorted(os.listdir(src))
    # first run sees only part of the input, then stops
    q = start_ledger_totals(spark, src + "/{" + ",".join(files[:3]) + "}", schema, state, 1, "*.parquet")
    q.awaitTermination()
    partial = ledger_totals_result(spark, state).count()
    assert partial > 0
    # restart from the checkpoint with all files present
    q = start_ledger_totals(spark, src + "/{" + ",".join(files) + "}", schema, state, 2, "*.parquet")
    q.awaitTermination()
    assert q.lastProgress is None or not q.lastProgress["stateOperators"]
    ok, msg = same_rows(ledger_totals_result(spark, state).collect(), ingest_ledgers(lines).collect())
    assert ok, msg


def test_replayed_batch_changes_nothing(spark, scratch):
    """Batches folded by hand: the second one is stopped after its lines are stored, then runs again."""
    lines = annotate_lines(spark.createDataFrame(sample_lines(), SCHEMA)).filter("header_ok and ano is not null and (expense or surplus)")
    lines = lines.select(*LINE_KEY, "registro_ans", "ano", "trimestre", "expense", "surplus", "bad", "amount")
    versions = BatchVersions(spark, f"{scratch}/totals")
    fold = fold_members(f"{scratch}/lines", versions)
    fold(lines.filter("line_no = 2"), 0)
    fold(lines.filter("false"), 1)
    for _ in range(2):
        fold(lines.filter("line_no > 2"), 2)
    ok, msg = same_rows(ledger_totals_result(spark, scratch).collect(), ingest_ledgers(spark.createDataFrame(sample_lines(), SCHEMA)).collect())
    assert ok, msg


def test_registry_stream_equals_one_shot_merge(spark, scratch, sf001):
    lines = read_table(spark, sf001, "registry_lines")
    snapshot = read_table(spark, sf001, "operator_snapshot")
    src = os.path.join(scratch, "reg")
    write_parts(lines, src, 4, ["file_name", "line_no"])
    got = run_registry_upsert(spark, src + "/*", snapshot, os.path.join(scratch, "st"), max_files_per_trigger=1)
    want = upsert_operators(snapshot, dedup_prefer_active(parse_registries(lines)))
    ok, msg = same_rows(got.select(*sorted(got.columns)).collect(), want.select(*sorted(want.columns)).collect())
    assert ok, msg


def test_request_rate_any_arrival_order(spark, scratch, sf001):
    reqs = read_table(spark, sf001, "lookup_requests")
    src = os.path.join(scratch, "req")
    write_parts(reqs, src, 5, [F.desc("requested_at")])  # newest first: late rows all the way
    got = run_request_rate(spark, src + "/*", os.path.join(scratch, "st"), max_files_per_trigger=1)
    ok, msg = same_rows(got.collect(), hourly_counts(reqs).collect())
    assert ok, msg
