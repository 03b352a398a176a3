"""Expense totals maintained as ledger lines arrive, restartable from a checkpoint.

Arrived lines are appended to a table partitioned by member file. Each micro-batch makes the totals of the members it
touches anew from that table and stores them alone; the latest ones of a member count. So Spark's state store holds
nothing, however many lines arrive. A replayed batch appends lines that are there already, and repeated lines count
once. The rule that drops a whole member on one bad line is applied when the totals are read, so the result after all
lines have arrived equals the batch ingestion exactly, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import store
from balancete.sources.ledger import LINE_KEY, MEMBER_KEY, annotate_lines
from balancete.sources.sinks import BatchVersions

GROUP_KEY = ["archive", "member", "registro_ans", "ano", "trimestre"]
#: Partitions of the table of arrived lines; a batch reads those of its members.
MEMBER_PARTS = 256
#: Lines that a task sorts, about; more lines make more tasks, even if they are all of one member.
TASK_LINES = 200_000


def _tasks(lines: DataFrame) -> int:
    return lines.count() // TASK_LINES + 1


def _null_safe_anti(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    cond = [current[k].eqNullSafe(changed[k]) for k in keys]
    return current.join(changed.select(*keys), cond, "left_anti")


def upsert_batch(versions: BatchVersions, keys: list[str]):
    """foreachBatch function: replace the batch's keys in the previous version, write a new one."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = versions.before(batch_id)
        if prev is None:
            merged = batch
        else:
            cur = spark.read.parquet(prev)
            merged = _null_safe_anti(cur, batch, keys).unionByName(batch)
        versions.write(merged, batch_id)

    return run


def member_totals(lines: DataFrame) -> DataFrame:
    """Totals and line counts for each member and registration; repeated lines count once."""
    return lines.dropDuplicates(LINE_KEY).groupBy(*GROUP_KEY).agg(
        F.sum(F.when(F.col("expense"), F.col("amount"))).alias("total"),
        F.count_if(F.col("expense")).alias("expense_lines"),
        F.count_if(F.col("expense") & F.col("bad")).alias("bad_lines"),
        F.count_if(F.col("surplus")).alias("surplus_lines"),
    )


def fold_members(lines_dir: str, versions: BatchVersions):
    """foreachBatch function: store the batch's lines, then the totals of its members from all their lines so far."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(*MEMBER_KEY), F.lit(MEMBER_PARTS)).cast("int")
        held = store(batch.withColumn("part", part), "arrived_lines")
        spread = held.frame.repartitionByRange(_tasks(held.frame), "part", *LINE_KEY)
        spread.write.mode("append").partitionBy("part").parquet(lines_dir)
        members = held.frame.select("part", *MEMBER_KEY).distinct()
        parts = [r["part"] for r in members.select("part").distinct().collect()]  # at most MEMBER_PARTS
        if parts:
            arrived = spark.read.schema(held.frame.schema).parquet(lines_dir).filter(F.col("part").isin(parts))
            same = [arrived[k].eqNullSafe(members[k]) for k in MEMBER_KEY]
            # one row for each member file
            touched = arrived.join(F.broadcast(members), same, "left_semi").repartition(_tasks(arrived), *LINE_KEY)
            versions.write(member_totals(touched).withColumn("batch_id", F.lit(batch_id)), batch_id)
        held.discard()

    return run


def start_ledger_totals(
    spark: SparkSession, source: str, schema, state_dir: str, max_files_per_trigger: int | None = None, pattern: str = "*.parquet"
):
    """Start the stream over the Parquet files of a folder matching `pattern`; runs until the input is drained."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    a = annotate_lines(lines).filter(F.col("header_ok") & F.col("ano").isNotNull() & (F.col("expense") | F.col("surplus")))
    a = a.select(*LINE_KEY, "registro_ans", "ano", "trimestre", "expense", "surplus", "bad", "amount")
    return (
        a.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(fold_members(f"{state_dir}/lines", BatchVersions(spark, f"{state_dir}/totals")))
        .trigger(availableNow=True)
        .start()
    )


def ledger_totals_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current totals, with whole-member drops applied: same rows as batch ingestion."""
    batches = BatchVersions(spark, f"{state_dir}/totals").each()
    if not batches:
        return spark.createDataFrame(
            [], "archive string, member string, registro_ans string, ano smallint, trimestre smallint, "
            "vl_saldo_final decimal(22,2)"
        )
    totals = spark.read.parquet(*batches)
    each = totals.groupBy(*MEMBER_KEY, "batch_id").agg(F.sum(F.col("bad_lines") + F.col("surplus_lines")).alias("bad"))
    last = each.groupBy(*[F.col(k).alias(f"of_{k}") for k in MEMBER_KEY]).agg(F.max(F.struct("batch_id", "bad")).alias("last"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in MEMBER_KEY]
    g = totals.join(F.broadcast(last.filter("last.bad = 0")), [*same, F.col("batch_id") == F.col("last.batch_id")], "left_semi")
    kept = g.filter(F.col("registro_ans").isNotNull() & (F.col("expense_lines") > 0))
    return kept.select(
        "archive", "member", "registro_ans", "ano", "trimestre",
        F.coalesce(F.round("total", 2), F.lit(0)).cast("decimal(22,2)").alias("vl_saldo_final"),
    )


def run_ledger_totals(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, pattern: str = "*.parquet") -> DataFrame:
    """Drain the source through the stream, then return the maintained totals."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    q = start_ledger_totals(spark, source, schema, state_dir, max_files_per_trigger, pattern)
    q.awaitTermination()
    return ledger_totals_result(spark, state_dir)
