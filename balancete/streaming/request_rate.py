"""Lookup requests per endpoint per hour, counted from the request stream.

Requests are de-duplicated by id in the state store and counted in one-hour
tumbling windows in update mode; each micro-batch upserts its changed
windows. Without a watermark no row is ever dropped as late, so the final
counts do not depend on arrival order; a watermark may be given to bound
state when late rows are known to stay within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.sources.sinks import BatchVersions
from balancete.streaming.ledger_totals import upsert_batch

KEYS = ["window_start", "endpoint"]


def hourly_counts(requests: DataFrame, watermark: str | None = None) -> DataFrame:
    r = requests
    if watermark:
        r = r.withWatermark("requested_at", watermark)
    r = r.dropDuplicates(["request_id"])
    g = r.groupBy(F.window("requested_at", "1 hour").alias("w"), "endpoint").agg(F.count("*").alias("requests"))
    return g.select(F.col("w.start").alias("window_start"), "endpoint", F.col("requests").cast("bigint").alias("requests"))


def run_request_rate(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, pattern: str = "*.parquet",
    watermark: str | None = None,
) -> DataFrame:
    """Drain request-log files through the stream and return the hourly counts."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = BatchVersions(spark, f"{state_dir}/counts")
    q = (
        hourly_counts(reader.parquet(source), watermark)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(upsert_batch(versions, KEYS))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = versions.latest()
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, endpoint string, requests bigint")
    return spark.read.parquet(latest)
