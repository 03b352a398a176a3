"""Registry lines applied as a stream of changes to the operator dimension.

The preferred registry row per CNPJ is a minimum under a total order, so it
can be folded batch by batch. The table therefore keeps, per CNPJ, the best
incoming row seen so far next to the merged dimension row; each batch
re-merges only the CNPJs it touches against the stored snapshot. After all
lines, the table equals the one-shot merge of the whole registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.dedup import REGISTRY_COLUMNS, dedup_prefer_active
from balancete.plans.warehouse import DIMENSION_COLUMNS, upsert_operators
from balancete.sources.registry import parse_registries
from balancete.sources.sinks import BatchVersions

_INC = [f"inc_{c}" for c in REGISTRY_COLUMNS]


def _initial(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        *DIMENSION_COLUMNS, *[F.lit(None).cast("string").alias(c) for c in _INC]
    )


def merge_batch(snapshot: DataFrame, versions: BatchVersions):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = versions.before(batch_id)
        cur = spark.read.parquet(prev) if prev else _initial(snapshot)
        incoming = dedup_prefer_active(parse_registries(batch))
        touched = incoming.select("cnpj").distinct()
        old_inc = cur.join(touched, "cnpj", "left_semi").filter(F.col("inc_cnpj").isNotNull()).select(
            *[F.col(f"inc_{c}").alias(c) for c in REGISTRY_COLUMNS]
        )
        # folding: the best of (best so far, this batch) is the best overall
        best = dedup_prefer_active(old_inc.unionByName(incoming.select(*REGISTRY_COLUMNS)))
        stored = snapshot.join(touched, "cnpj", "left_semi")
        merged = upsert_operators(stored, best).select(*DIMENSION_COLUMNS)
        new_rows = merged.join(best.select(*[F.col(c).alias(f"inc_{c}") for c in REGISTRY_COLUMNS]),
                               merged["cnpj"] == F.col("inc_cnpj"))
        out = cur.join(touched, "cnpj", "left_anti").unionByName(new_rows.select(*DIMENSION_COLUMNS, *_INC))
        versions.write(out, batch_id)

    return run


def run_registry_upsert(
    spark: SparkSession, source: str, snapshot: DataFrame, state_dir: str, max_files_per_trigger: int | None = None, pattern: str = "*.parquet"
) -> DataFrame:
    """Drain registry-line files through the stream and return the maintained dimension."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = BatchVersions(spark, f"{state_dir}/dimension")
    q = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(merge_batch(snapshot, versions))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = versions.latest()
    table = spark.read.parquet(latest) if latest else _initial(snapshot)
    return table.select(*DIMENSION_COLUMNS)
