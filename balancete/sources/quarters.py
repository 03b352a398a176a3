"""Facts stored by quarter, so that a load writes only the quarters that change.

A manifest names for each quarter the folder of its files, and tells their number of rows, total and a digest of their
content. A load compares digests, writes the quarters that differ to a new folder, and takes over the others' entries.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.sources.sinks import read_text, write_text

#: Tasks that write one quarter, at most.
QUARTER_PARTS = 8
Manifest = dict[str, dict]


def quarter_label() -> F.Column:
    return F.concat(F.col("ano").cast("string"), F.lit("T"), F.col("trimestre").cast("string"))


def _content(facts: DataFrame) -> Manifest:
    """Rows, total and digest of each quarter. The digest doesn't depend on the order of the rows, and copies count."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), *facts.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    found = facts.groupBy(quarter_label().alias("quarter")).agg(
        F.count("*").alias("rows"), F.sum("vl_saldo_final").cast("string").alias("total"), F.concat_ws(":", *hashes).alias("digest")
    )
    return {r["quarter"]: r.asDict() for r in found.collect()}  # one row for each quarter


def write_quarters(facts: DataFrame, folder: str, before: Manifest) -> Manifest:
    """Write the quarters of `facts` that differ from the stored ones to the new `folder`; return the manifest of all.

    Quarters without a fact are gone from the manifest. `facts` is read twice and should be cheap to read.
    """
    content = _content(facts)
    changed = [q for q, c in content.items() if before.get(q, {}).get("digest") != c["digest"]]
    if changed:
        # a quarter with many facts is written by several tasks
        rows = facts.withColumn("quarter", quarter_label()).filter(F.col("quarter").isin(changed))
        rows = rows.repartition("quarter", F.pmod(F.xxhash64(*facts.columns), F.lit(QUARTER_PARTS)))
        rows.sortWithinPartitions("quarter", "cnpj").write.partitionBy("quarter").parquet(folder)
    return {q: c | {"path": f"{folder}/quarter={q}"} if q in changed else before[q] for q, c in content.items()}


def read_quarters(spark: SparkSession, manifest: Manifest, schema: str) -> DataFrame:
    """All facts that a manifest names."""
    if not manifest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[q["path"] for q in manifest.values()])


def save_manifest(spark: SparkSession, manifest: Manifest, path: str) -> None:
    write_text(spark, path, json.dumps(manifest))


def load_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The manifest as saved, or None if there is none."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)
