"""Joining one value per key back to rows when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of each key are dealt.
PARTS = 64


def attach(rows: DataFrame, by_key: DataFrame, key: str, spread_by: str, parts: int = PARTS) -> DataFrame:
    """`rows` with the columns of `by_key`, which has one row for each value of `key`; a null key matches null.

    Each key's rows are dealt into `parts` parts by a hash of `spread_by`. The value is first joined to the
    (key, part) pairs, at most `parts` rows for a key, and from there to the rows, so no task gets a whole hot
    key. `rows` is read twice and should be stored.
    """
    dealt = rows.withColumn("part_", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    pairs = dealt.select(F.col(key).alias("key_"), "part_").distinct()
    values = by_key.withColumnRenamed(key, "value_key_")
    wide = pairs.join(values, F.col("key_").eqNullSafe(F.col("value_key_"))).drop("value_key_").withColumnRenamed("part_", "value_part_")
    return dealt.join(wide, F.col(key).eqNullSafe(F.col("key_")) & (F.col("part_") == F.col("value_part_"))).drop("part_", "value_part_", "key_")
