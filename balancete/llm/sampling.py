"""Bounded samples of labelled rows for fitting, and the split into rows to learn from and held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: Column | str, folds: int = 5) -> Column:
    """Whether a row is kept from learning: its id's CRC-32, as text, is divisible by `folds`. A null id is held out."""
    value = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(value.cast("string").cast("binary")) % folds == 0, F.lit(True))


def sample_of_each(labelled: DataFrame, id_col: str, label_col: str, most: int, ranges: int = 1 << 16) -> DataFrame:
    """At most `most` ids of each label, those with the smallest hashes; rows with a null id or label are left out.

    Counts for each label and range of hashes tell beyond which range no row can be among them, so only about
    `most` rows of a label are ranked, however many have it.
    """
    named = labelled.select(F.col(id_col).alias("sample_id"), F.col(label_col).alias("label")).filter("sample_id is not null and label is not null")
    named = named.withColumn("range", F.pmod(F.xxhash64("sample_id"), F.lit(ranges)))
    upto = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = named.groupBy("label", "range").count().withColumn("before", F.coalesce(F.sum("count").over(upto), F.lit(0)))
    last = counts.filter(F.col("before") < most).groupBy("label").agg(F.max("range").alias("last"))  # one row for each label
    order = Window.partitionBy("label").orderBy("range", "sample_id")
    near = named.join(F.broadcast(last), "label").filter(F.col("range") <= F.col("last"))
    return near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).select("sample_id", "label")
