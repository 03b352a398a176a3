"""Exact duplicates among documents, found through recipes of content-defined chunks.

Each text is cut into chunks where its own characters say so, so equal passages give equal chunks. A chunk's
identifier is its 64-bit hash, verified by gathering the distinct chunk texts: only if two texts ever share a
hash do the identifiers take the chunks' SHA-256 as well. Documents are then compared by their ordered
identifiers, a few bytes for each thousand characters, and their texts don't move again. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.spread import attach
from balancete.session import store

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A chunk has 256 to 2,048 characters and ends after two word parts that meet in about one place of a hundred.
CHUNK = r"(?s).{256,2046}?[aeiou][b-df-hj-np-tv-z] [aeiou][nrst]|.{1,2048}"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def chunks(text: Column, pattern: str = CHUNK) -> Column:
    """The text in consecutive chunks; an empty text has none."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def hashes_are_unique(texts: DataFrame, text_col: str) -> bool:
    """Whether no two different chunks of the texts share a 64-bit hash. Equal chunks meet before they are moved."""
    table = texts.select(F.explode(chunks(F.col(text_col))).alias("chunk")).select(F.xxhash64("chunk").alias("hash"), "chunk").distinct()
    return table.groupBy("hash").count().filter("count > 1").isEmpty()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty, and all empty texts
    are equal. Of equal texts the row with the largest id stays. Rows that repeat an id share its fate, and a
    null id stays only where all ids of its group are null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id_"), lower_ascii(F.col(text_col)).alias("text_"))
    identifier = (lambda c: F.xxhash64(c)) if hashes_are_unique(texts, "text_") else (lambda c: F.struct(F.xxhash64(c), F.sha2(c, 256)))
    recipes = store(texts.select("id_", F.transform(chunks(F.col("text_")), identifier).alias("recipe"), F.sha2("text_", 256).alias("text_sha256")), "recipes").frame
    groups = recipes.groupBy("recipe").agg(F.max("id_").alias("keep_id"), F.count("*").alias("group_size"))
    return attach(recipes, groups, "recipe", "id_").select(F.col("id_").alias(id_col), "keep_id", "group_size", F.col("id_").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text another one with a larger id repeats; columns stay as they are."""
    dropped = duplicate_groups(docs, id_col, text_col).filter(~F.col("kept")).select(F.col(id_col).alias("dropped_id_")).distinct()
    return docs.alias("docs").join(dropped.alias("dropped"), F.col(f"docs.{id_col}").eqNullSafe(F.col("dropped.dropped_id_")), "left_anti")
