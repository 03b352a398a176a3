"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept. All but the last return documents in the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import exact_dedup, language_id, packing, quality, queries, simhash
from balancete.llm.sampling import held_out
from balancete.session import new_run_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or in another language go."""
    languages = language_id.learn(docs.filter(~held_out("doc_id")))
    found = language_id.language("text", languages)
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))  # no column of the documents can clash
    return judged.filter(language_id.is_known(F.col("row.text"), F.col("found"))).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject. Null and empty texts score alike; without labels, all stay."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels").filter(~held_out("doc_id")))
    scored = docs.select(F.struct("*").alias("row"), quality.quality("text", model).alias("score"))
    return scored.filter(F.col("score") >= queries.GOOD_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the document with the largest id; null counts as empty. Rows that repeat an id share its fate."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; texts without words are one group."""
    return simhash.one_of_each_group(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its training sequence and its place there; null counts as empty."""
    pieces = packing.pieces(docs, queries.tokenizer_file(queries.WORD_BPE), end_id=queries.END_OF_DOCUMENT)
    return packing.pack(pieces, ["doc_id", "start"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder. Each stage's result is written below the shared folder and read again."""
    docs, path = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
