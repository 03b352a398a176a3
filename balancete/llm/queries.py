"""The corpus jobs over a folder of Parquet tables: `documents`, `pages`, `embeddings`, `labels` and `benchmark`.

Each job takes a Spark session and the folder and returns a DataFrame. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balancete.llm import distinct_words, exact_dedup, html_text, importance, language_id, licenses, merge_replay, packing, quality, simhash, topk_search, url_filter, vector_codes
from balancete.llm.sampling import held_out
from balancete.llm.spread import attach
from balancete.session import read_table

BYTE_BPE, WORD_BPE, BYTE_RANKS = "byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
SHINGLE_WORDS, MAX_BITS = 4, 4
GOOD_FROM = 0.3
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    languages = language_id.learn(docs.filter(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_id.language("text", languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    both = distinct_words.round_trips(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE))
    return both.select(
        F.col("key").alias("doc_id"),
        F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, their number, and whether it is this one."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pieces(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE), end_id=END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "start"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn(docs, read_table(spark, data_dir, "labels").filter(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", topk_search.scaled("embedding").alias("embedding"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where the plain licence phrases stand.

    The score is 1 for a plain phrase or a whole notice, 0.5 for a bare licence name, 0 for nothing.
    """
    scanned = read_table(spark, data_dir, "documents").select("doc_id", licenses.detections("text").alias("d")).select("doc_id", "d.*")
    base = F.filter("found", lambda x: x["priority"] == 0)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    starts = F.transform("base", lambda x: x["first"].cast("long"))
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.when(F.size("found") == 0, 0.0).when(F.array_min(F.transform("found", lambda x: x["priority"])) < 2, 1.0).otherwise(0.5).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return read_table(spark, data_dir, "pages").select("page_id", url_filter.judge("url", URL_RULES).alias("judged")).select("page_id", "judged.*")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every vector with its squared error, the error of all vectors with its label, and a digest of the codebooks."""
    found = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    digits = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = found.frame.select("row.vec_id", F.array_join(digits, "").alias("code"), "error", "row.label")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for part in found.codebooks for x in part.ravel().tolist())
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return attach(rows, by_label, "label", "vec_id").select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def _digest_of_numbers(coded: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as decimal numbers with a blank between them."""
    found = []
    for ids in coded:
        digest, numbers = hashlib.sha256(), np.frombuffer(ids.as_py() or b"", "<u4")
        for at in range(0, len(numbers), 1 << 16):
            digest.update((b" " if at else b"") + " ".join(map(str, numbers[at : at + (1 << 16)].tolist())).encode())
        found.append(digest.hexdigest())
    return pa.array(found, pa.string())


def rank_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document by a file of ranks, with digests of its ids and of the bytes that they decode to."""
    path = tokenizer_file(BYTE_RANKS)
    coded = read_table(spark, data_dir, "documents").select("doc_id", merge_replay.encode("text", path).alias("ids"))
    return coded.select(
        "doc_id",
        F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
        arrow_udf(_digest_of_numbers, "string")("ids").alias("ids_sha256"),
        F.sha2(merge_replay.decode("ids", path), 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of `benchmark`, ranked by score; the others without a rank."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, least_features=20, seed=2024)
