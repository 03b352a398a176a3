"""Resampling of documents towards a target: those whose words are likelier in the target are likelier to be drawn.

Words, or runs of them, are hashed to buckets by their CRC-32. The counts of all documents and of the target give each
bucket a gain, and a document's weight is the sum over its features. Random numbers fixed by the ids are added to the
weights, and the highest sums are drawn, which equals drawing without replacement.

Hashing works on whole batches: distinct features of equal length form a matrix of bytes, all checksums of which
advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balancete.llm.words import as_binary, ragged, text_bytes
from balancete.operators.ranking import with_positions
from balancete.session import store

BUCKETS = 10_000
#: Words that are hashed at once; it bounds the memory of a task whatever the length of its texts.
STEP_WORDS = 500_000
#: Features longer than this are rare, and are hashed one by one.
LONGEST_ROW = 256
_FOLDED = np.zeros(256, np.uint8)  # each byte of a word in lower case; 0 for the others
_FOLDED[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_FOLDED[65:91] = range(97, 123)


def _crc_table() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(values: pa.Array) -> np.ndarray:
    """CRC-32 of every binary value."""
    data, offsets = text_bytes(values)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    found = np.zeros(len(values), np.uint32)
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        length = int(lengths[same[0]])
        if length > LONGEST_ROW:
            found[same] = [zlib.crc32(data[offsets[k] : offsets[k + 1]]) for k in same]
            continue
        rows = data[offsets[same][:, None] + np.arange(length)]
        crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
        for column in rows.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
        found[same] = ~crc
    return found


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For all runs of 1 to `longest` words of the texts, repeats included: the text's place in the array, and the bucket."""
    data, offsets = text_bytes(texts)
    folded = _FOLDED[data]
    inside = np.zeros(len(data) + 2, bool)  # with a byte before and after
    inside[1:-1] = folded != 0
    edge = inside[1:] != inside[:-1]
    edge[offsets] = True  # words end with their text
    begins, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    text = np.searchsorted(offsets, begins, "right") - 1
    for at in range(0, len(begins), STEP_WORDS):
        upto = min(at + STEP_WORDS + longest - 1, len(begins))
        lengths = ends[at:upto] - begins[at:upto]
        spelled = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)  # each word with a blank after it
        place = np.concatenate([[0], np.cumsum(lengths + 1)])
        spelled[ragged(place[:-1], lengths)] = folded[ragged(begins[at:upto], lengths)]
        for n in range(1, longest + 1):
            first = np.arange(min(STEP_WORDS, upto - at - n + 1))
            first = first[text[at + first] == text[at + first + n - 1]]
            sizes = place[first + n] - 1 - place[first]
            runs = as_binary(spelled[ragged(place[first], sizes)], np.concatenate([[0], np.cumsum(sizes)])).dictionary_encode()
            yield text[at + first], (checksums(runs.dictionary) % buckets)[runs.indices.to_numpy()]


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts lie in each bucket. Null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in features(batch.column(0), longest, buckets):
                counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for r in texts.select(F.col(text_col)).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most `buckets` rows
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source: the logarithm in thousandths, rounded down."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weight(text: Column | str, gains: np.ndarray, longest: int = 1) -> Column:
    """Struct of a text's number of features and the sum of their gains; both are 0 for null and empty texts."""

    @arrow_udf("struct<n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        counts, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for at, bucket in features(texts, longest, len(gains)):
            counts += np.bincount(at, minlength=len(texts))
            sums += np.bincount(at, gains[bucket], len(texts)).astype(np.int64)  # exact up to 2^53
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(sums)], names=["n_features", "weight"])

    return weigh(text)


def chance(id_col: Column | str, seed: int) -> Column:
    """A random number fixed by seed and id, from the Gumbel distribution, in thousandths rounded down."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, least_features: int, seed: int, id_col: str = "doc_id", text_col: str = "text",
    longest: int = 1, buckets: int = BUCKETS,
) -> DataFrame:
    """Each document's id with `n_features`, `weight`, `score` and, if it is drawn, its `rank` from 1; else the rank is null.

    Of the documents with at least `least_features` features, `percent` in a hundred are drawn, rounded down: those
    with the highest scores, ties to the smaller id. Repeated rows count each. The target's texts are in its column `text`.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, "text", longest, buckets))
    weighed = docs.select(F.col(id_col), weight(text_col, gains, longest).alias("w")).select(F.col(id_col), "w.*")
    scored = store(weighed.withColumn("score", F.col("weight") + chance(id_col, seed)), "importance").frame
    eligible = F.col("n_features") >= least_features
    ranked = with_positions(scored, [eligible.desc(), F.desc("score"), F.asc(id_col)], "rank")
    drawn = percent * scored.filter(eligible).count() // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
