"""Language of a text by Bloom filters of each language's frequent letter n-grams.

The filters of all languages have the same size and hash functions and are stored bit-sliced: each slot is a mask with
one bit for each language. Combining an n-gram's slots with AND gives the languages that contain it. A text's
n-grams are counted for each language, the filter's false positives subtracted, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balancete.llm.sampling import sample_of_each
from balancete.llm.words import slices

#: Letters in an n-gram; a blank stands for everything between words.
LETTERS = 3
SLOTS, HASHES = 1 << 20, 2
#: Bytes of text whose n-grams are held at once.
SLICE = 1 << 20
#: Documents of each language to learn from.
DOCUMENTS = 3000
#: An n-gram belongs to a language if it has this share of the language's n-grams, and of the share it has where it is most frequent.
SHARE, OF_MOST = 2e-5, 0.2
UNDETERMINED = "und"
#: Long texts in a learned language score above this, those in another one below. With each of four languages left out
#: of learning in turn, 95 % of its texts scored up to 0.45; when learned, 99 % of all scored at least 0.87. This is about midway.
KNOWN_FROM = 0.65
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts in lower case, and the number of the text each is from."""
    texts = pc.utf8_lower(texts.fill_null("")).to_pylist()
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    text = np.repeat(np.arange(len(texts)), lengths)
    letter = _letters()[points]
    keep = letter | np.r_[True, letter[:-1]]  # runs of other characters count as one blank
    keep[np.cumsum(lengths) - lengths] = True
    code = np.where(letter, points, 0)[keep].astype(np.uint64)
    text = text[keep]
    n = max(0, len(code) - LETTERS + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(LETTERS):
        hashes = (hashes ^ code[k : k + n]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    whole = text[:n] == text[len(text) - n :]
    return hashes[whole], text[:n][whole]


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (hashes >> np.uint64(20 * k) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class Languages:
    """Bit-sliced filters: `masks[w, slot]` holds a bit for each of 64 languages; `names` begins with the most frequent one."""

    names: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> Languages:
        """Filters that hold the n-gram hashes of each language."""
        masks = np.zeros((-(-len(grams) // 64), SLOTS), np.uint64)
        filled = np.zeros(len(grams))
        for k, hashes in enumerate(grams.values()):
            for slot in _slots(hashes):
                masks[k // 64, slot] |= np.uint64(1 << k % 64)
            filled[k] = (masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean()
        return cls(list(grams), masks, filled**HASHES)

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        hashes, text = ngrams(texts)
        slots = list(_slots(hashes))
        total = np.bincount(text, minlength=len(texts))
        shares = np.zeros((len(texts), len(self.names)))
        for w, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for slot in slots[1:]:
                found &= masks[slot]
            for k in range(64 * w, min(64 * w + 64, len(self.names))):
                hits = np.bincount(text[(found >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=len(texts))
                expected = self.false_positives[k]
                shares[:, k] = np.clip((hits / np.maximum(total, 1) - expected) / max(1 - expected, 1e-9), 0, 1)
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = shares.argmax(1)
        return [self.names[b] if x else UNDETERMINED for b, x in zip(best, lettered, strict=True)], np.where(lettered, shares[np.arange(len(texts)), best], 0.0)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = DOCUMENTS) -> Languages:
    """Fit the filters to the labelled documents, at most `documents` of each language.

    Rows with a null id, text or language are left out. Without any labelled row there are no languages.
    """
    chosen = sample_of_each(docs, id_col, lang_col, documents)  # at most `documents` rows for each language
    texts = docs.select(F.col(id_col).alias("id_"), F.col(text_col).alias("text_")).join(F.broadcast(chosen), F.col("id_") == F.col("sample_id")).select("label", "text_")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                for part in slices(batch["text_"].filter(pc.equal(batch["label"], label)), SLICE):
                    grams, counts = np.unique(ngrams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], names=["label", "gram", "n"])

    counts = texts.mapInArrow(count, "label string, gram long, n long").groupBy("gram", "label").agg(F.sum("n").alias("n"))
    sums = {r.label: r.n for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if not sums:
        return Languages.of({})
    total = F.create_map(*[F.lit(x) for pair in sums.items() for x in pair])
    shares = counts.withColumn("share", F.col("n") / total[F.col("label")]).filter(F.col("share") >= SHARE)
    by_gram = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("label", "share")).alias("in"))
    # a language has at most 1 / SHARE n-grams of that share, so what comes to the driver is bounded
    rows = by_gram.select("gram", F.transform(F.filter("in", lambda x: x["share"] >= OF_MOST * F.col("most")), lambda x: x["label"]).alias("labels")).collect()
    grams = {label: [] for label in sorted(sums, key=lambda x: (-sums[x], x))}
    for r in rows:
        for label in r.labels:
            grams[label].append(r.gram)
    return Languages.of({label: np.array(g, np.int64).view(np.uint64) for label, g in grams.items()})


def language(text: Column | str, languages: Languages) -> Column:
    """Struct of `lang` and `score` (0 to 1: the corrected share of the text's n-grams that the language has).

    Null texts and texts without a letter are `und` with score 0; of equally good languages the most frequent one wins.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(languages)  # of fixed size for each 64 languages

    @arrow_udf("struct<lang: string, score: double>")
    def decide(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(texts, SLICE):
            found = shared.value.decide(part)
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return decide(text)


def is_known(text: Column | str, found: Column) -> Column:
    """Whether a text is in the language `found` for it by `language`, rather than in one that was not learned.

    The share of known n-grams varies by chance in short texts, so they may fall short by three standard errors.
    """
    error = 0.5 / F.sqrt(F.greatest(F.length(text), F.lit(1)))
    return (found["lang"] != UNDETERMINED) & (found["score"] > F.greatest(F.lit(0.1), KNOWN_FROM - 3 * error))
