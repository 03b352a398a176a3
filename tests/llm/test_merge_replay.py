"""Encoding by a rank file against the tiktoken library, and decoding."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from balancete.llm import merge_replay
from balancete.llm.merge_replay import PATTERN, Ranks, decode, encode, load_ranks

#: Made up to cover blanks, line ends, contractions, letters beyond ASCII and ones newer than the library knows.
PARTS = ["a", "B", "é", "'s", "'re", " ", "  ", "\n", "\t", "1", "23", " ", "“", "!", "#$", "日本", "<|endoftext|>", "\x1c", "\x85", "࢏", "\U000323af", "😀", "don't", "\x00", "abab", "tion"]


def library(ranks: Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.rank, special_tokens={})


def assert_same(ranks: Ranks, texts: list[str | None]) -> None:
    ids, offsets = ranks.encode(pa.array(texts, pa.string()))
    known = library(ranks)
    wanted = [known.encode_ordinary(t or "") for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == wanted
    assert ranks.decode(ids, offsets).to_pylist() == [(t or "").encode() for t in texts]


def test_ids_equal_the_library(tokenizers, monkeypatch):
    monkeypatch.setattr(merge_replay, "STEP_BYTES", 700)  # texts are cut between steps
    random.seed(4)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(3000)]
    known = load_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    ranks = Ranks(known.rank, most=500)
    assert_same(ranks, [*texts, None, "a" * 5000, "word, " * 2000, ""])


def test_ranks_out_of_order():
    """Tokens whose ranks don't follow from those of their parts, made up at random."""
    for seed in range(60):
        random.seed(seed)
        tokens = list({"".join(random.choices("abc", k=random.randint(2, 5))).encode() for _ in range(25)})
        random.shuffle(tokens)
        ranks = Ranks({bytes([b]): b for b in range(256)} | {t: 256 + k for k, t in enumerate(tokens)})
        assert_same(ranks, ["".join(random.choices("abc", k=random.randint(0, 30))) for _ in range(100)])


def test_columns(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([("Some text, twice. Some text.", 1), (None, 1), ("", 2), ("long " * 60_000, 3)], "text string, ids int")
    rows = df.select("text", encode("text", path).alias("coded")).select("*", decode("coded", path).alias("back")).collect()
    known = library(load_ranks(path))
    for r in rows:
        assert np.frombuffer(r.coded, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert df.limit(0).select(encode("text", path)).count() == 0
    assert df.select(F.length(decode(F.lit(None).cast("binary"), path)).alias("n")).first().n == 0
