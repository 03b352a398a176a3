"""Encoding against the tokenizers library, decoding, and packing."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balancete.llm.bpe import WordTable, decode, encode, round_trip
from balancete.llm.packing import OpenWindows, pack, pieces

#: Made up to cover blanks, line ends, letters beyond ASCII, contractions and special tokens.
PARTS = ["a", "B", "é", "É", "'s", "'re", " ", "  ", "\n", "\n\n", "\t", "1", "23", " ", " ", "“", "…", "!", "#$", "日本", "ß", "<|endoftext|>", "́", "Σ", "\x1c", "\x85", "_", "😀", "don't", "\r\n", "×", "\x00", "token"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(tokenizers, file):
    random.seed(2)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(5000)] + ["", "aaaa aaaaaaa" * 50]
    table = WordTable(os.path.join(tokenizers, file), most=500)
    assert table.by_words
    for part in (texts[:2500], texts[2500:]):
        ids, offsets = table.encode(pa.array([*part, None]))
        wanted = [e.ids for e in table.tokenizer.encode_batch(part, add_special_tokens=False)] + [[]]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == wanted
        assert table.decode(ids, offsets).to_pylist() == [table.tokenizer.decode(w, skip_special_tokens=False) for w in wanted]


def test_columns_round_trip(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    df = spark.createDataFrame([(1, "Some text, twice. Some text."), (1, None), (2, ""), (3, "long " * 60_000)], "doc_id int, text string")
    rows = df.select("text", encode("text", path).alias("ids"), decode(encode("text", path), path).alias("back"), round_trip("text", path).alias("both")).collect()
    assert all((r.text or "") == r.back == r.both.text and r.ids == r.both.ids for r in rows)
    assert df.limit(0).select(round_trip("text", path)).count() == 0


def test_tightest_window_is_found():
    random.seed(3)
    windows, room = OpenWindows(50), {}
    for length in sorted((random.randint(1, 50) for _ in range(500)), reverse=True):
        best = min((r for r in room.values() if r >= length), default=50)
        window, offset = windows.place(length)
        assert room.get(window, 50) == best and offset == 50 - best
        room[window] = best - length


def test_pieces_fill_windows_without_gaps(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = [(i, "word " * n, "x") for i, n in enumerate([0, 1, 15, 16, 17, 100, 3, 7, 7, 7])] + [(10, None, "x")]
    df = spark.createDataFrame(docs, "doc_id int, text string, offset string")
    rows = pack(pieces(df, path, capacity=16, end_id=2), ["doc_id", "start"], capacity=16).collect()
    for i, text, _ in docs:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert len(ids) == len((text or "").split()) + 1 == own[0].doc_tokens and ids[-1] == 2
        assert [r.start for r in own] == [sum(o.length for o in own[:k]) for k in range(len(own))]
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 16
    assert pack(pieces(df.limit(0), path), ["doc_id", "start"]).count() == 0
    assert pieces(df.filter("doc_id in (0, 10)"), path).count() == 0


def test_length_beyond_the_window_is_an_error(spark):
    with pytest.raises(Exception, match="doesn't fit"):
        pack(spark.range(1).select("id", F.lit(9).alias("length")), ["id"], capacity=8).collect()
