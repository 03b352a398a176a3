"""Encoding a table through its distinct words, against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from balancete.llm.distinct_words import encode_words, round_trips

#: Made up to cover blanks, line ends, letters beyond ASCII, contractions and special tokens.
PARTS = ["a", "B", "é", "'s", " ", "  ", "\n", "\n\n", "\t", "1", "23", "“", "!", "#$", "日本", "<|endoftext|>", "\x85", "_", "😀", "don't", "\r\n", "\x00", "token", " the", " of"]


def test_ids_and_texts_equal_the_library(spark, tokenizers):
    random.seed(5)
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 30))) for _ in range(400)] + ["", None, "long text " * 500_000, "same", "same"]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x", "y") for i, t in enumerate(texts)], "id int, text string, ids string, block string")
    rows = round_trips(docs.repartition(3), path, key="id").collect()
    library = Tokenizer.from_file(path)
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    expected = [(i if i % 50 else None, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(wanted)]
    found = [(r.key, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_each_distinct_word_has_one_row(spark, tokenizers):
    words = spark.createDataFrame([(" the",), (" the",), ("",), ("naïve",)], "word string")
    rows = {r.word: r for r in encode_words(words, os.path.join(tokenizers, "byte_bpe_50k.json")).collect()}
    assert len(rows) == 3 and rows[""].ids == [] and bytes(rows["naïve"].spelled) == "naïve".encode()


def test_tables_without_words(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert sorted((r.key, bytes(r.ids), r.text) for r in round_trips(docs, path).collect()) == [(1, b"", ""), (2, b"", "")]
    assert round_trips(docs.limit(0), path).count() == 0


def test_tokenizer_that_joins_words_is_refused(spark, tokenizers):
    with pytest.raises(ValueError, match="doesn't decode"):
        round_trips(spark.createDataFrame([(1, "a")], "doc_id int, text string"), os.path.join(tokenizers, "word_bpe_49k.json"))


def test_places_of_words_stay_where_they_are_stored(spark, tokenizers):
    docs = spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id int, text string")
    plan = round_trips(docs, os.path.join(tokenizers, "byte_bpe_50k.json"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "places" in line]
    assert len(scans) == 1 and "Bucketed: true" in scans[0]
    assert not [t.name for t in spark.catalog.listTables("default") if t.name.startswith("balancete_")]


def test_words_that_decode_to_others(spark, tokenizers, scratch):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        lowering = json.load(f) | {"normalizer": {"type": "Lowercase"}}
    path = os.path.join(scratch, "lowering.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(lowering, f)
    docs = spark.createDataFrame([(1, "The End of the É"), (2, "of THE end"), (3, "end")], "doc_id int, text string")
    assert sorted((r.key, r.text) for r in round_trips(docs, path).collect()) == [(1, "the end of the é"), (2, "of the end"), (3, "end")]
