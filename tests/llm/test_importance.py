"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from balancete.llm import importance
from balancete.llm.importance import checksums, features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def test_checksums_equal_zlib():
    random.seed(7)
    values = [random.randbytes(random.choice([0, 1, 2, 3, 7, 200, 300])) for _ in range(500)] + [b"same"] * 3
    assert checksums(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


def test_features_of_texts_side_by_side(monkeypatch):
    monkeypatch.setattr(importance, "STEP_WORDS", 7)
    texts = ["Ends inside", "a word; Élan É", None, "", "x", "--", " the the THE 12-34 ", "日本 go\x00on", "one two three four five six seven eight nine"]
    for longest in (1, 3):
        got = Counter((at, b) for ats, buckets in features(pa.array(texts), longest, 10_000) for at, b in zip(ats.tolist(), buckets.tolist()))
        assert got == Counter((k, zlib.crc32(f.encode()) % 10_000) for k, t in enumerate(texts) for f in runs(t, longest))
    assert not list(features(pa.array([], pa.string()), 1, 10)) and not list(features(pa.array(["", None]), 1, 10))


def test_draw_equals_plain_python(spark):
    random.seed(8)
    words = ["alpha", "beta", "gamma", "Delta", "été", "x1"]
    docs = [(i, " ".join(random.choices(words, k=random.randint(0, 12))), i) for i in range(300)] + [(300, None, 0), (301, "", 0)]
    target = ["alpha beta alpha", "x1 of another", None]
    df = spark.createDataFrame(docs, "doc_id int, text string, score int")
    got = {r.doc_id: r for r in resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=10, least_features=3, seed=5).collect()}
    buckets = lambda texts: Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in runs(t, 1))
    s, t = buckets(d[1] for d in docs), buckets(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scores = {}
    for i, text, _ in docs:
        own = [zlib.crc32(f.encode()) % 10_000 for f in runs(text, 1)]
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = sum(map(gain, own)) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(own), sum(map(gain, own)), scores[i])
    able = sorted((i for i in scores if got[i].n_features >= 3), key=lambda i: (-scores[i], i))
    drawn = {i: k for k, i in enumerate(able[: len(able) * 10 // 100], 1)}
    assert {i: r.rank for i, r in got.items()} == {i: drawn.get(i) for i in scores} and drawn
    assert resample(df.limit(0), df.limit(0), 10, 3, 5).count() == 0
