"""Vector codes against k-means that measures every distance."""

from __future__ import annotations

import math
import random

import numpy as np

from balancete.llm import vector_codes
from balancete.llm.vector_codes import compress, restore, search_all, search_near


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes and codebooks in plain Python."""
    ids = sorted(vectors)
    size = len(vectors[ids[0]]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(vectors[i], p) for i in ids[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min(range(len(b)), key=lambda k: (far(cut(vectors[i], p), b[k]), k)) for p, b in enumerate(books)] for i in ids}
    for _ in range(rounds):
        codes = assign()
        for p, book in enumerate(books):
            for k in range(len(book)):
                if own := [cut(vectors[i], p) for i in ids if codes[i][p] == k]:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), books


def test_codes_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "KEPT", 5)
    random.seed(5)
    centres = [[random.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [random.choice(centres)[d] + random.gauss(0, 0.3) for d in range(8)], "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], None) for i in range(40)]  # copies of one vector
    odd = [(500, None, "x"), (501, [1.0, None] * 4, "x"), (502, [float("nan")] * 8, "x"), (503, [float("inf")] * 8, "x"), (504, [], "x"), (505, [1.0], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string")
    found = compress(df, parts=4, entries=20, rounds=4, factor=64)
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows}
    codes, books = plain_codes(whole, 4, 20, 4)
    assert [b.tolist() for b in found.codebooks] == books
    got = found.frame.select("row.vec_id", "row.code", found.frame["code"].alias("codes"), "error", restore(found.frame["code"], found.codebooks).alias("back")).collect()
    assert {r.vec_id: r.codes for r in got} == codes and len(got) == len(rows)
    assert all(r.error == sum((a - b) ** 2 for a, b in zip(r.back, whole[r.vec_id])) for r in got)


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(6)
    for _ in range(30):
        rows, entries = rng.integers(-9, 9, (200, 3)), rng.integers(-9, 9, (rng.integers(1, 30), 3))
        known, kept = search_all(rows, entries, 6), 6
        for _ in range(5):
            new = entries + rng.integers(-2, 3, entries.shape)
            drift = ((new - entries) ** 2).sum(1)
            entries, kept = new, max(1, kept - 1)
            known, _ = search_near(rows, entries, np.ceil(np.sqrt(drift)).astype(np.int64), known, kept)
            assert (known.code == ((rows[:, None] - entries) ** 2).sum(2).argmin(1)).all()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (1, [1.0, 2.0, 3.0, 4.0])], "vec_id int, embedding array<float>")
    assert [(r.code, r.error) for r in compress(df).frame.collect()] == [([0] * 4, 0)] * 2
    assert [(r.code, r.error) for r in compress(df.limit(1)).frame.collect()] == [([0] * 4, 0)]
    none = compress(df.limit(0))
    assert none.frame.count() == 0 and none.codebooks == []
