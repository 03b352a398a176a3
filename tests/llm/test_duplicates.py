"""Exact and near duplicates against plain computations."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from balancete.llm import exact_dedup, simhash
from balancete.llm.spread import attach


def texts() -> list[tuple[int, str | None]]:
    """Copies, copies in capitals, near copies and empty texts."""
    random.seed(4)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 6)))
    base = [" ".join(word() for _ in range(random.choice([1, 3, 4, 80, 900]))) for _ in range(40)]
    found = base + base[:15] + [b.upper().replace("É", "é") for b in base[5:20]] + [b + " end" for b in base[20:]] + ["", None, " ", "\n"]
    random.shuffle(found)
    return list(enumerate(found))


def test_exact_groups(spark):
    rows = texts()
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("keep_id", F.lit("clash"))
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    for r in exact_dedup.duplicate_groups(df).collect():
        own = groups[lower(rows[r.doc_id][1])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    kept = exact_dedup.drop_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.duplicate_groups(df.limit(0)).count() == 0


def test_chunks_join_to_the_text_and_follow_content(spark):
    text = texts_long = " ".join(t for _, t in texts() if t) * 3
    row = spark.createDataFrame([(text, "another beginning " + texts_long)], "a string, b string").select(exact_dedup.chunks(F.col("a")).alias("a"), exact_dedup.chunks(F.col("b")).alias("b")).first()
    assert "".join(row.a) == text and max(map(len, row.a)) <= 2051
    assert len(set(row.a) & set(row.b)) > 0.5 * len(set(row.a))


def test_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id int, text string")
    assert sorted((str(r.doc_id), r.kept, r.group_size) for r in exact_dedup.duplicate_groups(df).collect()) == [("1", True, 3), ("1", True, 3), ("None", False, 3), ("None", True, 1)]


def test_near_duplicate_groups(spark):
    rows = texts()
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), 4, 6).collect()}
    prints = [simhash.fingerprint_of((t or "").encode(), 4) & (1 << 64) - 1 for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 6:
                    group[a] = group[b] = min(group[a], group[b])
    assert [(f"{p:016x}", g) for p, g in zip(prints, group)] == [(found[i].fingerprint, found[i].component_id) for i, _ in rows]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id int, text string"), 4, 4).count() == 0


def test_large_blocks_lose_no_link(spark):
    """Fingerprints close to each other fill blocks that are compared in tiles."""
    random.seed(5)
    prints = sorted({sum(1 << b for b in random.sample(range(64), 5)) for _ in range(400)})
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, print long")
    values, group = np.array(prints, np.uint64), np.arange(len(prints))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    linked = simhash.links(df, 4, block=16).collect()
    assert all(near_or_linked for near_or_linked in (r.src != r.dst for r in linked))
    join = np.eye(len(prints), dtype=bool)
    for r in linked:
        join[r.src, r.dst] = join[r.dst, r.src] = True

    def components(graph):
        label = group.copy()
        while True:
            new = np.array([label[g].min() for g in graph])
            if (new == label).all():
                return label
            label = new

    assert (components(near) == components(join)).all()


def test_values_reach_all_rows_of_a_hot_key(spark):
    rows = spark.range(1000).withColumn("k", F.when(F.col("id") < 900, F.lit("hot")).when(F.col("id") < 950, F.col("id").cast("string")))
    by_key = rows.groupBy("k").count()
    got = attach(rows, by_key, "k", "id", parts=8).collect()
    assert len(got) == 1000 and {(r.id, r["count"]) for r in got} == {(i, 900 if i < 900 else 1 if i < 950 else 50) for i in range(1000)}
