"""The whole corpus pipeline on documents made up for the test, with columns named like its own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages(spark, scratch):
    random.seed(14)
    english, german = "the cat and dog were running over green hills while birds sang their songs".split(), "der hund und die katze liefen über grüne hügel während vögel ihre lieder sangen".split()
    text = lambda words, n=60: " ".join(random.choices(words, k=n))
    docs = [(i, text(english if i % 2 else german), "en" if i % 2 else "de", "s") for i in range(200)]
    docs += [(200 + i, "buy " * 50 + text(english, 5), "en", "s") for i in range(40)]  # bad ones
    copied = text(english, 900)
    docs[7] = (7, copied, "en", "s")
    docs += [(300, copied.upper(), "en", "s"), (301, copied + " again", "en", "s"), (302, None, None, None), (303, "", None, None), (304, "12 %", None, None)]
    names = "doc_id long, text string, lang string, source string"
    own = ["found_", "score_", "dropped_id_", "row", "score", "found", "id_"]
    df = spark.createDataFrame(docs, names).select("*", *[F.lit(1).alias(c) for c in own])
    df.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = df
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns == df.columns, name
        assert stage(spark, df.limit(0), scratch).count() == 0, name
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {*range(200, 240), 302, 303, 304} and len(ids & {7, 300, 301}) == 1 and {*range(200)} - {7} <= ids
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()
