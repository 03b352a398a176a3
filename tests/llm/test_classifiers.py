"""Language and quality models on held-out rows of the test tables, and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from balancete.llm import language_id, quality
from balancete.llm.sampling import held_out, sample_of_each
from balancete.session import read_table
from corpus_pipeline import keep_known_languages


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language_id.learn(docs.filter(~held_out("doc_id")), documents=100)
    right = docs.filter(held_out("doc_id")).select((language_id.language("text", model)["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",), ("日本語の文章",), ("the " * 300_000,)], "text string")
    rows = [r.x for r in odd.select(language_id.language("text", model).alias("x")).collect()]
    assert [(r.lang, r.score) for r in rows[:3]] == [("und", 0)] * 3 and rows[3].score < 0.1 and rows[4].lang == "en"


def test_documents_in_a_language_not_learned_go(spark, sf001):
    docs = read_table(spark, sf001, "documents").filter(F.col("text").rlike(r"\pL")).withColumn("true_lang", F.col("lang"))
    total = {r.true_lang: r["count"] for r in docs.groupBy("true_lang").count().collect()}
    for left_out in ("en", "fr"):
        kept = keep_known_languages(spark, docs.withColumn("lang", F.when(F.col("lang") != left_out, F.col("lang"))), sf001)
        counts = {r.true_lang: r["count"] for r in kept.groupBy("true_lang").count().collect()}
        assert counts.pop(left_out, 0) < 0.05 * total[left_out]
        assert counts == {k: n for k, n in total.items() if k != left_out}


def test_clean_short_texts_stay(spark, sf001):
    """The third text is made up; it has few n-grams of the documents."""
    model = language_id.learn(read_table(spark, sf001, "documents"))
    short = spark.createDataFrame([("Die tz.",), ("The and.",), ("A.\nAll rights reserved.",), ("日本",), ("12",), ("",), (None,)], "text string")
    assert [r.k for r in short.select(F.coalesce(language_id.is_known("text", language_id.language("text", model)), F.lit(False)).alias("k")).collect()] == [True] * 3 + [False] * 4


def test_no_labels_no_language(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id int, text string, lang string")
    model = language_id.learn(df)
    assert [tuple(r.x) for r in df.select(language_id.language("text", model).alias("x")).collect()] == [("und", 0.0)]


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.learn(docs, labels.filter(~held_out("doc_id")))
    scored = docs.join(labels.filter(held_out("doc_id")), "doc_id").select("quality", quality.quality("text", model).alias("score")).collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    odd = spark.createDataFrame([(None,), ("",), ("x " * 200_000,)], "text string").select(quality.quality("text", model).alias("s")).collect()
    assert odd[0].s == odd[1].s and all(0 <= r.s <= 1 for r in odd)


def test_sample_is_bounded_for_each_label(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") < 4900, "a").when(F.col("id") < 4990, "b").alias("label"))
    counts = {r.label: r["count"] for r in sample_of_each(df, "id", "label", 200).groupBy("label").count().collect()}
    assert counts == {"a": 200, "b": 90}
