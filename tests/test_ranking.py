"""Exact positions, and pages far back in one large result."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from balancete.operators.ranking import with_positions


def test_positions_equal_a_plain_sort(spark):
    random.seed(13)
    rows = [(random.choice("aaaaab"), random.choice([None, 1, 2, 3]), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "term string, score int, id int").repartition(9)
    found = with_positions(df, [F.col("term"), F.desc_nulls_last("score"), F.col("id")]).collect()
    order = sorted(rows, key=lambda r: (r[0], -(r[1] or 0), r[2]))
    assert [tuple(r)[:3] for r in sorted(found, key=lambda r: r.position)] == order
    assert sorted(r.position for r in found) == list(range(1, 3001))
    assert with_positions(df.limit(0), [F.col("id")]).count() == 0
