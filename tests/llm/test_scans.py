"""URL rules, licence rules and vector search against plain computations."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from balancete.llm.licenses import PHRASES, default_rules, detections
from balancete.llm.topk_search import scaled, top_k
from balancete.llm.url_filter import judge

URLS = [None, "", "no scheme/en/", "http://a.EXAMPLE.net/en/1?x", "http://a.example.net/en", "https://net/", "https://net", "x://b.org/fr/a/b#c", "x://borg/fr/", "x://u@b.net:80/x", "x://example.net?/en/", "é://É.net/"]
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"), ("block", "org/fr/a/b"), ("block", "b.org"), ("allow", "b.org")]


def test_longest_rule_wins(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select("url", judge("url", RULES, "none").alias("j")).select("url", "j.*").collect()
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
        fits = []
        for verdict, rule in RULES:
            h, slash, p = rule.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                fits.append((len(rule), len(h), verdict == "block", rule, verdict))
        best = max(fits, default=(0, 0, 0, None, "none"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[3], best[4])


def test_license_detections(spark):
    """The lines are made up."""
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "(c) Me. ALL  rights-reserved! all rights reserved",
        "GNU General Public License v3 and general public license",
        "Licensed under CC BY-NC 4.0; SPDX-License-Identifier: BSD-2-Clause",
        "mit under the license of nobody",
        None,
        "",
        "word " * 30_000 + "released under the MIT License",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", detections("t").alias("d")).orderBy("i").collect()
    found = [[(x.label, x.first, x.last) for x in r.d.found] for r in rows]
    assert found[0] == [("apache-2.0", 0, 7)]
    assert found[1] == [("reserved", 2, 4), ("reserved", 5, 7)]
    assert {x[0] for x in found[2]} == {"gpl", "gpl-3.0"} and sum(x[0] == "gpl" for x in found[2]) == 2
    assert {x[0] for x in found[3]} == {"cc-by", "cc-by-nc", "bsd-2-clause"}
    assert found[4:7] == [[], [], []] and [r.d.n_words for r in rows[5:7]] == [0, 0]
    assert found[7] == [("mit", 30_000, 30_004)]


def test_every_rule_is_reachable():
    rules = default_rules()
    assert len(rules) > 200 and rules[: len(PHRASES)] == PHRASES
    assert all(re.compile(r.pattern) and r.anchors and r.keyword in r.pattern.replace("?", "") + r.label for r in rules if r.anchors != ("spdx",) and r.keyword not in ("union",))


def shortest_lines(pattern: str) -> set[str]:
    """A line for each combination of a pattern's alternatives, without its optional words."""
    m = re.search(r"\(([^()]*)\)(\??)|\[(\w+)\]|([ \w])\?", pattern)
    if not m:
        return {pattern}
    choices = ["", m[4]] if m[4] else list(m[3]) if m[3] else [""] if m[2] else m[1].split("|")
    return set().union(*(shortest_lines(pattern[: m.start()] + c + pattern[m.end() :]) for c in choices))


def test_every_alternative_has_an_anchor_and_the_keyword():
    for r in default_rules():
        for line in shortest_lines(r.pattern):
            words = line.split()
            assert re.fullmatch(r.pattern, line) and set(words) & set(r.anchors) and any(w.startswith(r.keyword) for w in words), (r, line)


def test_usual_license_mentions(spark):
    """The lines are made up, but for sentences of the licences themselves."""
    lines = {
        "released under the Expat License": "mit",
        "X11 License": "mit",
        "Internet Systems Consortium license": "isc",
        "licensed under Creative Commons Zero": "cc0-1.0",
        "unlicense": "unlicense",
        "licensed under the GPLv3": "gpl-3.0",
        "GNU GPL v2": "gpl-2.0",
        "GPL-3.0-or-later": "gpl-3.0",
        "GPL": "gpl",
        "LGPL 2.1": "lgpl-2.1",
        "GNU Lesser General Public License": "gpl,lgpl",
        "MPL 2.0": "mpl-2.0",
        "MPLv2": "mpl-2.0",
        "under the terms of it: EPL license": "epl",
        "BSD license": "bsd",
        "New BSD License": "bsd-3-clause",
        "Apache License": "apache",
        "apache2 license": "apache-2.0",
        "Mozilla Public License, v. 2.0": "mpl-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "They came mit Apache helicopters under the bridge; the MPL of it": "",
    }
    rows = spark.createDataFrame(list(lines.items()), "line string, labels string").select("line", "labels", detections("line")["found"]["label"].alias("found")).collect()
    assert {r.line: ",".join(sorted(set(r.found))) for r in rows} == lines


def test_nearest_vectors(spark):
    random.seed(6)
    vectors = [(i, [random.randint(-2, 2) / 256 for _ in range(3)]) for i in range(300)] + [(300, None), (301, [0.0, None, 1.0]), (302, [0.0, float("nan"), 1.0]), (304, [1.0]), (305, [2.0]), (306, [3e38, 3e38])]
    df = spark.createDataFrame(vectors, "vec_id int, embedding array<float>").withColumn("shard", F.lit("clash"))
    found = top_k(df.withColumn("embedding", scaled("embedding")), F.col("vec_id") % 8 == 0, 4, shard=40, group=7).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors[:300]} | {304: np.array([256]), 305: np.array([512])}
    for q in [i for i in whole if i % 8 == 0]:
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:4]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert top_k(df.limit(0).withColumn("embedding", scaled("embedding")), F.lit(True), 4).count() == 0


def test_software_of_the_same_name_is_no_licence(spark):
    """Lines made up for the test: names that mean software, and licences written in other ways."""
    lines = {
        "available under Apache Spark 3": "", "available under PostgreSQL 12": "", "distributed under X11 and Wayland": "",
        "available under the PostgreSQL License": "postgresql", "released under the X11 license": "mit", "MIT/X11": "mit", "licensed under MIT/X11": "mit", "Creative Commons BY-SA 3.0": "cc-by-sa",
        "the Elastic License 2.0": "elastic-2.0", "sous licence CeCILL-B": "cecill", "Academic Free License 3.0": "afl-3.0",
    }
    rows = spark.createDataFrame([(x,) for x in lines], "text string").select("text", detections("text")["found"]["label"].alias("labels")).collect()
    assert {r.text: ",".join(sorted({*r.labels})) for r in rows} == lines
