"""Text quality by support vectors on Naive Bayes features.

A text's n-grams of words are hashed to indicators, each scaled by the log ratio of its frequency in good and in bad
documents. A linear model with squared hinge loss is fitted to them by dual coordinate descent, and its margin
becomes a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balancete.llm.sampling import sample_of_each
from balancete.llm.words import slices, text_bytes, word_starts

FEATURES = 1 << 18
#: Bytes of text whose n-grams are held at once.
SLICE = 1 << 20
#: Documents of each label to learn from.
DOCUMENTS = 4000
PENALTY, ROUNDS = 1.0, 12
#: Parts of the labelled documents, each of which is left out of one model that sets the curve.
PARTS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _FACTOR
    return x ^ x >> np.uint64(31)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as feature numbers, text after text, and the offset of each text's, n + 1 long.

    N-grams are single words, pairs, and runs in which one word follows itself 3, 6 or 12 times, whichever word it is.
    """
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    n = len(starts) - 1
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    place = (np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))).astype(np.uint64)
    word = _mixed(np.add.reduceat(_mixed(data.astype(np.uint64) + np.uint64(1) + (place << np.uint64(8))), starts[:-1]))
    text = np.searchsorted(offsets, starts[:-1], "right") - 1
    same = text[1:] == text[:-1]
    features = [word, _mixed(word[1:] + (word[:-1] << np.uint64(1)))[same]]
    owners = [text, text[1:][same]]
    again = np.r_[False, same & (word[1:] == word[:-1])]
    at = np.arange(n)
    run = at - np.maximum.accumulate(np.where(again, 0, at))
    for k in (3, 6, 12):
        long = run == k
        features.append(np.full(long.sum(), k, np.uint64))
        owners.append(text[long])
    found = np.unique(np.concatenate(owners) * FEATURES + (np.concatenate(features) & np.uint64(FEATURES - 1)).astype(np.int64))
    return found % FEATURES, np.searchsorted(found, np.arange(len(texts) + 1) * FEATURES)


@dataclass
class Model:
    """Weight of each indicator, and the curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        features, offsets = indicators(texts)
        sums = np.r_[0.0, np.cumsum(self.weights[features])]
        norm = np.sqrt(np.maximum(np.diff(offsets), 1))
        margin = (sums[offsets[1:]] - sums[offsets[:-1]]) / norm + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature the log ratio of its smoothed share among good documents' indicators to that among bad ones'."""
    counts = [1.0 + sum((np.bincount(r, minlength=FEATURES) for r, g in zip(rows, good, strict=True) if g == side), np.zeros(FEATURES)) for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def descend(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, penalty: float = PENALTY, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Weights and bias of the squared hinge loss with L2 penalty, by dual coordinate descent over the documents.

    A document's indicators have unit length together before scaling; both labels weigh the same in total.
    """
    sign = np.where(good, 1.0, -1.0)
    cost = penalty * len(good) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    values = [scale[r] / np.sqrt(max(1, len(r))) for r in rows]
    diagonal = np.array([v @ v + 1 for v in values]) + 1 / (2 * cost)
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            slack = sign[i] * (values[i] @ weights[rows[i]] + bias) - 1 + dual[i] / (2 * cost[i])
            new = max(0.0, dual[i] - slack / diagonal[i])
            if step := (new - dual[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * scale, bias


def curve(margin: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels, by Newton steps."""
    x, w = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * (w - [1, 0]))
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Model of documents given by their indicators. With one label only, every text scores 0.5.

    All of them set the curve, each by its margin under a model that didn't see it, if each label has enough.
    """
    if good.all() or not good.any():
        return Model(np.zeros(FEATURES), 0.0, 1.0, 0.0)
    margin, part = np.zeros(len(rows)), np.zeros(len(rows), np.int64)
    for label in (True, False):
        part[good == label] = np.arange((good == label).sum()) % PARTS

    def fitted(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        own = [rows[i] for i in np.flatnonzero(chosen)]
        return descend(own, good[chosen], log_ratios(own, good[chosen]))

    weights, bias = fitted(part >= 0)
    enough = min(good.sum(), (~good).sum()) >= PARTS
    for k in range(PARTS):
        w, b = fitted(part != k) if enough else (weights, bias)
        for i in np.flatnonzero(part == k):
            margin[i] = w[rows[i]].sum() / np.sqrt(max(1, len(rows[i]))) + b
    return Model(weights, bias, *curve(margin, good))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", documents: int = DOCUMENTS) -> Model:
    """Fit a model to labelled documents, at most `documents` with label 1 and as many with label 0.

    Rows whose id or label is null are left out; null texts count as empty.
    """
    chosen = sample_of_each(labels.filter(F.col(label_col).isin(0, 1)), id_col, label_col, documents)  # at most 2 x `documents` rows
    texts = docs.select(F.col(id_col).alias("id_"), F.col(text_col).alias("text_")).join(F.broadcast(chosen), F.col("id_") == F.col("sample_id"))

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts, SLICE):
            found, offsets = indicators(part)
            out += [found[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(out, pa.binary())

    rows = texts.select("id_", "label", features("text_").alias("features")).toArrow().sort_by("id_")
    return fit([np.frombuffer(b, "<u4").astype(np.int64) for b in rows["features"].to_pylist()], rows["label"].to_numpy() == 1)


def quality(text: Column | str, model: Model) -> Column:
    """Probability, 0 to 1, that a text is good. A null text scores like an empty one."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)  # of fixed size

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.score(p) for p in slices(texts, SLICE)]) if len(texts) else [], pa.float64())

    return score(text)
