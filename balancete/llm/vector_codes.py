"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by rounds of k-means on integers with adaptive distance bounds. With each vector are kept,
for every part, the entries closest to it in ascending order of a lower bound of their distance, and one bound for all
other entries. When the entries move, the bounds shrink by as much, and only entries whose bound doesn't exceed the
distance to the part's present entry are measured again. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.session import store

#: Entries kept with each part in the first round.
KEPT = 24
#: At most this share of the vectors may need more entries than are kept from one round to the next.
MISSES = 0.02
_FAR = np.iinfo(np.int32).max
_STATE = "code array<int>, near array<int>, bound array<int>, beyond array<int>, needed int, error long"


class Compressed(NamedTuple):
    """The vectors with their `code` and `error`, and for each part the entries that its codes stand for."""

    frame: DataFrame
    codebooks: list[np.ndarray]


class Near(NamedTuple):
    """What is known of one part of many vectors."""

    code: np.ndarray  # the nearest entry
    near: np.ndarray  # the next ones
    bound: np.ndarray  # no more than the distance to these, in ascending order
    beyond: np.ndarray  # no more than the distance to any other


def root(squares: np.ndarray) -> np.ndarray:
    """Square roots of integers, rounded down."""
    found = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return found - (found * found > squares)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of two integer matrices, which must fit 63 bits."""
    largest = (float(np.abs(a).max(initial=0)) + float(np.abs(b).max(initial=0))) ** 2 * a.shape[1]
    if largest < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def search_all(rows: np.ndarray, entries: np.ndarray, kept: int) -> Near:
    """Measure all entries; of equally near ones the first is taken."""
    far = distances(rows, entries)
    code, every = far.argmin(1), np.arange(len(rows))
    if len(entries) < 2:
        none = np.zeros((len(rows), 0), np.int64)
        return Near(code, none, none, np.full(len(rows), _FAR))
    kept = min(kept, len(entries) - 2)
    far[every, code] = np.iinfo(np.int64).max
    near = np.argpartition(far, kept, axis=1)[:, : kept + 1]
    bound = np.take_along_axis(far, near, 1)
    order = np.argsort(bound, axis=1)
    near, bound = np.take_along_axis(near, order, 1), np.minimum(root(np.take_along_axis(bound, order, 1)), _FAR)
    return Near(code, near[:, :kept], bound[:, :kept], bound[:, kept])


def search_near(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, known: Near, kept: int) -> tuple[Near, np.ndarray]:
    """The same from what was known before each entry moved by at most `moved`, and how many bounds were too low to decide."""
    every, width = np.arange(len(rows)), min(kept, known.near.shape[1])
    code, near = known.code.copy(), known.near[:, :width].copy()
    beyond = np.minimum(known.beyond, known.bound[:, width:].min(1, initial=_FAR)) - moved.max()
    # each bound now holds for its entry and all after it
    bound = np.minimum.accumulate(np.c_[known.bound[:, :width] - moved[near], beyond][:, ::-1], axis=1)[:, ::-1].clip(0)
    measure = lambda at, which: ((rows[at] - entries[which]) ** 2).sum(1)
    best = measure(every, code)
    needed = (bound * bound <= best[:, None]).sum(1)
    for k in range(int(needed[needed <= width].max(initial=0))):
        at = np.flatnonzero((needed > k) & (needed <= width))
        entry = near[at, k]
        far = measure(at, entry)
        nearer = (far < best[at]) | (far == best[at]) & (entry < code[at])
        # the farther one of the two takes the place in the list
        bound[at, k] = np.minimum(root(np.where(nearer, best[at], far)), _FAR)
        near[at[nearer], k], code[at[nearer]], best[at[nearer]] = code[at[nearer]], entry[nearer], far[nearer]
    order = np.argsort(bound[:, :width], axis=1, kind="stable")
    found = Near(code, np.take_along_axis(near, order, 1), np.take_along_axis(bound[:, :width], order, 1), bound[:, width])
    if len(lost := np.flatnonzero(needed > width)):
        for mine, new in zip(found, search_all(rows[lost], entries, width), strict=True):
            mine[lost] = new
    return found, needed


def _cuts(dimensions: int, parts: int) -> list[int]:
    return [dimensions * p // parts for p in range(parts + 1)]


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.astype(np.int32).ravel()))


def _assign(vectors: DataFrame, codebooks: list[np.ndarray], moved: list[np.ndarray] | None, kept: int) -> DataFrame:
    """Each vector with its nearest entries, from what is known of it; at first nothing is."""
    parts, others = len(codebooks), [c for c in vectors.columns if c in ("row", "vector")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vector = _matrix(batch["vector"], n)
            cuts = _cuts(vector.shape[1], parts)
            if moved:
                code, near, bound, beyond = (_matrix(batch[c], n).reshape(n, parts, -1) for c in ("code", "near", "bound", "beyond"))
            found, needed, error = [], np.zeros(n, np.int64), np.zeros(n, np.int64)
            for p, entries in enumerate(codebooks):
                rows = vector[:, cuts[p] : cuts[p + 1]]
                if moved:
                    new, used = search_near(rows, entries, moved[p], Near(code[:, p, 0], near[:, p], bound[:, p], beyond[:, p, 0]), kept)
                    needed = np.maximum(needed, used)
                else:
                    new = search_all(rows, entries, kept)
                found.append(new)
                error += ((rows - entries[new.code]) ** 2).sum(1)
            state = [np.stack([f.code for f in found], 1), np.hstack([f.near for f in found]), np.hstack([f.bound for f in found]), np.stack([f.beyond for f in found], 1)]
            columns = [batch[c] for c in others] + [_lists(s) for s in state] + [pa.array(needed.astype(np.int32)), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "code", "near", "bound", "beyond", "needed", "error"])

    schema = StructType([*vectors.select(*others).schema, *StructType.fromDDL(_STATE)])
    return vectors.mapInArrow(assign, schema)


def _means(state: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The mean of each entry's parts, rounded down; an entry without any stays."""
    dimensions = sum(c.shape[1] for c in codebooks)
    cuts, sizes = _cuts(dimensions, len(codebooks)), [len(c) for c in codebooks]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(c.shape, np.int64) for c in codebooks], [np.zeros(s, np.int64) for s in sizes]
        for batch in batches:
            vector, code = _matrix(batch["vector"], len(batch)), _matrix(batch["code"], len(batch))
            for p in range(len(codebooks) if len(batch) else 0):
                order = np.argsort(code[:, p], kind="stable")
                entry, first = np.unique(code[order, p], return_index=True)
                sums[p][entry] += np.add.reduceat(vector[order, cuts[p] : cuts[p + 1]], first)
                counts[p][entry] += np.diff(np.r_[first, len(batch)])
        for p, (s, n) in enumerate(zip(sums, counts, strict=True)):
            used = np.flatnonzero(n)
            if len(used):
                columns = [pa.array(np.full(len(used), p, np.int32)), pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(s[used].tolist(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "sums"])

    partial = state.select("vector", "code").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    widest = max(c.shape[1] for c in codebooks)
    total = [F.sum(F.get("sums", F.lit(k)).cast("decimal(38,0)")).alias(f"sum_{k}") for k in range(widest)]
    new = [c.copy() for c in codebooks]
    for r in partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect():  # one row for each entry
        new[r["part"]][r["entry"]] = [int(r[f"sum_{k}"]) // r["n"] for k in range(new[r["part"]].shape[1])]
    return new


def integers(vector: Column | str, factor: int) -> Column:
    """floor(factor * x) for every component; null for vectors that are null or hold a null or non-finite component.

    Components beyond 2^25 count as that, so that all distances fit 63 bits.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    most = float(1 << 25)
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * factor, F.lit(most)), F.lit(-most))).cast("int")))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, factor: int = 1024) -> Compressed:
    """Codes for all vectors, by codebooks fitted to all of them.

    Components are taken as integers, see `integers`. Each codebook begins as the parts of the vectors with the
    smallest ids; in each round every part goes to its nearest entry, the first of equally near ones, and every entry
    becomes the mean of its parts, rounded down. The frame has all columns of `vectors` in a struct `row`, `code` with
    an index for each part, and `error`, the squared distance from what the code stands for. Vectors that are null,
    empty or incomplete or have no id take no part, nor do those of another length than that of the smallest id.
    Repeated rows count each. Without any vector, there are no codebooks and no rows.
    """
    whole = vectors.select(F.struct("*").alias("row"), integers(vector_col, factor).alias("vector")).filter(F.col("row")[id_col].isNotNull() & (F.size("vector") > 0))
    smallest = whole.select(F.col("row")[id_col].alias("id"), "vector").orderBy("id", "vector").limit(entries).collect()
    if not smallest:
        none = whole.limit(0).select("row", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return Compressed(none, [])
    length = len(smallest[0]["vector"])
    first = np.array([r["vector"] for r in smallest if len(r["vector"]) == length], np.int64)
    cuts = _cuts(length, parts)
    codebooks, moved, kept = [first[:, a:b] for a, b in zip(cuts, cuts[1:])], None, KEPT
    state = None
    for k in range(rounds + 1):
        before = state
        state = store(_assign(before.frame if before else whole.filter(F.size("vector") == length), codebooks, moved, kept), "vector-codes")
        if before:
            before.discard()
            needed = dict(state.frame.groupBy("needed").count().collect())
            while kept > 2 and sum(n for used, n in needed.items() if used >= kept) <= MISSES * sum(needed.values()):
                kept -= 1
        if k < rounds:
            new = _means(state.frame, codebooks)
            drift = [((a - b) ** 2).sum(1) for a, b in zip(new, codebooks, strict=True)]
            moved, codebooks = [root(d) + (root(d) ** 2 < d) for d in drift], new
    return Compressed(state.frame.select("row", "code", "error"), codebooks)


def restore(code: Column | str, codebooks: list[np.ndarray]) -> Column:
    """The integer vector that a code stands for."""
    code = F.col(code) if isinstance(code, str) else code
    tables = [F.lit(c.tolist()) for c in codebooks]
    return F.concat(*[F.get(t, F.get(code, F.lit(p))) for p, t in enumerate(tables)])
