"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, and their groups.

Fingerprints are compared in blocks that share some of their bits. Two fingerprints within r bits of each other
agree in whole in at least b - r of b bit ranges, so each choice of b - r ranges deals the fingerprints into
blocks, and every close pair meets in one. Within a block the fingerprints lie in bit planes, 64 to a machine
word: a query is compared with 64 others at once, carry-save counters hold their distances, and words in which
all have left the radius are given up. A block yields a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balancete.llm.spread import attach
from balancete.operators.graph import connected_components
from balancete.session import store

BITS = 64
#: Fingerprints for which a block is still compared in one piece, and the mean block size to stay under.
BLOCK = 1024
#: Comparisons of a query with a word of 64 fingerprints that are worked on at once.
AT_ONCE = 1 << 17


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of `words` words, repeats included; fewer words make one run."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, ">u8")
    joined, ends = b" ".join(found), [e + i for i, e in enumerate(accumulate(map(len, found)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[min(words, len(ends)) - 1 :], strict=False)]), ">u8")


def fingerprint_of(text: bytes, words: int) -> int:
    """A bit is 1 if it is set in over half of the shingle hashes; 0 for a text without words."""
    hashes, ones = shingle_hashes(text, words), np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, words: int) -> Column:
    """SimHash of the text's word shingles as a signed 64-bit integer. A-Z count as a-z, words lie between ASCII white space, null counts as empty."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of((t.as_py() or "").encode(), words) for t in texts], pa.int64())

    return simhash(text)


def close_pairs(prints: np.ndarray, query: np.ndarray, first: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) within `radius` bits where i is in `query` and first <= j < last for it."""
    some = last > first
    query, first, last = query[some], first[some], last[some]
    if not len(query):
        return
    full, words = ~np.uint64(0), -(-len(prints) // 64)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.packbits(np.pad(bits, ((0, 64 * words - len(prints)), (0, 0))), axis=0, bitorder="little").T.copy().view("<u8")
    masks = np.where(bits.T, full, np.uint64(0))
    counters = max(1, radius.bit_length())
    upto = np.cumsum((last - 1) // 64 - first // 64 + 1)
    begin = 0
    while begin < len(query):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + AT_ONCE, "right")))
        q, lo, hi = query[begin:end], first[begin:end], last[begin:end]
        many = (hi - 1) // 64 - lo // 64 + 1
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        q, lo, hi = np.repeat(q, many), np.repeat(lo, many), np.repeat(hi, many)
        word = lo // 64 + place
        below = np.clip(lo - 64 * word, 0, 63).astype(np.uint64)
        above = np.clip(64 * (word + 1) - hi, 0, 63).astype(np.uint64)
        out = ~((full << below) & (full >> above))  # lanes out of range or out of the radius
        # counters start so that they overflow with the first bit beyond the radius
        count = [np.full(len(q), full if (2**counters - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(counters)]
        for b in range(0, BITS, 2):
            x, y = planes[b][word] ^ masks[b][q], planes[b + 1][word] ^ masks[b + 1][q]
            carry = (count[0] & (x | y)) | (x & y)
            count[0] = count[0] ^ x ^ y
            for k in range(1, counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            out |= carry
            if b % 16 == 14:
                alive = out != full
                if alive.mean() < 0.7:
                    q, word, out, count = q[alive], word[alive], out[alive], [c[alive] for c in count]
        hits = np.unpackbits((~out).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(hits)
        yield q[row], 64 * word[row] + lane
        begin = end


def roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n members the smallest one it is linked to, directly or through others."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def bit_ranges(n: int, radius: int, block: int = BLOCK) -> list[int]:
    """Masks that deal n fingerprints into blocks of about `block` at most on average, so that each close pair shares a block under one of them."""
    for count in range(radius + 1, BITS + 1):
        shared = BITS * (count - radius) // count
        if n <= block << shared or count == radius + 5:
            break
    edges = [BITS * k // count for k in range(count + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(ranges, count - radius)]


def links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Edges (src, dst) that connect all nodes of `prints(node, print)`, distinct fingerprints, within `radius` bits of each other.

    A block of more than `block` fingerprints is dealt into tiles, and each pair of tiles is compared by itself.
    """
    masks = bit_ranges(prints.count(), radius, block)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("node", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"))
    large = keyed.groupBy("mask", "key").count().filter(F.col("count") > block)
    tiles = large.select("mask", "key", F.ceil(F.col("count") / block).cast("int").alias("tiles"))
    tiled = keyed.join(tiles, ["mask", "key"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
    cells = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "mask", "key", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "print", "node")

    def compare(rows: pa.Table) -> pa.Table:
        column = {name: rows[name].to_numpy() for name in ("mask", "key", "a", "b", "tile", "print")}
        n, at = len(rows), np.arange(len(rows))

        def ends(names: tuple[str, ...]) -> np.ndarray:
            """For each row the end of the run of rows that are equal in these columns."""
            new = np.zeros(n, bool)
            for name in names:
                new[1:] |= column[name][1:] != column[name][:-1]
            stops = np.r_[np.flatnonzero(new), n]
            return stops[np.searchsorted(stops, at, "right")]

        cell, tile = ends(("mask", "key", "a", "b")), ends(("mask", "key", "a", "b", "tile"))
        one = column["a"] == column["b"]
        pairs = close_pairs(column["print"].view(np.uint64), at, np.where(one, at + 1, tile), np.where(one, tile, cell), radius)
        root = roots(n, pairs)
        linked = np.flatnonzero(root != at)
        return pa.table({"src": rows["node"].take(pa.array(linked)), "dst": rows["node"].take(pa.array(root[linked]))})

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size < 1 << 16:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks()
            whole = np.flatnonzero(np.logical_or.reduce([np.diff(rows[c].to_numpy()) != 0 for c in ("mask", "key", "a", "b")]))
            if len(whole):  # the last cell may go on in the next batch
                yield from compare(rows.slice(0, int(whole[-1]) + 1)).to_batches()
                rows = rows.slice(int(whole[-1]) + 1)
            waiting, size = rows.to_batches(), len(rows)
        if size:
            yield from compare(pa.Table.from_batches(waiting).combine_chunks()).to_batches()

    node = dict(prints.dtypes)["node"]
    return cells.repartition("mask", "key", "a", "b").sortWithinPartitions("mask", "key", "a", "b", "tile", "print").mapInArrow(forest, f"src {node}, dst {node}")


def near_duplicates(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, `fingerprint` (16 hexadecimal digits) and `component_id`.

    Fingerprints of `words`-word shingles link when at most `radius` bits differ; component_id is the smallest
    id that links lead to. Texts without words, null among them, have fingerprint zero and link like any other.
    Rows that repeat an id count as one document; a row without id gets its fingerprint's component.
    """
    prints = store(docs.select(F.col(id_col).alias("id_"), fingerprint(F.col(text_col), words).alias("print")), "fingerprints").frame
    nodes = store(prints.groupBy("print").agg(F.min("id_").alias("node")), "fingerprint-nodes").frame
    components = connected_components(links(nodes.filter("node is not null"), radius))
    of_print = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return attach(prints, of_print, "print", "id_").select(F.col("id_").alias(id_col), hexadecimal.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of which no near duplicate has a smaller id; columns stay as they are. Rows that repeat a kept id stay."""
    found = near_duplicates(docs, words, radius, id_col, text_col)
    dropped = found.filter(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("dropped_id_")).distinct()
    return docs.alias("docs").join(dropped.alias("dropped"), F.col(f"docs.{id_col}").eqNullSafe(F.col("dropped.dropped_id_")), "left_anti")
