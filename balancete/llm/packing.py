"""Packing of tokenised documents into fixed windows by best fit, longest pieces first.

Documents longer than a window are cut into full windows first. Pieces are dealt out by a hash, so every task
packs its own share; within a task Spark sorts them by falling length, and a segment tree over the remaining
capacities finds the tightest open window for each. A task keeps only its open windows in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from balancete.llm.bpe import word_table
from balancete.llm.words import as_binary, slices

WINDOW = 4096


class OpenWindows:
    """Windows with room left, in a segment tree whose leaves are the remaining capacities."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        i = room + self.leaves
        while i:
            self.used[i] += by
            i >>= 1

    def _tightest(self, need: int) -> int:
        """The least remaining capacity of `need` or more; 0 if no open window has it."""
        i = need + self.leaves
        if not self.used[i]:
            while i > 1 and (i & 1 or not self.used[i + 1]):
                i >>= 1
            if i <= 1:
                return 0
            i += 1
            while i < self.leaves:
                i = 2 * i if self.used[2 * i] else 2 * i + 1
        return i - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece of 1 to `capacity` tokens."""
        if room := self._tightest(length):
            window = self.open[room].pop()
            self._change(room, -1)
        else:
            window, room, self.count = self.count, self.capacity, self.count + 1
        if left := room - length:
            self.open.setdefault(left, []).append(window)
            self._change(left, 1)
        return window, self.capacity - room


def token_windows(text: Column | str, path: str, capacity: int = WINDOW, end_id: int | None = None) -> Column:
    """A text's token ids, cut into pieces of `capacity` ids and a shorter last one: array<binary>, ids as `bpe.encode` has them.

    `end_id`, if given, follows each text's ids. Null and empty texts then have one piece, without it none.
    """

    @arrow_udf("array<binary>")
    def windows(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            ids, offsets = word_table(path).encode(part)
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            counts = -(-lengths // capacity)
            first = np.r_[0, np.cumsum(counts)]
            starts = np.repeat(offsets[:-1] - capacity * first[:-1], counts) + capacity * np.arange(first[-1])
            pieces = as_binary(ids.astype("<u4", copy=False).view(np.uint8), 4 * np.r_[starts, offsets[-1]]).cast(pa.binary())
            parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pieces))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.binary()))

    return windows(text)


def pieces(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = WINDOW, end_id: int | None = None) -> DataFrame:
    """One row per piece of each document: the id, `start` in its document, `length`, `doc_tokens` and the `ids` themselves."""
    cut = docs.select(F.col(id_col), token_windows(F.col(text_col), path, capacity, end_id).alias("windows"))
    before = F.when(F.size("windows") > 1, (F.size("windows") - 1) * capacity).otherwise(0)
    # the outer form, as Spark would filter on the windows before exploding and compute them twice for it
    each = cut.select(F.col(id_col), before.cast("long").alias("before"), F.try_element_at("windows", F.lit(-1)).alias("last"), F.posexplode_outer("windows").alias("place", "ids")).filter("ids is not null")
    ids = lambda column: F.shiftright(F.octet_length(column), 2).cast("long")
    return each.select(F.col(id_col), (F.col("place").cast("long") * capacity).alias("start"), ids("ids").alias("length"), (F.col("before") + ids("last")).alias("doc_tokens"), "ids")


def pack(items: DataFrame, keys: list[str], capacity: int = WINDOW, length_col: str = "length") -> DataFrame:
    """The items with `sequence_id` and `offset`: their window and their place in it, without gaps from 0.

    `keys` identify an item; they deal the items out to tasks and break ties of length, so a repeated task gives
    the same windows. Items with a null length or one outside 1..capacity raise an error. Existing columns of
    the two result names are replaced; an empty table gives an empty one.
    """
    items = items.drop("sequence_id", "offset")
    schema = T.StructType([*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        windows = OpenWindows(capacity)
        for batch in batches:
            lengths = batch.column(length_col).to_pylist()
            if bad := [x for x in lengths if x is None or not 0 < x <= capacity]:
                raise ValueError(f"length {bad[0]} doesn't fit a window of {capacity}")
            places = np.array([windows.place(x) for x in lengths], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])], names=[*batch.schema.names, "sequence_id", "offset"])

    return items.repartition(*keys).sortWithinPartitions(F.desc(length_col), *keys).mapInArrow(assign, schema)
