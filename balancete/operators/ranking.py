"""Exact positions in the order of all rows, whatever their number."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.session import store

_ROW_BITS = 33  # monotonically_increasing_id: the partition above, the row in it below


def with_positions(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """`rows` with each one's place from 1 in `order`, which should be unique for the same places in each run.

    Rows are dealt to tasks by ranges of the order and sorted there; the number of rows in the ranges before gives
    each task its first place. So no task sees all rows, nor all those of one key. `rows` is read twice, once to
    find the ranges, and should be cheap to read. The result is stored in the shared folder.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    held = store(dealt, "positions").frame
    task = F.shiftright(name, _ROW_BITS)
    counts = sorted(held.groupBy(task.alias("task")).count().collect())  # one row for each task
    before = dict(zip((c["task"] for c in counts), accumulate((c["count"] for c in counts), initial=0)))
    first = rows.sparkSession.createDataFrame(list(before.items()), "task_ bigint, before_ bigint")
    placed = held.join(F.broadcast(first), task == F.col("task_"))
    row = F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.select(*[held[c] for c in rows.columns], (F.col("before_") + row + 1).alias(name))
