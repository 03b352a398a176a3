"""Top-k and ordered-list helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows under `order`; planned as a bounded take-ordered, never a full sort."""
    return df.orderBy(*order).limit(k)
