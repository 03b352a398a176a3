"""Exact nearest vectors by inner product, in tiles.

Queries are dealt into groups and all vectors into shards, both of bounded size. Each pair of a group and a shard is
one matrix product that keeps only the best candidates of each query; these short lists are merged in a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.session import store

SHARD, GROUP = 8_192, 512
#: Lists of a query that are merged at once.
FAN_IN = 16
_LONG = np.iinfo(np.int64)


def scaled(vector: Column | str, factor: int = 256) -> Column:
    """floor(factor * x) for every component; null for vectors that are null or hold a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two integer matrices; beyond 64 bits they stop at the largest or smallest value."""
    largest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -_LONG.max, _LONG.max).astype(np.int64)


def best_of_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of a tile for each query (all, if fewer), ties to the smaller id; a query isn't its own candidate."""
    vectors = vectors.sort_by("id")
    ids, query_ids = vectors["id"].to_numpy(), queries["query_id"].to_numpy()
    if not len(ids) or not len(query_ids):
        found = [np.zeros(0, np.int64)] * 3
    else:
        scores = inner_products(*(np.stack(v.to_numpy(zero_copy_only=False)) for v in (queries["asked"], vectors["vector"])))
        # one more than asked for, as the query itself may be among them; equal scores at the edge all stay until the sort
        edge = np.partition(scores, max(0, len(ids) - k - 1), axis=1)[:, max(0, len(ids) - k - 1)]
        row, column = np.nonzero(scores >= edge[:, None])
        other = ids[column] != query_ids[row]
        row, column = row[other], column[other]
        order = np.lexsort((column, -scores[row, column], row))
        row, column = row[order], column[order]
        first = np.searchsorted(row, row, "left")
        top = np.arange(len(row)) - first < k
        found = [query_ids[row[top]], ids[column[top]], scores[row[top], column[top]]]
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.int64())})


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", shard: int = SHARD, group: int = GROUP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best vectors for each row that `is_query` selects.

    `vector_col` holds integers, as `scaled` gives them. Rows whose vector or id is null take no part, vectors meet
    only others of their own length, and equal scores go to the smaller id. Repeated rows count as one.
    """
    used = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    used = store(used.filter("id is not null and vector is not null").dropDuplicates(["id"]), "search-vectors").frame
    rows, asked = used.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = -(-rows // shard) or 1, -(-asked // group) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = used.filter("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("asked"), F.size("vector").alias("dimensions"), place(groups).alias("query_group"), everywhere(shards).alias("shard"))
    candidates = used.select("id", "vector", F.size("vector").alias("dimensions"), place(shards).alias("shard"), everywhere(groups).alias("query_group"))
    tile = ["dimensions", "query_group", "shard"]

    def search(key: tuple, q: pa.Table, v: pa.Table) -> pa.Table:
        found = best_of_tile(q, v, k)
        return found.append_column("shard", pa.array(np.full(len(found), key[2].as_py(), np.int32)))

    best = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(search, "query_id long, vec_id long, score long, shard int")
    lists = best.select("query_id", "shard", F.struct((-F.col("score")).alias("worse"), "vec_id", "score").alias("hit"))
    while True:
        shards = -(-shards // FAN_IN)
        merged = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(F.slice(F.array_sort(F.collect_list("hit")), 1, k).alias("hits"))
        if shards <= 1:
            break
        lists = merged.select("query_id", "shard", F.explode("hits").alias("hit"))
    ranked = merged.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
