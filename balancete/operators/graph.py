"""Connected components of a graph held as an edge DataFrame.

Edges are rewired in turns until every node hangs on the smallest node of its component: first each node hands
its larger neighbours to its smallest one, then its smaller neighbours. The number of turns grows with the
logarithm of the component size, so long chains need few of them and there is no limit to hit. Each turn is
written to the shared folder and the one before it deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.session import store


def _hand_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to the smallest among the node and all its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.select(F.col("low").alias("node"), F.col("node").alias("larger")).join(least, "node")
    return moved.select(F.col("larger").alias("node"), F.least("node", "least").alias("low")).distinct()


def _hand_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of these."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").filter(F.col("low") != F.col("least"))
    return moved.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of undirected `edges(src, dst)`; component is the smallest node of its component.

    Edges with a null end are ignored. A node that only has an edge to itself is its own component.
    """
    e = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).filter("src is not null and dst is not null")
    now = store(e.distinct(), "components")
    alone = now.frame.filter("node = low")
    links = store(now.frame.filter("node != low"), "components")
    state = None
    while True:
        new = store(_hand_smaller(_hand_larger(links.frame)), "components")
        found = new.frame.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        links.discard()
        links = new
        if found == state:
            break
        state = found
    ends = links.frame.select("node", F.col("low").alias("component"))
    roots = links.frame.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return ends.unionByName(roots).unionByName(alone.select("node", F.col("low").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))
