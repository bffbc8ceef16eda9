"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.session import checkpointed


def _to_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Links the neighbours of every node to the least of them and the node itself.

    ``smaller_only`` looks at neighbours below the node and links these; otherwise all are
    looked at and those above the node linked. Rows are (node, neighbour).
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(least, "a")
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with a link; the component is its least node.

    Alternates two steps that pull neighbours to the least node they can see, until every node
    hangs directly on its component's least one. That takes about as many rounds as the
    logarithm of the longest chain, and no round gathers a node's neighbours in one place.
    Null ends and links of a node to itself are ignored.
    """
    edges = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                         .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = checkpointed(_to_least(_to_least(both, smaller_only=False), smaller_only=True))
        state = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
