"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.text import stage


def _hooked(links: DataFrame, upper_only: bool) -> DataFrame:
    """Point neighbours at the smallest node next to them.

    ``links`` holds (node, other). With ``upper_only`` every larger neighbour of
    a node is re-linked to the node's smallest neighbour; otherwise the node and
    its smaller neighbours are. Only minima are aggregated, so a node with any
    number of links is combined before the shuffle, and the join back to the
    links can be split by the optimizer.
    """
    if upper_only:
        both = links.union(links.select(F.col("other"), F.col("node")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        joined = both.join(least, "node").where("other > node")
        return joined.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
    down = links.where("node > other")
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    joined = down.join(least, "node")
    across = joined.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return across.union(least.select("node", F.col("least").alias("other"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest reachable node.

    ``links`` has two columns of one orderable type; their order, repeats and
    self-links do not matter. An empty table gives an empty table. Alternates
    the two re-linking steps until every node points straight at the smallest
    one; the number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = stage(edges, "links")
    before = None
    while True:
        edges = stage(_hooked(_hooked(edges, True), False), "links")
        # Equal contents mean that every node already points at its component's smallest.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % F.lit(1 << 40))).first()
        if now == before or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        before = now
