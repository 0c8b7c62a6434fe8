"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.storage import written


def _relinked(links: DataFrame, name: str) -> DataFrame:
    """Give every neighbour of a node that node's smallest neighbour as its parent."""
    # Written before the join, so that Spark can split a node with very many links.
    least = written(links.groupBy("node").agg(F.min("other").alias("least"))
                    .withColumn("least", F.least("node", "least")), f"{name}-least")
    return links.join(least, "node")


def _only_stars(parents: DataFrame) -> bool:
    """Whether every node has a single parent, which has none itself."""
    ends = (parents.select(F.col("node").alias("end"), F.lit(1).alias("up"))
            .union(parents.select("other", F.lit(0))))
    return ends.groupBy("end").agg(F.sum("up").alias("parents"), F.count("*").alias("links")).where(
        "parents > 1 OR (parents = 1 AND links > 1)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Alternates two steps until only stars are left: first each node hands its smallest
    neighbour to the larger ones, then to the smaller ones and itself. The number of
    rounds grows with the logarithm of the longest path. Null ends and links of a node to
    itself do not count. No node's links are gathered in one place.
    """
    parents = written(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    while not _only_stars(parents):
        both = parents.union(parents.select("other", "node"))
        larger = (_relinked(both, "larger").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _relinked(written(larger, "links"), "smaller")
        parents = written(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smaller.select("node", "least")).where("node != other").distinct(), "links")
    return parents.select("node", F.col("other").alias("root")).union(
        parents.select("other", F.col("other"))).distinct()
