"""Connected components of an undirected graph given as an edge list.

Alternating large-star and small-star steps (Kiveris et al., 2014): each step links the
neighbours of a node to the smallest node among them. Long chains fold to half their
length or less per round, so the number of rounds grows with the logarithm of the graph's
size, and the loop runs until the edges no longer change. Each round is written to the
shared checkpoint folder, from which lost tasks restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; edges run from large to small."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    Edges with a null end and loops link nothing, and a node that occurs in no other edge
    is not returned.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = cut_lineage(ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return tuple(df.agg(F.count("*"), digest).first())

    now = state(links)
    while now[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        before, now = now, state(links)
        if now == before:
            break
    roots = links.select(F.col("b").alias("a"), "b")
    return links.unionByName(roots).groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
