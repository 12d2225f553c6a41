"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _state(edges: DataFrame) -> tuple:
    """Number of links and the sum of their hashes, which change with any link."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, labelled by its smallest node.

    Alternates two steps that keep the graph connected and shrink it to stars:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  The number of rounds grows with the logarithm of
    the longest chain.  Each round is written out, so a lost executor costs
    one round, and hubs are met by partial aggregation and split joins.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "links",
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.distinct(), "large-star")
        small = large.join(_nearest(large), "a")
        ends = F.array("a", "b")
        edges = cut_lineage(
            small.select(F.explode(ends).alias("a"), F.col("low").alias("b")).where("a <> b").distinct(), "small-star"
        )
        state = _state(edges)
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
