"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.session import checkpoint_root


def _lows(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    lows = _lows(both).withColumn("low", F.least("at", "low")).checkpoint()
    return both.where("b > a").join(lows, F.col("a") == F.col("at")).selectExpr("b as a", "low as b")


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lows = _lows(links).checkpoint()
    moved = links.join(lows, F.col("a") == F.col("at")).selectExpr("b as a", "low as b")
    return moved.union(lows.selectExpr("at as a", "low as b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b``) the smallest node it is connected to.

    Two steps alternate until nothing changes, and turn every component into a
    star around its smallest node; the number of rounds grows with the
    logarithm of the longest path. The smallest neighbours are stored before each
    join, which lets Spark split the rows of a node with many neighbours, and
    every round is stored in the checkpoint folder. Returns ``node`` and ``root``; a node
    linked only to itself is its own root. Edges hold no null.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    links, before = edges.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a > b").distinct(), None
    while True:
        links = _link_smaller(_link_larger(links).checkpoint()).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.selectExpr("a as node").union(edges.selectExpr("b as node")).distinct()
    return (nodes.join(links, F.col("node") == F.col("a"), "left")
            .select("node", F.coalesce("b", "node").alias("root")))
