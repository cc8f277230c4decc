"""Distributed union-find over a table of links.

The links are contracted by alternating two steps until nothing changes. The first connects every
node's larger neighbours to its smallest neighbour, the second does the same for its smaller
neighbours. Chains shorten by about half each time, so the number of steps grows with the
logarithm of the longest chain, and no task ever needs all links of a node at once: minima are
pre-aggregated, and the joins can be split when one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _finished(links: DataFrame) -> bool:
    """True if every link leads from a node without other links to the smallest node around it."""
    ends = links.selectExpr("a AS node", "1 AS up", "0 AS root", "a < b AS wrong").unionByName(
        links.selectExpr("b AS node", "0 AS up", "1 AS root", "false AS wrong"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"), F.max("wrong").alias("wrong")
                                    ).where("up > 1 OR up = 1 AND root = 1 OR wrong").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose columns are ``a`` and ``b``.

    ``component`` is the smallest node reachable. Nodes can be of any one orderable type. Links
    with a null end and links of a node to itself say nothing and are ignored, so a node that
    has no other link is absent from the result; an empty input gives an empty result. Each step
    is written to the shared checkpoint folder, so a lost executor costs one step at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    while not _finished(links):
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
