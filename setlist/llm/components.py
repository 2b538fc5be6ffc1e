"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.session import shared_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star operation over links ``(a, b)`` with ``a > b``.

    Large-star links each node's larger neighbours, small-star the node and its
    smaller neighbours, to the least node around it. The least neighbour is a
    grouped minimum, which combines before the shuffle, so no neighbour list is
    ever gathered.
    """
    around = links.select("a", "b")
    if large:
        around = around.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the least node it can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, self
    links and nulls don't matter. Returns ``node, component`` for each node that
    has a link to another one. Links never leave the executors: each round
    writes its links to the shared checkpoint folder, and the rounds end once
    every node points at a node that points nowhere.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        if not ends.agg(F.max((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0]:
            break
        edges = _star(_star(edges, large=True), large=False).checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
