"""Connected components of links, by contracting each node into a neighbour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildstock.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (a, b): two nodes have the
    same component, one of them, if links connect them.

    In each round a node joins the node with the lowest hash among itself and
    its neighbours, and links inside a merged node vanish. Stars and cliques are
    done after one or two rounds; in long chains about a third of the nodes is
    left after each.
    """
    steps, links, rank = [], links.select("a", "b"), F.xxhash64
    while not steps or not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), "b").union(links.select("b", "a"))
        best = F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("node"))).alias("near")
        own = F.struct(rank(F.col("node")).alias("rank"), "node")
        joined = store(ends.groupBy("node").agg(best).select("node", F.least(own, "near")["node"].alias("parent")), "joined-nodes")
        steps.append(joined)
        side = lambda x: joined.select(F.col("node").alias(x), F.col("parent").alias(f"in_{x}"))
        moved = links.join(side("a"), "a").join(side("b"), "b").filter("in_a != in_b")
        links = store(moved.select(F.least("in_a", "in_b").alias("a"), F.greatest("in_a", "in_b").alias("b")).distinct(), "links-left")

    def through(later: DataFrame, earlier: DataFrame) -> DataFrame:
        following = later.select(F.col("node").alias("parent"), F.col("parent").alias("end"))
        return earlier.join(following, "parent", "left").select("node", F.coalesce("end", "parent").alias("parent"))

    return reduce(through, reversed(steps)).withColumnRenamed("parent", "component")
