"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): root is its component's least node.

    Nodes may be of any type that orders, structs included.  Two steps
    alternate: every node hands its least neighbour first to its greater and
    then to its smaller neighbours, until all links point at a root.  The
    number of rounds grows with the logarithm of the longest chain, each round
    is two aggregations and two joins, and no neighbourhood is gathered in one
    task.
    """
    now = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                      .distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before:
            roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)
        before = mark
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        outward = (both.join(least, "hi").filter("lo > hi")
                   .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())
        least = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        # A node's other smaller neighbours move to the least one; the node itself keeps only that link.
        inward = outward.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter("hi != lo")
        now = materialize(inward.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")
