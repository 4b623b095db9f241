"""Connected components of a graph that doesn't fit one machine.

Each round moves every edge closer to its component's smallest node, in two
steps: neighbours above a node are tied to the least node it knows, then so are
those below it. Components end as stars around their smallest node. Rounds grow
with the logarithm of the longest path, and no step needs a node's neighbours in
one place: hot nodes are combined before the shuffle and split in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breathline.session import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node of an edge; component is its smallest reachable node.

    Edges with a null end and loops are ignored; no edges give an empty table.
    Intermediate edges go to the session's checkpoint folder.
    """
    work_root(edges.sparkSession)
    edges = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where((F.col("high") != F.col("low")) & F.col(a).isNotNull() & F.col(b).isNotNull())
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        tied = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
                .distinct())
        least = tied.groupBy("high").agg(F.min("low").alias("least"))
        edges = (tied.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"),
                                                    F.col("least").alias("low")))).alias("e"))
                 .select("e.*").where("high != low").distinct().checkpoint())
