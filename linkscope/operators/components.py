"""Connected components of a link table, by contraction.

Each round merges every node into the neighbour that comes first in a shuffled
order, or that neighbour's, and keeps the links between merged nodes. The order
is new each round, so the links shrink by a constant factor whatever the nodes'
numbers are, and a long chain takes few rounds. A node with any number of
neighbours only ever meets partial minima and joins with one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that links with another one.

    A component is named by one of its nodes.
    """
    left = stored(links.select("a", "b").where("a != b").distinct(), "component-links")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = nodes.withColumn("component", F.col("node"))
    turn = 0
    while not left.isEmpty():
        turn += 1
        place = lambda c, turn=turn: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c).alias("node"))
        both = left.union(left.select("b", "a"))
        nearest = stored(both.groupBy("a").agg(F.least(place("a"), F.min(place("b")))["node"].alias("near")), "component-nodes")
        beyond = nearest.toDF("near", "to")
        merged = stored(nearest.join(beyond, "near").select(F.col("a").alias("component"), "to"), "component-nodes")
        ends = lambda c: merged.toDF(c, f"{c}_to")
        between = left.join(ends("a"), "a").join(ends("b"), "b").where("a_to != b_to")
        left = stored(
            between.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            "component-links",
        )
        renamed = named.join(merged, "component", "left")
        named = stored(renamed.select("node", F.coalesce("to", "component").alias("component")), "components")
    return named
