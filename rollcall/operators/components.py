"""Connected components of a graph that is too large for one machine.

Edges are rewired in rounds until every node hangs on the smallest node of its component. In
the first half of a round each node ties its larger neighbours to its smallest one, in the
second half it ties its smaller neighbours and itself to the smallest. The number of rounds
grows with the logarithm of the longest path. Every step is an aggregation that combines
map-side and an equi-join of two stored tables, which adaptive execution can split, so a node
with millions of neighbours is neither gathered in memory nor left to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import saved


def _to_smallest(ties: DataFrame) -> DataFrame:
    """Each (``a``, ``b``) with ``least``: the smallest of ``a`` and all its ``b``."""
    smallest = saved(ties.groupBy("a").agg(F.min("b").alias("least")), "smallest")
    return ties.join(smallest, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that an edge (``a``, ``b``) ties to another one; ``root``
    is the smallest node of the component. Null ends and loops tie nothing."""
    ties = saved(edges.select("a", "b").filter("a != b").distinct(), "edges")
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _to_smallest(down)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        ties = saved(small.filter("a != b").distinct(), "edges")
        seen = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = ties.select(F.col("b").alias("node")).distinct()
    return ties.toDF("node", "root").unionByName(roots.withColumn("root", F.col("node")))
