"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (``a`` and ``b``, of one type).

    Every round links the neighbours of each node to the smallest of them, first
    those above the node and then those below. The graph keeps its components
    and ends as stars around their smallest nodes, after rounds that grow with
    the logarithm of the longest chain.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        # A node's least neighbour is known to the node only: hand it to the neighbours above.
        above = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        low = above.groupBy("hi").agg(F.min("lo").alias("least"))
        below = above.join(low, "hi")
        links = stored(
            below.select("hi", F.col("least").alias("lo")).unionAll(below.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))).where("hi <> lo").distinct(),
            "component-links",
        )
