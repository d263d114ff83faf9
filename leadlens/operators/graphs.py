"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.sources.scratch import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node but the smallest of each component.  Each
    step hangs a node's neighbours under the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars remain.  The
    number of steps grows with the logarithm of the longest chain, and no
    step gathers the neighbours of a node in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = stage(edges.where("node != component").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        raised = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"),
                                                                        F.col("low").alias("component"))
        lowest = raised.groupBy("node").agg(F.min("component").alias("low"))
        lowered = raised.join(lowest, "node").where("component != low").select("component", "low")
        edges = stage(lowered.union(lowest).distinct().toDF("node", "component"), "links")
