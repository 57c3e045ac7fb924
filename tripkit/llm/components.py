"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the smallest node that each node can reach.

    `edges` has two columns of node ids; direction, repeats and loops don't
    matter. The result has the columns node and component, without the nodes that
    are their component's smallest.

    Rounds of large-star and small-star steps hang every node's neighbours on its
    smallest neighbour until only stars are left. No node's neighbours are ever
    gathered: each step is a minimum per node and a join.
    """
    first, second = edges.columns
    links = edges.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
    links = stored(links.where("node <> component").distinct(), "components")
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()) != before:
        before = state
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
        hung = both.where("component > node").join(lowest, "node").select(F.col("component").alias("node"), F.least("lowest", "node").alias("component")).distinct()
        lowest = hung.groupBy("node").agg(F.min("component").alias("lowest"))
        moved = hung.join(lowest, "node").where("component <> lowest").select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        links = stored(lowest.toDF("node", "component").union(moved).distinct(), "components")
    return links
