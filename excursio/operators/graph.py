"""Connected components of a graph, labelled in rounds that grow with the logarithm of its longest chain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

def link_components(links: DataFrame, cut_lineage: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Label the nodes of ``links`` (columns ``src`` and ``dst``) with the smallest node they reach.

    Returns ``node`` and ``component_id``.  Links to null are ignored; a node linked only with itself
    is its own component.  Each round hangs every node's larger neighbours below its smallest one and
    then its smaller neighbours too, until each component is a star around its smallest node.
    ``cut_lineage`` stores each round's links: the next round uses them several times, and a later failure
    does not repeat earlier rounds.
    """
    pairs = links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"),
                         (F.col("src").isNotNull() & F.col("dst").isNotNull()).alias("_both")).filter("_both").drop("_both")
    pairs = cut_lineage(pairs.distinct())
    edges, before = pairs.filter("u != v"), None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(hung.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                                          F.col("m").alias("v")).unionByName(lowest.withColumnRenamed("m", "v")).distinct())
    labelled = edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(labelled, "node", "left").select("node", F.coalesce("component_id", "node").alias("component_id"))


def connected_components(memberships: DataFrame, group: str, member: str,
                         cut_lineage: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Label every member with the smallest member id of its component.

    Two members are linked when they share a group: each member is linked with its group's smallest.
    """
    pairs = memberships.select(F.col(group).alias("_g"), F.col(member).alias("src")).dropna()
    hubs = pairs.groupBy("_g").agg(F.min("src").alias("dst"))
    return (link_components(pairs.join(hubs, "_g").select("src", "dst"), cut_lineage)
            .withColumnRenamed("node", member))
