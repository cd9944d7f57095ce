"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component (``id``, ``component``).

    ``links`` has the columns ``src`` and ``dst`` of one type, in any
    direction, with repeats and loops allowed; rows with a NULL end count for
    nothing. Nodes without a link to another node are not returned.

    The graph is contracted until no link is left. In each round every node
    joins the neighbour (or itself) that comes first in a random order drawn
    anew for the round, and the links are rewritten between the merged nodes,
    dropping loops and repeats, so a large component soon has few rows
    instead of one hot label. A fixed share of the nodes goes in each round
    on average. Walking the rounds backwards gives each node its last merged
    node; the smallest member then names the component.
    """
    both = links.where("src <> dst")
    both = both.select("src", "dst").union(both.select("dst", "src")).distinct()
    edges = saved(both, "component-links")
    merges = []
    while not edges.isEmpty():
        order = F.xxhash64("dst", F.lit(len(merges)))
        own = F.xxhash64("src", F.lit(len(merges)))
        best = edges.groupBy("src").agg(F.min(F.struct(order.alias("at"), F.col("dst").alias("to"))).alias("best"))
        merge = saved(
            best.select(F.col("src").alias("id"), F.when(F.col("best.at") < own, F.col("best.to")).otherwise(F.col("src")).alias("to")),
            "component-merges",
        )
        merges.append(merge)
        a, b = merge.toDF("src", "a"), merge.toDF("dst", "b")
        edges = saved(
            edges.join(a, "src").join(b, "dst").where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(),
            "component-links",
        )
    if not merges:
        return both.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    last = merges.pop()
    while merges:
        later = last.toDF("to", "last")
        last = merges.pop().join(later, "to", "left").select("id", F.coalesce("last", "to").alias("to"))
    last = saved(last, "component-members")
    names = last.groupBy("to").agg(F.min("id").alias("component"))
    return last.join(names, "to").select("id", "component")
