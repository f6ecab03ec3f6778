"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    follows labels one step further, so long chains shrink by half. All
    state is in tables: nothing is gathered in one task or on the driver but
    the number of labels that changed. Loops and repeated edges do no harm.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.node == near.a, "left").select("node", "component", F.least("component", "near").alias("next"))
        hooked = stored(hooked, "labels")
        parents = hooked.select(F.col("node").alias("parent"), F.col("next").alias("top"))
        jumped = stored(hooked.join(parents, hooked.next == parents.parent, "left").select("node", F.least("next", "top").alias("component"), (F.col("component") != F.least("next", "top")).alias("moved")), "labels")
        labels = jumped.select("node", "component")
        if not jumped.where("moved").limit(1).count():
            return labels
