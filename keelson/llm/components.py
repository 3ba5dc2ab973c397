"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has two columns of node ids, read as undirected, and should be a
    stored table. Every round gives each node the smallest label beside it, then
    the label of its label, so a chain's length shrinks by half each time. All tables
    stay distributed and are stored between rounds; a node with very many links
    is split by the join and its messages are pre-aggregated. No join may broadcast: labels
    take little room in a file, but many times that in the driver's memory.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).union(
        links.select(F.col(b).alias("node"), F.col(a).alias("other"))
    )
    labels = stage(
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "labels",
    )
    while True:
        heard = both.join(labels.withColumnRenamed("node", "other").hint("merge"), "other").select("node", "component")
        beside = stage(heard.union(labels).groupBy("node").agg(F.min("component").alias("component")), "labels")
        roots = beside.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = stage(
            beside.join(roots.hint("merge"), "component").select("node", F.col("root").alias("component")), "labels"
        )
        before = labels.withColumnRenamed("component", "before")
        if jumped.join(before.hint("merge"), "node").where("component <> before").isEmpty():
            return jumped
        labels = jumped
