"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import store


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of each node, from undirected edges ``a``, ``b``.

    Every round, a node takes the smallest label among its neighbours, then the
    label that this label's own node has, so labels also cross long chains in
    few rounds.  Labels are stored after each round.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = store(both, "edges")
    labels = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("to"), F.col("label").alias("was"))
        over = labels.select(F.col("node").alias("to"), F.col("label").alias("next"))
        moved = store(step.join(over, "to").select("node", F.least("to", "next").alias("label"), "was"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < was").isEmpty():
            return labels
