"""Connected components of a graph, by repeatedly pointing nodes at smaller ones.

Links are kept as rows ``(node, lower)``, each pointing from a node to a
smaller one of its component.  A round does two things:

1. every link skips ahead to the smallest node that its end points to, which
   halves long chains;
2. a node's links all move to the smallest of their ends, so links that share
   a node stay together.

The graph is settled once each node points to one node that points nowhere:
the smallest of its component.  Both steps are aggregates and equality joins,
so a component of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.storage import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"), F.count(F.lit(1)).alias("ends"))


def _skip_ahead(links: DataFrame) -> DataFrame:
    ahead = _lowest(links).select(F.col("node").alias("lower"), "lowest")
    return links.join(ahead, "lower", "left").select("node", F.coalesce("lowest", "lower").alias("lower")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    own = links.join(_lowest(links), "node")
    moved = own.select(F.inline(F.array(
        F.struct(F.col("node"), F.col("lowest").alias("lower")),
        F.struct(F.col("lower").alias("node"), F.col("lowest").alias("lower")),
    )))
    return moved.where("node > lower").distinct()


def _settled(links: DataFrame) -> bool:
    lowest = _lowest(links)
    further = links.join(lowest.select(F.col("node").alias("lower"), F.lit(True).alias("_on")), "lower", "left")
    seen = further.agg(F.count("_on").alias("on"), F.count(F.lit(1)).alias("links"), F.count_distinct("node").alias("nodes")).first()
    return seen["on"] == 0 and seen["links"] == seen["nodes"]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link and isn't that smallest node.

    Rows of ``links`` with a NULL end or equal ends link nothing.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = links.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("lower")).distinct()
    links = materialize(links)
    while not _settled(links):
        links = materialize(_gather(_skip_ahead(links)))
    return links.select("node", F.col("lower").alias("component"))
