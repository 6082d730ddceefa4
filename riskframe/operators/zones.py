"""Zones: connected areas of raster cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.components import connected_components
from riskframe.storage import materialize


def _runs(cells: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``run``, the smallest key of the unbroken stretch of columns that a cell lies in."""
    line = Window.partitionBy(group, "row").orderBy("col")
    starts = F.col("col") - F.lag("col").over(line) <= 1
    started = F.when(F.coalesce(starts, F.lit(False)), None).otherwise(F.col("col"))
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    marked = cells.withColumn("_from", started).withColumn("_from", F.last("_from", ignorenulls=True).over(so_far))
    return marked.withColumn("run", F.min(key).over(Window.partitionBy(group, "row", "_from"))).drop("_from")


def _links(runs: DataFrame, group: str) -> DataFrame:
    """Pairs of runs that touch: cells of neighbouring rows in one column."""
    down = Window.partitionBy(group, "col").orderBy("row")
    above = F.when(F.col("row") - F.lag("row").over(down) <= 1, F.lag("run").over(down))
    return runs.select(F.col("run").alias("a"), above.alias("b")).where("a != b")


def grid_zones(cells: DataFrame, group: str = "tile_id", key: str = "cell_id") -> DataFrame:
    """Add ``zone_id``: the smallest ``key`` among the cells that a cell is connected to.

    Cells of one ``group`` are neighbours when their ``row`` and ``col`` differ
    by at most 1 in total, so corners don't connect.  Neighbours in a row are
    joined first, by a window over that row; only the touching runs of
    neighbouring rows form a graph, which is small beside the cells.
    ``key`` must be unique, positions needn't be.
    """
    runs = materialize(_runs(cells, group, key))
    zones = connected_components(_links(runs, group)).withColumnsRenamed({"node": "run", "component": "zone_id"})
    found = runs.join(zones, "run", "left")
    return found.select(*cells.columns, F.coalesce("zone_id", "run").alias("zone_id"))
