"""Validation of raster tile definitions and cleaning of exported raster cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_name


def tile_status() -> Column:
    """``valid`` when the bounds exist and are ordered and both axes have nodes."""
    ok = (
        F.col("lo_x").isNotNull()
        & F.col("hi_x").isNotNull()
        & F.col("lo_y").isNotNull()
        & F.col("hi_y").isNotNull()
        & (F.col("hi_x") >= F.col("lo_x"))
        & (F.col("hi_y") >= F.col("lo_y"))
        & (F.col("nx") >= 1)
        & (F.col("ny") >= 1)
    )
    return F.when(ok, "valid").otherwise("invalid")


def with_tile_status(tiles: DataFrame) -> DataFrame:
    t = tiles.withColumn("status", tile_status())
    return t.withColumn(
        "cells",
        F.when(F.col("status") == "valid", F.col("nx").cast("bigint") * F.col("ny")).otherwise(F.lit(0)).cast("bigint"),
    )


def valid_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.where(tile_status() == "valid")


def clean_cells(cells: DataFrame) -> DataFrame:
    """One row per ``cell_id`` with NaN and -9999 layers as NULL and rock names canonical.

    Repeated exports are identical rows, so keeping any one per ``cell_id`` is
    exact; the de-duplicating aggregate drops copies map-side first.
    """
    layers = ("slope", "rainfall", "fault_distance", "twi", "river_distance", "road_distance", "curvature")
    distinct = cells.dropDuplicates(["cell_id"])
    cols = []
    for name in distinct.columns:
        if name in layers:
            c = F.nanvl(F.col(name), F.lit(None).cast("double"))
            cols.append(F.when(c == F.lit(-9999.0), F.lit(None).cast("double")).otherwise(c).alias(name))
        elif name == "lithology":
            cols.append(normalize_name("lithology").alias("lithology"))
        else:
            cols.append(F.col(name))
    return distinct.select(*cols)


def cells_of_valid_tiles(cells: DataFrame, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into those of valid tiles and the rest (invalid or unknown tile)."""
    good = valid_tiles(tiles).select("tile_id")
    kept = cells.join(good, on="tile_id", how="left_semi").select(*cells.columns)
    rejected = cells.join(good, on="tile_id", how="left_anti").select(*cells.columns)
    return kept, rejected
