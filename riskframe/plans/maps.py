"""Map jobs: tile validation, raster cells, synthetic grids and susceptibility maps.

Cells are stored clustered by tile (range-partitioned on ``tile_id`` and
sorted by row and column inside each file) rather than in one folder per
tile: the file count then follows the data volume, not the number of tiles,
and a reader selecting tiles still skips files and row groups by their
``tile_id`` statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scorecard import EXTENDED
from riskframe.operators.features import with_scenarios
from riskframe.operators.grid import grid_nodes, susceptibility_map, synthetic_layers
from riskframe.operators.zones import grid_zones
from riskframe.sources import maps, tables
from riskframe.storage import table_path, write_table

TILE_LANDMARKS = ("lo_x", "hi_x", "lo_y", "hi_y", "fault_x", "fault_y", "river_x", "road_y", "unit_m")


def checked_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.with_tile_status(tables.map_tiles(spark, data_dir))


def usable_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.valid_tiles(tables.map_tiles(spark, data_dir))


def cleaned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of valid tiles, one per cell_id, layers cleaned."""
    kept, _ = maps.cells_of_valid_tiles(tables.map_cells(spark, data_dir), tables.map_tiles(spark, data_dir))
    return maps.clean_cells(kept)


def scored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned_cells(spark, data_dir)
    return c.withColumn("score", EXTENDED.score()).withColumn("probability", EXTENDED.probability(F.col("score")))


def load_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and cell count per tile; valid tiles stored, the rest quarantined."""
    t = checked_tiles(spark, data_dir)
    write_table(t.where(F.col("status") == "valid").drop("status", "cells"), table_path(spark, data_dir, "tiles"))
    write_table(t.where(F.col("status") != "valid"), table_path(spark, data_dir, "tiles_quarantine"))
    return t.select("tile_id", "district_id", "nx", "ny", "status", "cells")


def load_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cells of valid tiles, stored clustered by tile; others quarantined."""
    kept, rejected = maps.cells_of_valid_tiles(tables.map_cells(spark, data_dir), tables.map_tiles(spark, data_dir))
    write_table(maps.clean_cells(rejected), table_path(spark, data_dir, "cells_quarantine"))
    return write_table(maps.clean_cells(kept), table_path(spark, data_dir, "cells"), cluster_by=["tile_id"], sort_by=["tile_id", "row", "col"])


def tile_grid_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of every valid tile's regular grid, row-major, ends included."""
    return grid_nodes(usable_tiles(spark, data_dir))


def _layers(spark, data_dir) -> DataFrame:
    return synthetic_layers(grid_nodes(usable_tiles(spark, data_dir), keep=TILE_LANDMARKS))


def tile_grid_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's synthetic factor layers on every tile's grid nodes."""
    return _layers(spark, data_dir)


def synthetic_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended-scorecard susceptibility of the synthetic grid layers."""
    layers = _layers(spark, data_dir)
    s = layers.withColumn("score", EXTENDED.score()).withColumn("probability", EXTENDED.probability(F.col("score")))
    return s.select("tile_id", "node", "row", "col", "x", "y", "score", "probability")


def score_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended-scorecard score and probability of every observed cell, stored by tile."""
    s = scored_cells(spark, data_dir).select("cell_id", "tile_id", "row", "col", "x", "y", "score", "probability")
    return write_table(s, table_path(spark, data_dir, "cell_scores"), cluster_by=["tile_id"], sort_by=["tile_id", "row", "col"])


def map_raster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probability array per (tile, raster row), element i at column i.

    Each group is one raster row, so the collected list is bounded by the
    tile width; rows of a tile without cells are filled with NULLs.  Of several
    cells at one position, the one with the smallest ``cell_id`` counts.
    """
    s = scored_cells(spark, data_dir).where(F.col("col").isNotNull())
    per_row = s.groupBy("tile_id", "row").agg(F.sort_array(F.collect_list(F.struct("col", "cell_id", "probability"))).alias("_cells"))
    first = F.filter("_cells", lambda c, i: (i == 0) | (F.get("_cells", i - 1)["col"] != c["col"]))
    by_col = F.map_from_entries(F.transform(first, lambda c: F.struct(c["col"], c["probability"])))
    per_row = per_row.select("tile_id", "row", by_col.alias("_by_col"))
    tiles = usable_tiles(spark, data_dir).select("tile_id", "nx", "ny")
    with_cells = tiles.join(tables.map_cells(spark, data_dir).select("tile_id").distinct(), on="tile_id", how="left_semi")
    rows = with_cells.select("tile_id", "nx", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)).alias("row"))
    j = rows.join(per_row, on=["tile_id", "row"], how="left")
    probs = F.transform(F.sequence(F.lit(0), F.col("nx") - 1), lambda i: F.col("_by_col")[i])
    return j.select("tile_id", F.col("row").cast("int").alias("row"), probs.cast("array<double>").alias("probabilities"))


def tile_susceptibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, scored cells, high-risk cells and mean/max probability per tile."""
    s = scored_cells(spark, data_dir)
    agg = s.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("probability").alias("scored"),
        F.count_if(F.col("probability") > 0.5).alias("high_cells"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )
    tiles = usable_tiles(spark, data_dir).select("tile_id", "district_id")
    return tiles.join(agg, on="tile_id").select(
        "tile_id", "district_id", "cells", "scored", "high_cells", "mean_probability", "max_probability"
    )


def top_risk_cells_per_tile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring cells of every tile, ties to the smaller cell_id.

    A ``row_number() <= k`` filter lets Spark keep only each tile's top ``k``
    per task before the shuffle, so a large tile ships few rows.
    """
    s = scored_cells(spark, data_dir).where(F.col("probability").isNotNull())
    w = Window.partitionBy("tile_id").orderBy(F.desc("score"), F.asc("cell_id"))
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("tile_id", F.col("rank").cast("int").alias("rank"), "cell_id", "row", "col", "probability")


def scenario_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every cell under every what-if scenario and its change."""
    c = cleaned_cells(spark, data_dir)
    base = c.withColumn("base_probability", EXTENDED.probability(EXTENDED.score()))
    s = with_scenarios(base, tables.scenarios(spark, data_dir))
    sources = {f: f"scn_{f}" for f in ("lithology", "rainfall", "twi", "curvature")}
    s = s.withColumn("probability", EXTENDED.probability(EXTENDED.score(sources)))
    return s.select(
        "cell_id", "scenario_id", "probability", "base_probability", (F.col("probability") - F.col("base_probability")).alias("delta")
    )


def high_risk_zones(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Connected zones of cells whose probability is above ``threshold``, for planning by area instead of by cell.

    ``zone_id`` is the smallest ``cell_id`` of the zone.  The zone of every
    high-risk cell is stored as ``cell_zones``, clustered by tile.
    """
    cells = susceptibility_map(cleaned_cells(spark, data_dir), EXTENDED, ["cell_id", "tile_id", "row", "col"])
    zones = grid_zones(cells.where(F.col("probability") > threshold))
    stored = write_table(zones, table_path(spark, data_dir, "cell_zones"), cluster_by=["tile_id"], sort_by=["tile_id", "row", "col"])
    return stored.groupBy("zone_id").agg(
        F.min("tile_id").alias("tile_id"),
        F.count(F.lit(1)).alias("cells"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )


CLASS_BREAKS = {"very_low_to": 0.2, "low_to": 0.4, "moderate_to": 0.6, "high_to": 0.8}


def tile_class_breaks(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Upper breaks of the lower four of five susceptibility classes, each meant to hold a fifth of a tile's scored cells.

    One mergeable quantile sketch per tile: a break's rank is off by at most
    ``scored / accuracy``, and a tile of any size needs little memory.
    """
    breaks = F.percentile_approx("probability", F.array(*map(F.lit, CLASS_BREAKS.values())), accuracy)
    cells = susceptibility_map(cleaned_cells(spark, data_dir), EXTENDED, ["tile_id"])
    per_tile = cells.groupBy("tile_id").agg(F.count("probability").alias("scored"), breaks.alias("b"))
    return per_tile.select("tile_id", "scored", *[F.col("b")[i].alias(name) for i, name in enumerate(CLASS_BREAKS)])
