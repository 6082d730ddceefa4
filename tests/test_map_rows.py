"""Raster rows of small tiles made up for the test."""

from riskframe.plans import maps
from riskframe.sources.schemas import MAP_CELLS, MAP_TILES


def test_cells_at_one_position(spark, scratch):
    tile = lambda tile_id, nx: (tile_id, 1, 0.0, 10.0, 0.0, 10.0, nx, 2, 0.0, 0.0, 0.0, 0.0, 1.0, None)
    cell = lambda cell_id, tile_id, col, slope: (cell_id, tile_id, 0, col, 0.0, 0.0, slope, 90.0, "granite ", 100.0, 8.0, 400.0, 300.0, 0.0)
    spark.createDataFrame([tile(1, 3), tile(2, 3), tile(3, 0)], MAP_TILES).write.parquet(f"{scratch}/map_tiles.parquet")
    cells = [cell(5, 1, 0, 60.0), cell(4, 1, 0, 10.0), cell(4, 1, 0, 10.0), cell(6, 1, 2, None), cell(7, 3, 0, 10.0)]
    spark.createDataFrame(cells, MAP_CELLS).write.parquet(f"{scratch}/map_cells.parquet")
    scores = {r.cell_id: r.probability for r in maps.scored_cells(spark, scratch).collect()}
    assert set(scores) == {4, 5, 6} and scores[4] != scores[5]
    rows = {(r.tile_id, r.row): r.probabilities for r in maps.map_raster_rows(spark, scratch).collect()}
    # The smaller cell_id counts; tiles without cells have no rows.
    assert rows == {(1, 0): [scores[4], None, scores[6]], (1, 1): [None] * 3}
