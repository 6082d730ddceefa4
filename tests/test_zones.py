"""Zones equal a flood fill, however the cells lie."""

import random

import pytest

from riskframe.operators.components import connected_components
from riskframe.operators.zones import grid_zones


def flood_fill(cells):
    """Smallest id reachable from each cell, by walking over the cells one by one."""
    at = {}
    for cell_id, tile, row, col in cells:
        at.setdefault((tile, row, col), []).append(cell_id)
    zone = {}
    for place in sorted(at, key=lambda p: min(at[p])):
        found, todo = [], [place]
        while todo:
            here = todo.pop()
            if here not in at or at[here][0] in zone:
                continue
            found += at[here]
            zone.update(dict.fromkeys(at[here]))
            t, r, c = here
            todo += [(t, r + 1, c), (t, r - 1, c), (t, r, c + 1), (t, r, c - 1)]
        zone.update(dict.fromkeys(found, min(found, default=None)))
    return zone


def spiral(n):
    """Cells of one winding path with a gap of one cell between its turns."""
    row, col, dr, dc = 0, 0, 0, 1
    path = {(0, 0)}
    free = lambda r, c: 0 <= r < n and 0 <= c < n and (r, c) not in path
    turns = 0
    while turns < 2:
        ahead, beyond = (row + dr, col + dc), (row + 2 * dr, col + 2 * dc)
        if free(*ahead) and beyond not in path:
            row, col = ahead
            path.add(ahead)
            turns = 0
        else:
            dr, dc = dc, -dr
            turns += 1
    return path


@pytest.mark.parametrize("shape", ["spiral", "corners", "scattered"])
def test_zones_equal_flood_fill(spark, shape):
    rng = random.Random(5)
    if shape == "spiral":
        places = [(1, r, c) for r, c in spiral(31)]
    elif shape == "corners":
        places = [(t, i, i + j) for t in (1, 2) for i in range(12) for j in (0, 4)] + [(1, 0, 1)]
    else:
        places = [(t, r, c) for t in (1, 2) for r in range(25) for c in range(25) if rng.random() < 0.6] + [(1, 3, 3), (1, 3, 3)]
    ids = rng.sample(range(10_000), len(places))
    cells = [(i, *p) for i, p in zip(ids, places)]
    df = spark.createDataFrame(cells, "cell_id long, tile_id long, row int, col int")
    expected = flood_fill(cells)
    assert shape != "spiral" or len(set(expected.values())) == 1
    assert {r.cell_id: r.zone_id for r in grid_zones(df).collect()} == expected


def test_components_cross_long_chains(spark):
    order = random.Random(3).sample(range(1000), 1000)
    chain = list(zip(order, order[1:])) + [(2000, 2001), (2002, 2001), (7, 7), (None, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 1000)}, 2001: 2000, 2002: 2000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
