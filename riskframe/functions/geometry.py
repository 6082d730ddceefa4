"""Planar distances used to lay factor layers over map grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_to_point(x, y, px, py, unit) -> Column:
    """Euclidean distance from ``(x, y)`` to ``(px, py)``, times ``unit``."""
    dx = _col(x) - _col(px)
    dy = _col(y) - _col(py)
    return _col(unit) * F.sqrt(dx * dx + dy * dy)


def distance_to_line(coord, at, unit) -> Column:
    """Distance to an axis-parallel line ``coord = at``, times ``unit``."""
    return _col(unit) * F.abs(_col(coord) - _col(at))
