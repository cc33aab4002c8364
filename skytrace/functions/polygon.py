"""Points inside outlines, by a cell index and built-in expressions.

The outline's bounding box is cut into cells.  Most cells lie wholly inside or
outside, which settles their points by one look-up; only in a cell that an edge
crosses are edges tested, and only those at its height.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closed ring of (longitude, latitude) corners, in either direction.
Ring = tuple[tuple[float, float], ...]

CELLS = 48
# Cells reach this far over their sides, so that rounding never puts a point
# into a cell whose edges were not looked at.
MARGIN = 1e-9


def _edges(rings: tuple[Ring, ...]) -> list[tuple[float, float, float, float]]:
    """All sloping edges, lower end first, so that direction doesn't matter."""
    ends = [(a, b) for ring in rings for a, b in zip(ring, (*ring[1:], ring[0]))]
    return [(*min(a, b, key=lambda p: p[1]), *max(a, b, key=lambda p: p[1])) for a, b in ends if a[1] != b[1]]


def _touches(edge: tuple[float, float, float, float], west: float, east: float, south: float, north: float) -> bool:
    """Whether an edge meets a box."""
    x1, y1, x2, y2 = edge
    if max(x1, x2) < west or min(x1, x2) > east or y2 < south or y1 > north:
        return False
    sides = [(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x in (west, east) for y in (south, north)]
    return min(sides) <= 0 <= max(sides)


def _is_inside(x: float, y: float, edges: list) -> bool:
    right = [x1 + (x2 - x1) * (y - y1) / (y2 - y1) for x1, y1, x2, y2 in edges if y1 <= y < y2]
    return sum(x < at for at in right) % 2 == 1


@functools.lru_cache(maxsize=16)
def _index(rings: tuple[Ring, ...]) -> tuple[tuple[float, float, float, float], str, str]:
    """The grid (west, south, cell width and height), what each cell is (-1
    outside, -2 inside, else its row), and the edges of each row, both as JSON."""
    xs, ys = zip(*(corner for ring in rings for corner in ring))
    west, south = min(xs) - MARGIN, min(ys) - MARGIN
    wide, high = (max(xs) + MARGIN - west) / CELLS, (max(ys) + MARGIN - south) / CELLS
    edges = _edges(rings)
    # Level edges bound no ray, but a cell with one is a border cell all the same.
    walls = edges + [(*a, *b) for ring in rings for a, b in zip(ring, (*ring[1:], ring[0])) if a[1] == b[1]]
    cells, rows = [], []
    for row in range(CELLS):
        low, top = south + row * high - MARGIN, south + (row + 1) * high + MARGIN
        rows.append([dict(zip(("x1", "y1", "x2", "y2"), e)) for e in edges if e[1] <= top and e[3] >= low])
        for column in range(CELLS):
            left, right = west + column * wide - MARGIN, west + (column + 1) * wide + MARGIN
            if any(_touches(edge, left, right, low, top) for edge in walls):
                cells.append(row)
            else:
                cells.append(-2 if _is_inside((left + right) / 2, (low + top) / 2, edges) else -1)
    return (west, south, wide, high), json.dumps(cells), json.dumps(rows)


def in_outline(longitude: Column, latitude: Column, rings: tuple[Ring, ...]) -> Column:
    """True inside the outline, false outside, NULL when a coordinate is NULL or
    NaN.  ``rings`` are closed rings of straight edges; a ring within another one
    is a hole.  A point on an edge may be either."""
    (west, south, wide, high), cells, rows = _index(rings)
    column, row = F.floor((longitude - west) / wide), F.floor((latitude - south) / high)
    within = column.between(0, CELLS - 1) & row.between(0, CELLS - 1)
    # Both look-ups are constants: Spark parses them once, not per row.
    cell = F.get(F.from_json(F.lit(cells), "array<int>"), (row * CELLS + column).cast("int"))
    edges = F.get(F.from_json(F.lit(rows), "array<array<struct<x1: double, y1: double, x2: double, y2: double>>>"), cell)

    def crossed(edge: Column) -> Column:
        at = edge["x1"] + (edge["x2"] - edge["x1"]) * (latitude - edge["y1"]) / (edge["y2"] - edge["y1"])
        return (edge["y1"] <= latitude) & (latitude < edge["y2"]) & (longitude < at)

    tested = F.when(cell < 0, cell == -2).otherwise(F.size(F.filter(edges, crossed)) % 2 == 1)
    known = longitude.isNotNull() & latitude.isNotNull() & ~F.isnan(longitude) & ~F.isnan(latitude)
    return F.when(known, F.when(within, tested).otherwise(False))
