"""Geofence predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.settings import Box


def in_box(latitude: Column, longitude: Column, box: Box) -> Column:
    """True inside the box (bounds inclusive), false when any bound fails,
    NULL otherwise -- plain SQL three-valued logic, never coalesced."""
    return (
        (latitude >= F.lit(box.lat_min))
        & (latitude <= F.lit(box.lat_max))
        & (longitude >= F.lit(box.lon_min))
        & (longitude <= F.lit(box.lon_max))
    )


def _spread(value: Column) -> Column:
    """The lower 16 bits of a number, with a zero bit between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = (value.bitwiseOR(F.shiftleft(value, shift))).bitwiseAND(F.lit(mask).cast("bigint"))
    return value


def z_order(latitude: Column, longitude: Column) -> Column:
    """A position's place on a space-filling curve (Z-order) over the globe:
    positions near each other on the curve are near each other on the map.
    NULL without a position."""
    steps = [F.least(F.greatest(F.floor(part * 65536), F.lit(0)), F.lit(65535)) for part in ((longitude + 180) / 360, (latitude + 90) / 180)]
    return _spread(steps[0]).bitwiseOR(F.shiftleft(_spread(steps[1]), 1))
