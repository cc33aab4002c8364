"""Encounters of two airborne aircraft closer than the separation minima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
MIN_DISTANCE = 9_300.0
MIN_ALTITUDE_GAP = 300.0

# Aircraft are compared within cubes of this many minimum distances, so that
# few aircraft lie near a border and are copied to the next cube.
CUBE = 4


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two positions in degrees, by the haversine formula."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _airborne(reports: DataFrame) -> DataFrame:
    """Distinct airborne positions, also as points in space (metres)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    known = (
        F.col("icao24").isNotNull() & F.col("baro_altitude").isNotNull() & ~F.col("on_ground")
        & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    )
    rows = reports.where(known).select(
        "poll_time", F.lower("icao24").alias("aircraft"), "latitude", "longitude", "baro_altitude"
    ).distinct()
    phi, theta = F.radians(lat), F.radians(lon)
    return rows.select(
        "*",
        (EARTH_RADIUS * F.cos(phi) * F.cos(theta)).alias("x"),
        (EARTH_RADIUS * F.cos(phi) * F.sin(theta)).alias("y"),
        (EARTH_RADIUS * F.sin(phi)).alias("z"),
    )


def separation_conflicts(
    reports: DataFrame,
    min_distance: float = MIN_DISTANCE,
    min_altitude_gap: float = MIN_ALTITUDE_GAP,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Per pair of aircraft, each run of polls at which they were closer than
    both minima, at most ``max_gap_seconds`` apart.

    Positions of one poll meet in cubes of space, which have no seam at the
    poles or the date line: one side is copied to every cube within the
    minimum distance, the other stays in its own."""
    side = CUBE * min_distance
    points = _airborne(reports)
    near, own = points, points
    for axis in ("x", "y", "z"):
        reach = F.sequence(F.floor((F.col(axis) - min_distance) / side), F.floor((F.col(axis) + min_distance) / side))
        near = near.withColumn(f"c{axis}", F.explode(reach))
        own = own.withColumn(f"c{axis}", F.floor(F.col(axis) / side))
    a, b = near.drop("x", "y", "z").alias("a"), own.drop("x", "y", "z").alias("b")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("poll_time", "cx", "cy", "cz")]
    gap = F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude"))
    distance = great_circle(*[F.col(f"{t}.{c}") for t in "ab" for c in ("latitude", "longitude")])
    pairs = a.join(b, [*same_place, F.col("a.aircraft") < F.col("b.aircraft"), gap < min_altitude_gap]).select(
        F.col("a.aircraft").alias("aircraft_a"), F.col("b.aircraft").alias("aircraft_b"), "a.poll_time",
        distance.alias("distance"), gap.alias("altitude_gap"),
    )
    pair = ["aircraft_a", "aircraft_b"]
    polls = pairs.where(F.col("distance") < min_distance).groupBy(*pair, "poll_time").agg(
        F.min("distance").alias("distance"), F.min("altitude_gap").alias("altitude_gap")
    )
    # A pair has one row per poll here, so its history is short.
    history = Window.partitionBy(*pair).orderBy("poll_time")
    silence = F.unix_micros("poll_time") - F.unix_micros(F.lag("poll_time").over(history))
    starts = polls.withColumn("start", F.when(F.coalesce(silence > max_gap_seconds * 1_000_000, F.lit(True)), F.col("poll_time")))
    return (
        starts.withColumn("encounter_start", F.max("start").over(history))
        .groupBy(*pair, "encounter_start")
        .agg(
            F.max("poll_time").alias("encounter_end"),
            F.count(F.lit(1)).alias("polls"),
            F.min("distance").alias("min_distance"),
            F.min("altitude_gap").alias("min_altitude_gap"),
        )
    )
