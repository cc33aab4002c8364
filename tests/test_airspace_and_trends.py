"""Outlines, map order, sketches and day bitmaps against direct computations
on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import json
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytrace.functions.geo import z_order
from skytrace.functions.polygon import in_outline
from skytrace.operators import phases, tracks, trends
from skytrace.plans import aircraft_days, archive_jobs
from skytrace.plans.store import TableStore
from skytrace.schemas import TABLE_SCHEMAS
from skytrace.session import run_folder
from skytrace.settings import MONITORED_BOX, NATIONAL_OUTLINE, Box
from skytrace.sources.tables import read_table

SQUARES = (((0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)), ((4.0, 4.0), (6.0, 5.0), (5.0, 7.0)))


def _ray(x: float, y: float, rings) -> bool:
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, (*ring[1:], ring[0])):
            if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
                inside = not inside
    return inside


@pytest.mark.parametrize("rings", [NATIONAL_OUTLINE, SQUARES, (tuple((math.cos(a) * (2 + a % 2), math.sin(a) * 3) for a in range(0, 6)),)])
def test_outlines_equal_ray_casting(spark, rings):
    draw = random.Random(4)
    xs, ys = zip(*(corner for ring in rings for corner in ring))
    points = [(draw.uniform(min(xs) - 1, max(xs) + 1), draw.uniform(min(ys) - 1, max(ys) + 1)) for _ in range(20_000)]
    table = spark.createDataFrame(points, "x double, y double")
    turned = tuple((*ring[2:], *ring[:2])[::-1] for ring in rings)
    found = table.select("x", "y", in_outline(F.col("x"), F.col("y"), rings).alias("a"), in_outline(F.col("x"), F.col("y"), turned).alias("b")).collect()
    assert all(row.a == row.b == _ray(row.x, row.y, rings) for row in found)
    assert {row.a for row in found} == {True, False}


def test_points_without_a_position_and_near_corners(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (float("inf"), 1.0), (1.0, 1.0), (5.0, 5.5)]
    rows += [(x + dx, y + dy) for x, y in SQUARES[0] for dx in (-1e-6, 1e-6) for dy in (-1e-6, 1e-6)]
    found = [r[0] for r in spark.createDataFrame(rows, "x double, y double").select(in_outline(F.col("x"), F.col("y"), SQUARES)).collect()]
    assert found[:6] == [None, None, None, False, True, False]
    assert found[6:] == [_ray(x, y, SQUARES) for x, y in rows[6:]]


def test_map_order_interleaves_the_bits(spark):
    draw = random.Random(5)
    rows = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(500)] + [(90.0, 180.0), (-90.0, -180.0)]
    for row in spark.createDataFrame(rows, "lat double, lon double").select("*", z_order(F.col("lat"), F.col("lon")).alias("z")).collect():
        x, y = (min(int(part * 65536), 65535) for part in ((row.lon + 180) / 360, (row.lat + 90) / 180))
        assert row.z == sum((x >> i & 1) << 2 * i | (y >> i & 1) << 2 * i + 1 for i in range(16))


def test_regional_reads_skip_most_row_groups(spark):
    root, draw, at = run_folder(spark, "test-regional"), random.Random(6), dt.datetime(2026, 3, 15, 6)
    # Made-up snapshots of one hour, with aircraft all over the wide region.
    states = lambda: [[f"{i:06x}", "VN1", "X", 1, 1, draw.uniform(92, 141), draw.uniform(-11, 29), *[None] * 10] for i in range(150)]
    bodies = [json.dumps({"time": 1773554400, "states": states()}) for _ in range(100)]
    objects = [(f"node01/2026/03/15/06/flights_{i:04}.json", len(body), at, body) for i, body in enumerate(bodies)]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    small = {"parquet.block.size": "16384", "parquet.block.size.row.check.min": "50", "parquet.page.size.row.check.min": "50"}
    for name, value in small.items():  # as many row groups as a large archive has
        conf.set(name, value)
    try:
        archive_jobs.compact(spark.createDataFrame(objects, TABLE_SCHEMAS["archive_objects"]), TableStore(spark, root))
    finally:
        for name in small:
            conf.unset(name)
    box = Box(lat_min=20.0, lat_max=22.0, lon_min=105.0, lon_max=107.0)
    groups = touched = 0
    for path in glob.glob(f"{root}/positions/**/*.parquet", recursive=True):
        meta = pq.read_metadata(path)
        names = meta.schema.names
        for g in range(meta.num_row_groups):
            lat, lon = (meta.row_group(g).column(names.index(c)).statistics for c in ("latitude", "longitude"))
            groups += 1
            if lat.has_min_max and lon.has_min_max:
                touched += lat.max >= box.lat_min and lat.min <= box.lat_max and lon.max >= box.lon_min and lon.min <= box.lon_max
    assert groups > 20 and touched < groups / 4
    rows = archive_jobs.regional_positions(TableStore(spark, root), box)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(latitude,20.0)" in plan and rows.count() > 0


def _reports(spark, rows):
    """``(seconds after the start of 2 March, icao24, callsign)``"""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = [(i, start + dt.timedelta(seconds=s), icao, callsign) for i, (s, icao, callsign) in enumerate(rows)]
    return spark.createDataFrame(table, "report_id bigint, poll_time timestamp, icao24 string, callsign string")


def test_fleets_over_weeks_with_a_gap(spark):
    week = 7 * 86_400
    rows = [(0, "A1", "VJC1"), (0, "a2", "VJC2"), (week, "a1", "VJC9"), (week, "a3", "VJC9"), (week, "a3", None), (3 * week, "a3", "VJC9"), (3 * week, None, "VJC9")]
    found = {(r.week_start.day, r.airline): (r.kept, r.gained, r.lost) for r in trends.fleet_changes(_reports(spark, rows)).collect()}
    assert found == {(9, "VJC"): (1, 1, 1), (16, "VJC"): (0, 0, 2), (23, "VJC"): (0, 1, 0)}


def test_large_fleets_stay_within_the_stated_error(spark):
    ids = spark.range(120_000).select(F.col("id").alias("report_id"), F.hex("id").alias("icao24"), F.lit("VJC1").alias("callsign"))
    first = ids.where("report_id < 80000").withColumn("poll_time", F.lit(dt.datetime(2026, 3, 3)))
    second = ids.where("report_id >= 50000").withColumn("poll_time", F.lit(dt.datetime(2026, 3, 10)))
    row = trends.fleet_changes(first.union(second)).first()
    assert all(abs(got - want) <= 0.05 * 120_000 for got, want in zip((row.kept, row.gained, row.lost), (30_000, 40_000, 50_000)))


def test_usual_ranges_are_percentiles_of_earlier_dates(spark):
    draw = np.random.default_rng(3)
    sizes = {(day, poll): int(draw.integers(5, 40)) * (3 if day == 4 else 1) for day in range(5) for poll in range(40)}
    rows = [(day * 86_400 + 15 * poll, f"{i:x}".upper() if i % 2 else f"{i:x}", None) for (day, poll), n in sizes.items() for i in range(n)]
    found = trends.unusual_traffic(_reports(spark, rows + rows[:50])).orderBy("analysis_date").collect()
    assert [r.analysis_date.day for r in found] == [3, 4, 5, 6] and {r.hour for r in found} == {0}
    for day, row in enumerate(found, 1):
        own = [n for (d, _), n in sizes.items() if d == day]
        earlier = np.array([n for (d, _), n in sizes.items() if d < day])
        assert row.avg_aircraft == pytest.approx(np.mean(own))
        for share, value in ((0.05, row.usual_low), (0.95, row.usual_high)):
            assert (earlier < value).mean() <= share + 0.01 and (earlier <= value).mean() >= share - 0.01
    assert found[-1].status == "high"


@pytest.mark.parametrize("group", ["origin_country", "hour"])
def test_any_range_of_days_counts_each_aircraft_once(spark, odd_dir, group):
    reports = read_table(spark, odd_dir, "position_reports")
    store = TableStore(spark, run_folder(spark, "test-aircraft-days"))
    aircraft_days.store_days(reports, store, group)
    dated = reports.where("icao24 is not null").withColumn("day", F.to_date("poll_time")).withColumn("hour", F.hour("poll_time"))
    for first, last in ((None, None), (15, 15), (15, 16), (14, 15), (20, 21)):
        days = [day and dt.date(2026, 3, day) for day in (first, last)]
        chosen = dated.where(F.col("day").between(*days)) if first else dated
        want = chosen.groupBy(group).agg(F.count_distinct("icao24").alias("n"), F.count(F.lit(1)).alias("rows"))
        found = aircraft_days.traffic_between(store, group, *days)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert "position_reports" not in str(found.inputFiles())


def test_time_limits_hold_to_the_microsecond(spark):
    start = dt.datetime(2026, 3, 2)
    times = [0, 300, 600.5, 2_400.5, 4_201.0]
    rows = [(i, start + dt.timedelta(seconds=s), "a1", None, 20.0, 105.0, -9.0, 3_000.0) for i, s in enumerate(times)]
    table = spark.createDataFrame(rows, "report_id bigint, poll_time timestamp, icao24 string, callsign string, latitude double, longitude double, vertical_rate double, baro_altitude double")
    assert sorted(r.gap_seconds for r in tracks.track_gaps(table).collect()) == [300, 1800, 1800]
    assert sorted(r.reports for r in tracks.flight_sessions(table).collect()) == [1, 4]
    assert sorted(r.reports for r in tracks.descent_episodes(table).collect()) == [1, 1, 1, 2]
    assert MONITORED_BOX.lat_min < 20 and [r.pairs for r in tracks.airspace_dwell(table).collect()] == [1]


def _cheapest_phases(suggestions: list[int]) -> list[int]:
    """All assignments tried; the first of the cheapest in order."""
    cost = lambda path: sum(s not in (4, p) for s, p in zip(suggestions, path)) + 2 * sum(a != b for a, b in zip(path, path[1:]))
    return list(min(itertools.product(range(4), repeat=len(suggestions)), key=lambda path: (cost(path), path)))


def test_phases_are_the_cheapest_assignment(spark):
    draw, rows, want, report = random.Random(9), [], [], 0
    start = dt.datetime(2026, 3, 15, 6, tzinfo=dt.timezone.utc)
    for flight in range(60):
        # Reports 2 to 25 minutes apart, so that most flights span several pieces.
        at, suggestions, ids = start, [draw.choice((0, 1, 1, 2, 3, 3, 4)) for _ in range(draw.randint(1, 7))], []
        for s in suggestions:
            at += dt.timedelta(seconds=draw.choice((120, 600, 1_500, 1_800)))
            report += 1
            ids.append((report, at))
            rate = {0: -9.0, 1: 1.6, 2: draw.choice((1.5, -1.5, 0.0)), 3: -1.6, 4: draw.choice((None, float("nan")))}[s]
            rows.append((report, at, f"A{flight // 2}" if draw.random() < 0.5 else f"a{flight // 2}", s == 0, rate))
        path, low = _cheapest_phases(suggestions), 0
        for i in range(1, len(path) + 1):
            if i == len(path) or path[i] != path[low]:
                want.append((ids[low][0], f"a{flight // 2}", phases.PHASES[path[low]], ids[low][1], ids[i - 1][1], i - low))
                low = i
        start = dt.datetime(2026, 3, 15, 6, tzinfo=dt.timezone.utc) if flight % 2 else at + dt.timedelta(seconds=1_800.5)
    again = [(r[0] + 1_000, *r[1:]) for r in rows[::7]]
    table = spark.createDataFrame(rows + again + [(9_999, start, None, True, 0.0)], "report_id bigint, poll_time timestamp, icao24 string, on_ground boolean, vertical_rate double")
    found = [(*r[:3], *(t.replace(tzinfo=dt.timezone.utc) for t in r[3:5]), r[5]) for r in phases.flight_phases(table).collect()]
    assert sorted(found) == sorted(want)
    assert phases.flight_phases(table.where("false")).count() == 0
