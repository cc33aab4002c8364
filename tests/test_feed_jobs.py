"""Jobs that join the steps of the feed, and those that look for incidents."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from skytrace.operators import forecast, separation
from skytrace.plans import archive_jobs, batch, history, nightly, recovery, replay
from skytrace.plans.store import TableStore
from skytrace.schemas import STATE_FIELD_NAMES
from skytrace.session import run_folder
from skytrace.settings import utc
from skytrace.sources import archive
from skytrace.sources.captures import decode_states
from skytrace.sources.messages import parse_messages
from skytrace.sources.tables import read_table
from skytrace.streaming import fanout


def _rows(df):
    return sorted(map(repr, df.collect()))


def _distance(a, b):
    """By the angle between two unit vectors."""
    points = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        points.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    chord = math.dist(*points)
    return 2 * 6_371_000 * math.asin(chord / 2)


def test_conflicts_equal_all_pairs_also_at_the_pole_and_the_date_line(spark):
    pick = random.Random(5)
    places = [(10.0, 105.0, 0.2), (0.1, 179.95, 0.2), (0.1, -179.95, 0.2), (89.95, 0.0, 180.0)]
    start = utc(2026, 3, 15)
    rows, number = [], 0
    for minute in (0, 5, 11):
        for lat, lon, spread in places:
            for i in range(25):
                number += 1
                at = (min(90.0, lat + pick.uniform(-0.1, 0.1)), max(-180.0, min(180.0, lon + pick.uniform(-spread, spread))))
                rows.append((number, start + dt.timedelta(minutes=minute), f"{'aA'[i % 2]}{i % 9}", *at, pick.choice([900.0, 1000.0, 1300.0]), False))
    schema = "report_id long, poll_time timestamp, icao24 string, latitude double, longitude double, baro_altitude double, on_ground boolean"
    want = {}
    for a in rows:
        for b in rows:
            names = (a[2].lower(), b[2].lower())
            if a[1] == b[1] and names[0] < names[1] and abs(a[5] - b[5]) < 300 and _distance(a[3:5], b[3:5]) < 9300:
                want.setdefault(names, set()).add(a[1])
    found = separation.separation_conflicts(spark.createDataFrame(rows + rows[:9], schema)).collect()
    got = {}
    for row in found:
        got[row.aircraft_a, row.aircraft_b] = got.get((row.aircraft_a, row.aircraft_b), 0) + row.polls
        assert row.min_distance < 9300 and row.min_altitude_gap < 300
        assert row.encounter_end - row.encounter_start <= dt.timedelta(minutes=5)
    assert got == {names: len(polls) for names, polls in want.items()} and len(got) > 5


def test_history_holds_each_report_once_in_any_order_of_objects(spark, sf_small):
    objects = read_table(spark, sf_small, "archive_objects")
    whole, parts = (TableStore(spark, run_folder(spark, "test-history")) for _ in range(2))
    first = _rows(history.position_history(spark, sf_small, whole))
    assert _rows(history.position_history(spark, sf_small, whole)) == first
    best = {}
    for r in history.archived_reports(objects).collect():
        key = (r.icao24, r.snapshot_time, r.longitude, r.latitude)
        order = (r.last_modified, r.object_key, r.state_index)
        best[key] = max(best.get(key, order), order)
    stored = whole.read("history", history.HISTORY_SCHEMA).collect()
    assert {(r.icao24, r.snapshot_time, r.longitude, r.latitude): (r.last_modified, r.object_key, r.state_index) for r in stored} == best
    assert len(stored) == len(best) > 0
    for rest in (1, 0, 1):
        history.merge_history(objects.where(F.pmod(F.xxhash64("object_key"), F.lit(2)) == rest).unionByName(objects.limit(3)), parts)
    assert _rows(parts.read("history", history.HISTORY_SCHEMA)) == _rows(whole.read("history", history.HISTORY_SCHEMA))


def test_retries_and_replays_do_not_raise_traffic(spark, sf_small):
    messages = read_table(spark, sf_small, "live_messages")
    retried = messages.withColumn("kafka_offset", F.col("kafka_offset") + 10_000_000)
    once = history.live_reports(messages)
    assert _rows(history.live_reports(messages.unionByName(retried).unionByName(messages))) == _rows(once)
    assert history.merged_country_traffic(spark, sf_small).agg(F.sum("total_positions")).first()[0] > 0


def test_collecting_in_several_runs_gives_the_same_reports(spark, sf_small):
    store = TableStore(spark, run_folder(spark, "test-collect"))
    polls = read_table(spark, sf_small, "poll_captures")
    archive_jobs.write_raw_archive(polls.where(F.col("poll_id") % 3 == 0), store)
    reports = nightly.collect_to_report(spark, sf_small, store)
    assert reports.count() > 0
    assert _rows(reports) == _rows(nightly.collect_to_report(spark, sf_small))
    assert nightly.read_density_report(store).count() > 0


def test_archive_files_are_read_with_and_without_a_node_folder(spark, tmp_path):
    body = '{"time": 1773532800, "states": [["abc123", "X1", "Nowhere"]]}'
    for folder in ("2026/03/15/00", "node01/2026/03/15/01", "node01/2026/03/16/00"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "flights_0000.json").write_text(body)
    day = dt.date(2026, 3, 15)
    keys = {r.object_key for r in archive.read_archive_files(spark, str(tmp_path), day).collect()}
    assert keys == {"2026/03/15/00/flights_0000.json", "node01/2026/03/15/01/flights_0000.json"}
    assert archive.read_archive_files(spark, str(tmp_path)).count() == 3
    run = nightly.nightly_from_files(spark, str(tmp_path), day, run_folder(spark, "test-files"))
    assert (run.objects, run.unreadable) == (2, 0)


def test_published_messages_become_serving_rows_once(spark, sf_small):
    root = run_folder(spark, "test-hot-path")
    published = fanout.ingest_fanout(spark, sf_small, root + "/collector")
    served = fanout.collect_to_serving(spark, sf_small, root)
    columns = ["icao24", "callsign", "origin_country", "longitude", "latitude"]
    want = published.select(F.col("event_time").alias("timestamp"), *columns, F.col("baro_altitude").alias("altitude"))
    assert _rows(served.select(*want.columns)) == _rows(want)
    assert fanout.collect_to_serving(spark, sf_small, root).count() == want.count() > 0
    raw = archive_jobs.archive_write_raw(spark, sf_small)
    assert _rows(fanout.collected_objects(spark, root + "/collector").select(*raw.columns)) == _rows(raw)


def test_forecasts_beat_both_simple_guesses_and_ignore_the_future(spark, sf_mid):
    reports = read_table(spark, sf_mid, "position_reports")
    made = forecast.altitude_forecast(reports, replay.FORECAST_CUT)
    both = made.join(reports.select("report_id", "baro_altitude", "vertical_rate"), "report_id")
    climb = F.greatest(F.lit(0.0), F.col("baro_altitude") + 300 * F.coalesce("vertical_rate", F.lit(0.0)))
    errors = both.agg(*[F.avg(F.abs(guess - F.col("actual_altitude"))) for guess in (F.col("predicted_altitude"), F.col("baro_altitude"), climb)]).first()
    assert errors[0] < min(errors[1], errors[2])
    later = replay.FORECAST_CUT + dt.timedelta(hours=2)
    known = reports.where(F.col("poll_time") <= F.lit(later))
    early = forecast.altitude_forecast(known, replay.FORECAST_CUT).select("report_id", "predicted_altitude")
    assert early.count() > 0 and early.exceptAll(made.select(*early.columns)).count() == 0


def test_dashboard_refresh_stores_markers_and_panel(spark, sf_small):
    store = TableStore(spark, run_folder(spark, "test-dashboard"))
    assert batch.dashboard_refresh(spark, sf_small, store=store).count() == 1
    for table, job in (("markers", batch.map_markers), ("alert_panel", batch.top_alerts)):
        want = job(spark, sf_small)
        assert _rows(store.read(table, want.schema)) == _rows(want)


def test_topic_is_filled_from_the_archive(spark, odd_dir):
    polls = read_table(spark, odd_dir, "poll_captures")
    stored, topic = (TableStore(spark, run_folder(spark, name)) for name in ("test-archive", "test-topic"))
    archive_jobs.write_raw_archive(polls, stored)
    archive_jobs.landed_topic_write(archive_jobs.topic_messages(decode_states(polls.where("poll_id % 3 > 0"))), topic, "live")
    carried = lambda: {recovery_key(r) for r in parse_messages(topic.read("topic", archive_jobs.TOPIC_SCHEMA), keep=()).collect()}
    recovery_key = lambda row: tuple(str(row[name]) for name in STATE_FIELD_NAMES)
    before, found = carried(), recovery.recover_topic(stored, topic).collect()
    kept = archive_jobs.latest_objects(stored.read("raw", archive_jobs.RAW_SCHEMA)).select("poll_id")
    archived = decode_states(polls.join(kept, "poll_id")).collect()
    assert len(found) == sum(recovery_key(r) not in before for r in archived) > 0
    assert {recovery_key(r) for r in archived} <= carried()
    assert all(r.object_key == f"{r.event_time:%Y/%m/%d/%H/flights_%M%S.json}" and r.msg_key == json.loads(r.value)["icao24"] for r in found)
    assert recovery.recover_topic(stored, topic).count() == 0
