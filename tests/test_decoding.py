"""Decoding of captured payloads, archived objects and live messages on
made-up inputs, plus the encode/parse round trip on the stored reports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skytrace.operators.ingest import encode_messages
from skytrace.sources import archive, captures
from skytrace.sources.messages import parse_messages, with_event_time
from skytrace.sources.tables import read_table

GOOD = ["880001", "VJC101  ", "NATION_1", 1704153599, 1704153600, 105.8, 21.2, 3000.0, False,
        180.5, 90.0, -8.0, [4, 9], 3025.0, "0012", False, 0]


def _polls(spark, payloads, status=200):
    rows = [(i, "api", dt.datetime(2024, 1, 2, 0, 0, i), status, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "poll_id long, collector string, fetched_at timestamp, http_status int, payload string, html string"
    )


def test_state_vectors_kept_and_typed(spark):
    # Made-up payload: good, null, 16-slot, 18-slot and badly typed vectors.
    bad_types = ["880009", 5, "N", 1.5, "12", "x", 2, 3, "true", 1, 1, 1, "[1]", 1, 7, 1, 2.5]
    payload = json.dumps({"time": 1704153600, "states": [GOOD, None, GOOD[:16], GOOD + ["extra"], bad_types]})
    polls = _polls(spark, [payload])
    kept = captures.drop_short_states(polls).orderBy("state_index").collect()
    assert [(r.state_index, r.slots) for r in kept] == [(0, 17), (3, 18), (4, 17)]
    decoded = {r.state_index: r for r in captures.decode_states(polls).collect()}
    first = decoded[0]
    assert (first.icao24, first.callsign, first.time_position, first.sensors, first.squawk) == (
        "880001", "VJC101", 1704153599, [4, 9], "0012")
    assert first.snapshot_time == dt.datetime(2024, 1, 2, 0, 0, 0)
    assert decoded[3].icao24 == "880001"
    odd = decoded[4]
    # Values of the wrong JSON type give NULL, numbers in text fields too.
    assert odd.callsign is None
    assert (odd.time_position, odd.last_contact, odd.longitude, odd.on_ground, odd.sensors) == (None, None, None, None, None)
    assert odd.position_source is None and odd.latitude == 2.0


def test_empty_and_failed_polls(spark):
    # Made-up payloads: empty, null and missing states, a non-object, a
    # null vector, a truncated body and one good poll.
    payloads = ['{"time": 1, "states": []}', '{"time": 1, "states": null}', '{"time": 1}', "[1, 2]",
                '{"time": 1, "states": [null]}', '{"time": 1, "sta', json.dumps({"time": 1, "states": [GOOD]})]
    polls = _polls(spark, payloads)
    kept = {r.poll_id: r.n_states for r in captures.drop_empty_polls(polls).collect()}
    assert kept == {4: 1, 6: 1}
    failed = _polls(spark, [json.dumps({"time": 1, "states": [GOOD]})], status=429)
    assert captures.drop_empty_polls(failed).count() == 0


def _objects(spark, bodies):
    rows = [(key, len(body.encode()), dt.datetime(2026, 3, 15, 0, 0, 5), body) for key, body in bodies]
    return spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp, body string")


def test_archive_envelopes(spark):
    record = {"timestamp": "2026-03-14T23:59:59", "icao24": "abc123", "callsign": " X ", "origin_country": "N",
              "longitude": 105.0, "latitude": 21.0, "baro_altitude": 100.0}
    # Made-up archive objects: both envelopes, a 3-slot vector, bad bodies.
    objects = _objects(spark, [
        ("node00/2026/03/15/00/flights_0000.json", json.dumps({"time": 1773532799, "states": [GOOD, ["a", "b", "c"], None]})),
        ("node01/2026/03/15/00/flights_0001.json", json.dumps({"states": [record, {"icao24": None}]})),
        ("node01/2026/03/15/00/flights_0002.json", '{"states": [["x"'),
        ("node01/2026/03/15/01/flights_0003.json", '{"time": 5, "states": null}'),
        ("node01/2026/03/16/01/flights_0004.json", '{"states": []}'),
    ])
    scan = {r.object_key[-9:-5]: (r.readable, r.envelope, r.poll_time, r.states_count)
            for r in archive.archive_day_scan(objects, dt.date(2026, 3, 15)).collect()}
    assert scan == {"0000": (True, "positional", 1773532799, 3), "0001": (True, "records", None, 2),
                    "0002": (False, None, None, None), "0003": (True, "positional", 5, None)}
    flat = archive.flatten_snapshots(objects).orderBy("object_key", "state_index").collect()
    assert [(r.state_index, r.icao24, r.longitude, r.callsign) for r in flat] == [
        (0, "880001", 105.8, "VJC101  "), (1, "a", None, "b"), (0, "abc123", 105.0, " X ")]
    assert flat[2].timestamp == dt.datetime(2026, 3, 14, 23, 59, 59)
    assert [r.object_key for r in archive.archive_quarantine(objects).collect()] == [
        "node01/2026/03/15/00/flights_0002.json"]
    manifest = {(r.folder_date, r.folder_hour): r.objects for r in archive.archive_manifest(objects).collect()}
    assert manifest[(dt.date(2026, 3, 15), 0)] == 3


def test_messages_parse_and_event_time(spark):
    # Made-up messages, including a deliberately truncated one.
    values = ['{"timestamp": "2026-03-15T06:00:00+00:00", "icao24": "abc", "velocity": 1}',
              '{"timestamp": "2026-03-15T06:00:00", "icao24": "abc", "velocity": "fast"}',
              '{"timestamp": "2026-03-15T06:00:00.5", "icao24": "abc"}',
              '{"timestamp": "garbage"', '{"icao24": "only"}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    rows = {r.kafka_offset: r for r in with_event_time(parse_messages(df)).collect()}
    assert rows[0].event_time == rows[1].event_time == dt.datetime(2026, 3, 15, 6, 0, 0)
    assert rows[2].event_time == dt.datetime(2026, 3, 15, 6, 0, 0, 500000)
    assert rows[1].velocity is None and rows[0].velocity == 1.0
    assert rows[3].icao24 is None and rows[3].event_time is None
    assert rows[4].icao24 == "only" and rows[4].event_time is None


def test_encode_then_parse_gives_back_the_reports(spark, sf_mid):
    reports = read_table(spark, sf_mid, "position_reports")
    encoded = encode_messages(reports).withColumnRenamed("report_id", "kafka_offset").withColumn("kafka_partition", F.lit(0))
    parsed = with_event_time(parse_messages(encoded)).withColumnRenamed("kafka_offset", "report_id")
    fields = [c for c in reports.columns if c not in ("report_id", "poll_time")]
    back = parsed.select("report_id", F.col("event_time").alias("poll_time"), *fields)
    original = reports.select("report_id", "poll_time", *fields)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    sample = json.loads(encoded.first().value)
    assert len(sample) == 18 and sample["timestamp"].endswith("+00:00")


def test_archive_files_by_day(spark, tmp_path):
    # Made-up archive files in the <node>/YYYY/MM/DD/HH layout.
    for key, body in [
        ("node00/2026/03/15/00/flights_0000.json", json.dumps({"time": 1773532800, "states": [GOOD]})),
        ("node01/2026/03/15/23/flights_5959.json", '{"states": [{"icao24": "abc", "timestamp": "2026-03-15T23:59:59"}]}'),
        ("node01/2026/03/16/00/flights_0001.json", '{"states": []}'),
    ]:
        path = tmp_path / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    day = archive.read_archive_files(spark, str(tmp_path), dt.date(2026, 3, 15))
    assert sorted(r.object_key for r in day.collect()) == [
        "node00/2026/03/15/00/flights_0000.json", "node01/2026/03/15/23/flights_5959.json"]
    assert archive.flatten_snapshots(day).count() == 2
    assert archive.read_archive_files(spark, str(tmp_path), dt.date(2026, 3, 17)).count() == 0


def test_record_envelopes_parse_back_to_the_decoded_states(spark, sf_mid):
    from skytrace.plans.archive_jobs import record_envelopes
    from skytrace.schemas import STATE_FIELD_NAMES

    polls = read_table(spark, sf_mid, "poll_captures")
    envelopes = record_envelopes(polls).select(
        F.concat(F.lit("n/"), F.col("object_key")).alias("object_key"),
        F.lit(0).cast("long").alias("size_bytes"), F.col("fetched_at").alias("last_modified"), "body", "poll_id",
    )
    decoded = archive.decode_archive(envelopes.drop("poll_id")).join(
        envelopes.select("object_key", "poll_id"), "object_key"
    )
    back = decoded.select("poll_id", "state_index", F.col("snapshot_time").alias("timestamp"), *STATE_FIELD_NAMES)
    want = captures.decode_states(polls).select("poll_id", "state_index", "timestamp", *STATE_FIELD_NAMES)
    assert want.count() > 0
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
