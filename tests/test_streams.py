"""Streams equal their batch counterparts, across several micro-batches and
a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from skytrace.schemas import LIVE_MESSAGES
from skytrace.session import run_folder
from skytrace.sources.tables import read_table
from skytrace.streaming import speed_layer, tracks


def _arrivals(spark, sf_mid):
    """The landed topic as one file per topic partition, each arriving before
    the next run of a stream: broker times go back hours between files."""
    staging = run_folder(spark, "test-stream-input")
    msgs = read_table(spark, sf_mid, "live_messages")

    def arrive():
        for partition in [r[0] for r in msgs.select("kafka_partition").distinct().orderBy(F.desc("kafka_partition")).collect()]:
            part = msgs.where(F.col("kafka_partition") == partition).coalesce(1)
            part.write.mode("append").parquet(os.path.join(staging, "live_messages.parquet"))
            yield

    return staging, msgs, arrive()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_positions_stream_equals_batch(spark, sf_mid):
    msgs = read_table(spark, sf_mid, "live_messages")
    streamed = tracks.latest_positions_stream(spark, sf_mid)
    batch = tracks.latest_positions(msgs)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_serving_sink_restart_adds_nothing(spark, sf_small):
    root = run_folder(spark, "test-serving-sink")
    stored = speed_layer.serving_sink(spark, sf_small, root)
    assert stored.count() == read_table(spark, sf_small, "position_reports").count()
    assert stored.select("report_id").distinct().count() == stored.count()
    # The rows came in at least two micro-batches, the earlier half first.
    batches = sorted(os.listdir(os.path.join(root, "serving", "checkpoint", "commits")))
    assert {"0", "1"} <= set(batches)


def test_quarantine_splits_corrupt_messages(spark, sf_mid):
    side = speed_layer.corrupt_message_quarantine(spark, sf_mid)
    msgs = read_table(spark, sf_mid, "live_messages").distinct()
    cut = [r for r in msgs.select("kafka_partition", "kafka_offset", "value").collect() if not _is_object(r.value)]
    assert {(r.kafka_partition, r.kafka_offset) for r in side.collect()} == {(r.kafka_partition, r.kafka_offset) for r in cut} != set()


def _is_object(text):
    import json

    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_real_time_path_without_replays_is_one_stage(spark, sf_small):
    from skytrace.sources.tables import stream_table

    rows = speed_layer.serving_stream(stream_table(spark, sf_small, "live_messages"), deduplicate=False)
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.explain()
    plan = out.getvalue()
    assert "Exchange" not in plan and "StateStore" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_altitude_stream_equals_batch_window_in_one_batch(spark, sf_mid):
    from pyspark.sql import Window

    from skytrace.sources.messages import distinct_messages, parse_messages, with_event_time

    streamed = tracks.altitude_delta_stream(spark, sf_mid)
    msgs = read_table(spark, sf_mid, "live_messages")
    rows = with_event_time(parse_messages(distinct_messages(msgs), keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    rows = rows.where("icao24 IS NOT NULL AND event_time IS NOT NULL AND baro_altitude IS NOT NULL")
    w = Window.partitionBy("icao24").orderBy("event_time", "kafka_ts", "kafka_partition", "kafka_offset")
    prev_t, prev_a = F.lag("event_time").over(w), F.lag("baro_altitude").over(w)
    paired = rows.select("kafka_partition", "kafka_offset", "icao24", "event_time", prev_t.alias("prev_event_time"),
                         prev_a.alias("prev_alt"), "baro_altitude")
    secs = F.floor((F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / 1_000_000)
    usable = (secs > 0) & (secs <= 300)
    delta = F.when(usable, F.col("baro_altitude") - F.col("prev_alt"))
    want = paired.select("kafka_partition", "kafka_offset", "icao24", "event_time", "prev_event_time",
                         secs.cast("long").alias("seconds"), delta.alias("altitude_delta"),
                         F.when(usable, delta / secs).alias("altitude_rate"))
    assert streamed.count() == want.count() > 0
    assert streamed.exceptAll(want).count() == 0 and want.exceptAll(streamed).count() == 0


def _messages(spark, folder, rows):
    """Land made-up messages ``(offset, seconds after six, seconds late,
    fields)`` as one file, which makes one micro-batch."""
    six = dt.datetime(2026, 3, 15, 6, tzinfo=dt.timezone.utc)
    landed = []
    for offset, second, late, fields in rows:
        at = six + dt.timedelta(seconds=second)
        landed.append((0, offset, at + dt.timedelta(seconds=late), None, json.dumps({"timestamp": at.isoformat(), **fields})))
    spark.createDataFrame(landed, LIVE_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/live_messages.parquet")
