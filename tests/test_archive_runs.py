"""Runs that write archives and the topic add to earlier runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytrace.operators.ranking import global_rank
from skytrace.plans import archive_jobs
from skytrace.plans.store import TableStore
from skytrace.session import run_folder
from skytrace.sources import captures
from skytrace.sources.tables import read_table


def test_two_runs_keep_both_and_a_rerun_adds_nothing(spark, sf_small):
    polls = read_table(spark, sf_small, "poll_captures")
    parts = [polls.where(F.col("poll_id") % 2 == i) for i in (0, 1)]
    once, twice = (TableStore(spark, run_folder(spark, "test-archive")) for _ in range(2))

    def write(part, store):
        archive_jobs.write_raw_archive(part, store)
        archive_jobs.write_record_archive(part, store)
        messages = archive_jobs.topic_messages(captures.decode_states(part))
        archive_jobs.landed_topic_write(messages, store, archive_jobs.run_label(part))

    write(polls, once)
    for part in (*parts, parts[0]):
        write(part, twice)
    for table, schema in (("raw", archive_jobs.RAW_SCHEMA), ("records", archive_jobs.RECORDS_SCHEMA)):
        rows = [archive_jobs.latest_objects(s.read(table, schema)).select("object_key", "poll_id", "body") for s in (once, twice)]
        assert rows[0].count() > 0
        assert rows[0].exceptAll(rows[1]).count() == 0 and rows[1].exceptAll(rows[0]).count() == 0
    topics = [s.read("topic", archive_jobs.TOPIC_SCHEMA).drop("run") for s in (once, twice)]
    assert topics[0].count() == captures.decode_states(polls).count() > 0
    assert topics[0].exceptAll(topics[1]).count() == 0 and topics[1].exceptAll(topics[0]).count() == 0


def test_a_day_is_replaced_as_a_whole(spark):
    store = TableStore(spark, run_folder(spark, "test-day"))
    schema = "folder_date date, folder_hour int, v int"
    first, second = dt.date(2026, 3, 14), dt.date(2026, 3, 15)
    rows = spark.createDataFrame([(first, 1, 1), (second, 1, 2), (second, 2, 3)], schema)
    store.replace_folder(rows, "t", partition_by=["folder_date", "folder_hour"])
    store.replace_folder(spark.createDataFrame([(second, 2, 9)], schema), "t", "folder_date", second, ["folder_hour"])
    assert sorted(r.v for r in store.read("t", rows.schema).collect()) == [1, 9]


def test_ranks_of_wide_rows_with_many_ties(spark):
    rows = spark.range(0, 60_000, 1, 16).select(
        "id", (F.xxhash64("id") % 50).alias("rate"), F.repeat(F.col("id").cast("string"), 20).alias("note")
    )
    ranked = global_rank(rows, [F.desc("rate"), F.asc("id")], partitions=8).select("id", "rate", "rank").toPandas()
    ranked = ranked.sort_values(["rate", "id"], ascending=[False, True])
    assert ranked["rank"].tolist() == list(range(1, 60_001))
