"""The bucketed sequence helpers equal one plain window per aircraft, also
with a hot key and tiny buckets; the distributed rank equals row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrace.operators.ranking import global_rank
from skytrace.operators.sequence import with_last_marker, with_previous


def _track(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "000000" if rnd.random() < 0.4 else f"a{rnd.randrange(20):05d}"
        t = 1773500000 + 15 * rnd.randrange(2000)
        rows.append((i, key, t, rnd.choice([None, 1.0, 2.0, 3.0])))
    return spark.createDataFrame(rows, "report_id long, icao24 string, t long, alt double").select(
        "report_id", "icao24", F.timestamp_seconds("t").alias("poll_time"), "alt"
    )


def test_with_previous_matches_plain_window(spark):
    df = _track(spark)
    w = Window.partitionBy("icao24").orderBy("poll_time", "report_id")
    want = df.select("report_id", F.lag("report_id").over(w).alias("p"), F.lag("alt").over(w).alias("a"))
    for bucket in (60, 900, 86400):
        got = with_previous(df, "icao24", ["poll_time", "report_id"], ["alt"], bucket_seconds=bucket).select(
            "report_id", F.col("prev_report_id").alias("p"), F.col("prev_alt").alias("a")
        )
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_with_last_marker_matches_plain_window(spark):
    df = _track(spark).withColumn("mark", F.when(F.col("alt") == 3.0, F.struct("poll_time", "report_id")))
    w = Window.partitionBy("icao24").orderBy("poll_time", "report_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("report_id", F.max("mark").over(w).alias("m"))
    got = with_last_marker(df, "icao24", ["poll_time", "report_id"], "mark", "m", bucket_seconds=120).select("report_id", "m")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_rank_matches_row_number(spark):
    df = _track(spark, n=2000).withColumn("rate", (F.col("report_id") % 17).cast("double"))
    order = [F.col("rate").desc(), F.col("report_id").asc()]
    got = global_rank(df, order, partitions=5).select("report_id", "rank")
    want = df.select("report_id", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
