"""Airspace tag, descent metrics and alert on hand-written rows, including
every boundary and NULL case of the truth table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skytrace.operators import enrich

# latitude, longitude, baro_altitude, vertical_rate -> in_vietnam, is_descending, descent_rate, descent_alert
TRUTH_TABLE = [
    ((21.0, 105.0, 3000.0, -8.0), (True, True, 8.0, True)),
    ((8.5, 102.0, 500.5, -5.25), (True, True, 5.25, True)),
    ((23.5, 109.5, 3000.0, -8.0), (True, True, 8.0, True)),
    ((23.51, 105.0, 3000.0, -8.0), (False, True, 8.0, False)),
    ((21.0, 105.0, 3000.0, -5.0), (True, True, 5.0, False)),
    ((21.0, 105.0, 500.0, -8.0), (True, True, 8.0, False)),
    ((21.0, 105.0, 3000.0, 0.0), (True, False, 0.0, False)),
    ((21.0, 105.0, 3000.0, 8.0), (True, False, 0.0, False)),
    ((21.0, 105.0, 3000.0, None), (True, None, 0.0, False)),
    ((21.0, 105.0, None, -8.0), (True, True, 8.0, None)),
    ((None, 105.0, 3000.0, -8.0), (None, True, 8.0, None)),
    ((None, 50.0, 3000.0, -8.0), (False, True, 8.0, False)),
    ((None, None, None, None), (None, None, 0.0, False)),
]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, *inp) for i, (inp, _) in enumerate(TRUTH_TABLE)]
    return spark.createDataFrame(
        data, "report_id long, latitude double, longitude double, baro_altitude double, vertical_rate double"
    )


def test_truth_table(rows):
    got = {
        r.report_id: (r.in_vietnam, r.is_descending, r.descent_rate, r.descent_alert)
        for r in enrich.descent_alert(rows).collect()
    }
    for i, (_, expected) in enumerate(TRUTH_TABLE):
        assert got[i] == expected, (i, TRUTH_TABLE[i][0])


def test_alert_drops_no_rows(rows):
    assert enrich.descent_alert(rows).count() == rows.count()


def test_classify_descent_first_match_wins(spark):
    data = [
        (1, "7700", False, 21.0, 105.0, 3000.0, 0.0),   # emergency squawk
        (2, None, False, 21.0, 105.0, 3000.0, -12.0),   # alert steeper than 10 m/s
        (3, None, False, 21.0, 105.0, 400.0, -3.0),     # landing
        (4, None, True, 21.0, 105.0, 400.0, -3.0),      # on the ground: normal
        (5, None, False, 21.0, 105.0, 3000.0, -7.0),    # rapid descent
        (6, None, None, 21.0, 105.0, None, -7.0),       # NULL conditions: normal
        (7, "7600", None, None, None, None, None),      # squawk alone
    ]
    df = spark.createDataFrame(
        data,
        "report_id long, squawk string, on_ground boolean, latitude double, longitude double, "
        "baro_altitude double, vertical_rate double",
    )
    got = {r.report_id: r.category for r in enrich.classify_descent(df).collect()}
    assert got == {1: "emergency", 2: "emergency", 3: "landing", 4: "normal", 5: "rapid_descent", 6: "normal", 7: "emergency"}


def test_filter_region_is_idempotent_and_inclusive(spark):
    df = spark.createDataFrame(
        [(1, -11.0, 92.0), (2, 29.0, 141.0), (3, 29.01, 100.0), (4, None, 100.0), (5, 0.0, 91.99)],
        "report_id long, latitude double, longitude double",
    )
    once = enrich.filter_region(df)
    assert sorted(r.report_id for r in once.collect()) == [1, 2]
    assert once.subtract(enrich.filter_region(once)).count() == 0


def test_serving_rows_stamp_next_trigger(spark):
    df = spark.createDataFrame(
        [(1, "2026-03-15 05:59:45"), (2, "2026-03-15 06:00:00"), (3, "2026-03-15 06:00:15")],
        "report_id long, t string",
    ).select("report_id", F.to_timestamp("t").alias("poll_time"))
    got = {r.report_id: r.s for r in df.select("report_id", enrich.next_trigger(F.col("poll_time")).alias("s")).collect()}
    assert [got[i].strftime("%H:%M:%S") for i in (1, 2, 3)] == ["06:00:00", "06:00:30", "06:00:30"]


def test_marker_labels_round_half_to_even(spark):
    from skytrace.operators.live import map_markers
    from skytrace.settings import LiveView, utc

    as_of = utc(2026, 3, 15, 6)
    rows = [
        (1, "VJC1  ", 2.5, True, 21.0, 105.0),
        (2, None, 3.5, None, 21.0, 105.0),
        (3, "X", None, False, 21.0, 105.0),
        (4, "Y", 1.0, True, None, 105.0),
        (5, "Z", 1.0, True, float("nan"), 105.0),
    ]
    df = spark.createDataFrame(
        [(i, cs, alt, alert, lat, lon, as_of.replace(tzinfo=None)) for i, cs, alt, alert, lat, lon in rows],
        "report_id long, callsign string, altitude double, descent_alert boolean, latitude double, "
        "longitude double, processed_at timestamp",
    )
    for col, dtype in [("timestamp", "timestamp"), ("icao24", "string"), ("origin_country", "string"),
                       ("velocity", "double"), ("vertical_rate", "double"), ("in_vietnam", "boolean"),
                       ("is_descending", "boolean"), ("descent_rate", "double")]:
        df = df.withColumn(col, F.lit(None).cast(dtype))
    got = {r.report_id: (r.colour, r.label) for r in map_markers(df, LiveView(as_of=as_of)).collect()}
    assert got == {1: ("red", "VJC1   - Alt: 2m"), 2: ("blue", "N/A - Alt: 4m"), 3: ("blue", "X - Alt: 0m")}
