"""The nightly reports are idempotent per run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytrace.plans import nightly
from skytrace.plans.store import TableStore
from skytrace.session import run_folder
from skytrace.sources.tables import read_table


def _store(spark):
    return TableStore(spark, run_folder(spark, "test-reports"))


def test_reruns_and_order_do_not_matter(spark, sf_mid):
    objects = read_table(spark, sf_mid, "archive_objects")
    days = [dt.date(2026, 3, 14), dt.date(2026, 3, 15), dt.date(2026, 3, 16)]
    one_pass, shuffled = _store(spark), _store(spark)
    nightly.run_nightly(spark, objects, days, one_pass)
    for day in [days[2], days[0], days[1], days[0]]:
        nightly.run_nightly(spark, objects, [day], shuffled)
    for reader in (nightly.read_country_report, nightly.read_density_report):
        a, b = reader(one_pass), reader(shuffled)
        assert a.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_day_writes_nothing(spark, sf_mid):
    store = _store(spark)
    objects = read_table(spark, sf_mid, "archive_objects")
    nightly.run_nightly(spark, objects, [dt.date(2026, 3, 15)], store)
    before = nightly.read_country_report(store).count()
    run = nightly.run_nightly(spark, objects, [dt.date(2030, 1, 1)], store)
    assert run.objects == 0
    assert nightly.read_country_report(store).count() == before


def test_rows_near_midnight_stay_under_their_folder(spark, sf_mid):
    store = _store(spark)
    objects = read_table(spark, sf_mid, "archive_objects")
    nightly.run_nightly(spark, objects, [dt.date(2026, 3, 15)], store)
    report = nightly.read_country_report(store)
    assert report.where(F.col("run_date") != dt.date(2026, 3, 15)).count() == 0


def test_report_sink_reruns_leave_no_duplicates(spark, sf_mid):
    stored = nightly.report_sink(spark, sf_mid)
    assert stored.count() == stored.select("run_date", "origin_country").distinct().count()


def test_compaction_reruns_change_nothing(spark, sf_mid):
    from skytrace.plans import archive_jobs

    store = _store(spark)
    objects = read_table(spark, sf_mid, "archive_objects")
    archive_jobs.compact(objects, store)
    first = store.read("positions", archive_jobs.COMPACT_SCHEMA)
    snapshot = spark.createDataFrame(first.collect(), archive_jobs.COMPACT_SCHEMA)
    archive_jobs.compact(objects, store, day=dt.date(2026, 3, 15))
    archive_jobs.compact(objects, store)
    again = store.read("positions", archive_jobs.COMPACT_SCHEMA)
    assert snapshot.count() > 0
    assert again.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(again).count() == 0
    # Folder pruning: a day's read touches only that day's partitions.
    day = again.where(F.col("folder_date") == dt.date(2026, 3, 15))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "folder_date" in plan


def test_nightly_and_compaction_from_archive_files(spark, tmp_path):
    import json

    from skytrace.plans import archive_jobs

    vector = ["880001", "VJC101  ", "N", 1773532799, 1773532800, 105.8, 21.2, 3000.0, False,
              180.5, 90.0, -8.0, None, 3025.0, "0012", False, 0]
    # Made-up archive files: a positional poll just before midnight stored
    # in the next day's folder, a records poll and a truncated upload.
    files = {
        "node00/2026/03/15/00/flights_0005.json": json.dumps({"time": 1773532799, "states": [vector]}),
        "node01/2026/03/15/06/flights_0000.json": json.dumps(
            {"states": [{"timestamp": "2026-03-15T06:00:00+00:00", "icao24": "abc", "origin_country": "N"}]}),
        "node01/2026/03/15/07/flights_0000.json": '{"states": [["x"',
    }
    for key, body in files.items():
        path = tmp_path / "archive" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    store_root = run_folder(spark, "test-file-reports")
    run = nightly.nightly_from_files(spark, str(tmp_path / "archive"), dt.date(2026, 3, 15), store_root)
    assert (run.objects, run.unreadable) == (3, 1)
    report = {(r.analysis_date, r.origin_country): r.total_positions
              for r in nightly.read_country_report(TableStore(spark, store_root)).collect()}
    assert report == {(dt.date(2026, 3, 14), "N"): 1, (dt.date(2026, 3, 15), "N"): 1}
    compacted = run_folder(spark, "test-file-compaction")
    archive_jobs.compact_files(spark, str(tmp_path / "archive"), dt.date(2026, 3, 15), compacted)
    store = TableStore(spark, compacted)
    assert store.read("positions", archive_jobs.COMPACT_SCHEMA).count() == 2
    assert store.read("quarantine", archive_jobs.QUARANTINE_SCHEMA).count() == 1
