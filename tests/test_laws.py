"""Laws that tie the reports together, checked on the stored reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from skytrace.plans import batch
from skytrace.sources.tables import read_table


def _scalar(df, expr):
    return df.agg(expr).first()[0]


def test_totals_agree(spark, odd_dir):
    rows = read_table(spark, odd_dir, "position_reports").where(F.col("icao24").isNotNull()).count()
    assert _scalar(batch.country_traffic(spark, odd_dir), F.sum("total_positions")) == rows
    assert _scalar(batch.hourly_density(spark, odd_dir), F.sum("flight_count")) == rows
    weekly = _scalar(batch.country_traffic_weekly(spark, odd_dir), F.sum("total_positions"))
    assert weekly == rows


def test_shares_sum_to_one(spark, odd_dir):
    for job, period in ((batch.market_share_daily, "analysis_date"), (batch.market_share_weekly, "week_start")):
        sums = job(spark, odd_dir).groupBy(period).agg(F.sum("share").alias("s")).collect()
        assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_approx_counts_within_tolerance(spark, sf_mid):
    exact = batch.country_traffic(spark, sf_mid)
    approx = batch.approx_country_traffic(spark, sf_mid)
    cond = (exact.analysis_date == approx.analysis_date) & exact.origin_country.eqNullSafe(approx.origin_country)
    joined = exact.join(approx.drop("total_positions"), cond, "full_outer").collect()
    assert joined
    for r in joined:
        assert r.unique_flights is not None and r.approx_aircraft is not None
        assert abs(r.approx_aircraft - r.unique_flights) <= max(2, 0.05 * r.unique_flights)


def test_dedupe_keeps_every_row(spark, odd_dir):
    dedup = batch.dedupe_reports(spark, odd_dir)
    total = read_table(spark, odd_dir, "position_reports").count()
    assert _scalar(dedup, F.sum("copies")) == total
    assert dedup.where("copies > 1").count() > 0


def test_descent_metrics_law(spark, odd_dir):
    df = batch.descent_metrics(spark, odd_dir)
    bad = df.where(
        (F.col("descent_rate") < 0)
        | ((F.col("descent_rate") > 0) != F.coalesce(F.col("is_descending"), F.lit(False)))
    )
    assert bad.count() == 0


def test_flight_sessions_cover_all_rows(spark, odd_dir):
    sessions = batch.flight_sessions(spark, odd_dir)
    rows = read_table(spark, odd_dir, "position_reports").where(F.col("icao24").isNotNull()).count()
    assert _scalar(sessions, F.sum("reports")) == rows


def test_live_statistics_law(spark, sf_mid):
    counts = batch.alert_count(spark, sf_mid).first()
    assert counts.alert_aircraft <= counts.alert_rows
    stats = batch.live_statistics(spark, sf_mid).first()
    assert stats.rows == batch.recent_flights(spark, sf_mid).count() <= 500
