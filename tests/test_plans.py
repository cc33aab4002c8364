"""Physical-plan checks: batch jobs stay in the JVM, live-view reads push
their time range into the Parquet scan, reports scan only their columns."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from skytrace.operators import live
from skytrace.plans import batch, replay
from skytrace.sources.tables import read_table
from skytrace.streaming import fanout

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_")
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_no_python(spark, sf_small, name):
    plan = _plan(getattr(batch, name)(spark, sf_small))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("name", ["recent_flights", "recent_alerts", "top_alerts", "serving_scan", "map_markers"])
def test_live_view_pushes_the_time_range(spark, sf_small, name):
    view = replay.LIVE_VIEW
    if name == "recent_alerts":  # stores its rows while ranking, so its input is looked at
        df = live.current_alerts(batch._serving_near(spark, sf_small, view, view.alerts_lookback), view)
    else:
        df = getattr(batch, name)(spark, sf_small)
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(poll_time" in line and "LessThanOrEqual(poll_time" in line for line in pushed)


def test_reports_read_only_their_columns(spark, sf_small):
    plan = _plan(batch.country_traffic(spark, sf_small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<poll_time:timestamp,icao24:string,origin_country:string>"]


def test_saved_pages_are_parsed_once(spark, sf_small):
    polls = read_table(spark, sf_small, "poll_captures")
    for df in (batch.prefer_scraped_states(spark, sf_small), fanout.fanout_messages(polls)):
        assert df._jdf.queryExecution().executedPlan().toString().count("<tr") == 1
