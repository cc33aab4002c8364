"""The command-line runner lists the jobs, runs one and never overwrites."""

from __future__ import annotations

import pytest

from skytrace import cli


def test_jobs_are_listed():
    names = cli.jobs()
    assert {"country_traffic", "daily_batch_reports", "speed_layer_stream", "compact_archive"} <= set(names)


def test_runs_a_job_and_keeps_existing_output(spark, sf_small, tmp_path, capsys):
    cli.main(["country_traffic", "--data-dir", sf_small])
    assert "unique_flights" in capsys.readouterr().out
    out = tmp_path / "report"
    cli.main(["hourly_density", "--data-dir", sf_small, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        cli.main(["hourly_density", "--data-dir", sf_small, "--output", str(out)])
