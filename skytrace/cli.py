"""Run one job from the command line.

    spark-submit --py-files skytrace.zip skytrace/cli.py country_traffic \\
        --data-dir s3a://bucket/landed --output s3a://bucket/reports/country

or, locally, ``python -m skytrace.cli country_traffic --data-dir DIR``.  The
production jobs take their own places instead of ``--data-dir``:

    cli.py nightly_from_files --archive-root ROOT --store-root ROOT --run-date DATE
    cli.py compact_files --archive-root ROOT --store-root ROOT --day DATE
    cli.py run_from_kafka --bootstrap-servers HOST:PORT --topic NAME --root ROOT

Without ``--output`` the first rows are shown.  Jobs that keep state or
stores use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytrace.plans import archive_jobs, batch, history, nightly
from skytrace.settings import LiveView
from skytrace.streaming import fanout, safety, speed_layer, tracks, windows

MODULES = (batch, nightly, archive_jobs, speed_layer, windows, tracks, fanout, history, safety)
PRODUCTION = (nightly.nightly_from_files, archive_jobs.compact_files, speed_layer.run_from_kafka)


def jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job of the job modules, and the
    production jobs."""
    found = {fn.__name__: fn for fn in PRODUCTION}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run a skytrace job.")
    parser.add_argument("job", choices=sorted(registry))
    day = dt.date.fromisoformat
    parser.add_argument("--data-dir", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist yet)")
    parser.add_argument("--run-date", type=day, help="nightly run date (default: yesterday, UTC)")
    parser.add_argument("--first", type=day, help="first run date of a backfill")
    parser.add_argument("--last", type=day, help="last run date of a backfill")
    parser.add_argument("--day", type=day, help="archive day to compact")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="live-view instant, ISO-8601 with offset")
    for place in ("archive-root", "store-root", "root", "bootstrap-servers", "topic"):
        parser.add_argument(f"--{place}", help="see the production jobs")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in params and value is not None}
    if "run_date" in params:
        kwargs.setdefault("run_date", nightly.yesterday_utc())
    if "view" in params and args.as_of:
        kwargs["view"] = LiveView(as_of=args.as_of)
    missing = [n for n, p in params.items() if p.default is p.empty and n != "spark" and n not in kwargs]
    if missing:
        parser.error(f"{args.job} needs " + ", ".join("--" + n.replace("_", "-") for n in missing))

    spark = SparkSession.builder.appName(f"skytrace-{args.job}").getOrCreate()
    result = fn(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(result or "done")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
