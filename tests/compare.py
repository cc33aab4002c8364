"""Row-set comparison of a Spark DataFrame with DuckDB SQL over the same
Parquet tables.  Both sides are fetched as Python rows (no pandas, so
64-bit ids keep their precision), normalized and compared as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("position_reports", "live_messages", "archive_objects", "poll_captures")


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when
    they hold the same multiset of rows)."""
    want_cols, want_rows = duckdb_result(data_dir, sql)
    got_cols = spark_df.columns
    if got_cols != want_cols:
        return [f"columns differ: {got_cols} vs {want_cols}"]
    got, want = normalized(spark_df.collect()), normalized(want_rows)
    problems = []
    if sum(got.values()) != sum(want.values()):
        problems.append(f"row counts differ: spark {sum(got.values())} vs sql {sum(want.values())}")
    missing, extra = want - got, got - want
    if missing:
        problems.append(f"{sum(missing.values())} rows only in sql, e.g. {list(missing)[:3]}")
    if extra:
        problems.append(f"{sum(extra.values())} rows only in spark, e.g. {list(extra)[:3]}")
    return problems
