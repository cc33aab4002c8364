"""Per-aircraft sequence steps that stay balanced under a hot key.

A plain ``Window.partitionBy("icao24")`` sends every report of one aircraft
to one task.  The feed has an address shared by many ground vehicles that
carries a large share of all rows, so these helpers split each aircraft's
sequence into time buckets:

1. the row-level window runs per ``(aircraft, bucket)`` -- the one full
   shuffle;
2. the bucket-level summary (last row, or last marker, of each bucket) is
   built with a partially aggregated ``groupBy``, one row per aircraft and
   bucket, and a window over that small table carries the summary of
   earlier buckets forward (its partitions hold at most
   ``span / bucket_seconds`` rows);
3. the carried value is joined onto the rows by ``(aircraft, bucket)``;
   the rows keep their partitioning, so only the small side moves, and a
   following step on the same buckets needs no new shuffle of the rows.

The result equals a single window over the whole sequence.

Bucket summaries pick the last row with ``max_by`` over one exact
``DECIMAL(38,0)`` ordering key (event time in microseconds, then the
tie-break id), so they run as hash aggregates; a ``max`` over a struct
would force a sort of every row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 900

# Name of the time-bucket column the helpers partition by.
BUCKET = "_seq_bucket"
_ROW = "_seq_row"
_CARRY = "_seq_carry"
_MARK = "_seq_mark"
_KEY = "_seq_key"
_KEY_TYPE = "decimal(38,0)"
# The tie-break id is shifted into [0, 2^64) and placed below the time.
_ID_OFFSET = 2**63
_TIME_SHIFT = 10**20


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds))


def _const(value: int) -> Column:
    return F.lit(str(value)).cast(_KEY_TYPE)


def ordering_key(time_col: str, tiebreak: str | None = None) -> Column:
    """One exact, orderable number for ``(time_col, tiebreak)``: the time in
    microseconds, then a 64-bit id.  Ordering by it equals ordering by the
    pair."""
    micros = F.unix_micros(F.col(time_col)).cast(_KEY_TYPE)
    if tiebreak is None:
        return micros
    shifted_id = F.col(tiebreak).cast(_KEY_TYPE) + _const(_ID_OFFSET)
    return (micros * _const(_TIME_SHIFT) + shifted_id).cast(_KEY_TYPE)


def key_time(key: Column) -> Column:
    """The timestamp packed into an :func:`ordering_key` with a tie-break."""
    return F.timestamp_micros(F.floor(key / _const(_TIME_SHIFT)).cast("long"))


def key_tiebreak(key: Column) -> Column:
    """The tie-break id packed into an :func:`ordering_key`."""
    low = F.pmod(key, _const(_TIME_SHIFT))
    return (low - _const(_ID_OFFSET)).cast("long")


def _with_bucket(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, _bucket(time_col, bucket_seconds))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str] = (),
    prefix: str = "prev_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for every column in ``order`` and ``carry``: the
    values of the previous row of the same ``key`` in ``order`` (NULL on the
    first row).  ``order`` is a timestamp and at most one tie-break column,
    and must be a total order within a key.  With ``keep_bucket`` the
    bucket column (:data:`BUCKET`) stays, so a following step on the same
    buckets reuses the partitioning."""
    if len(order) > 2:
        raise ValueError("order is a timestamp and at most one tie-break column")
    fields = list(dict.fromkeys([*order, *carry]))
    rows = _with_bucket(df, order[0], bucket_seconds)

    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c) for c in order])
    paired = rows.withColumn(_ROW, F.lag(F.struct(*[F.col(c) for c in fields])).over(in_bucket))

    last_per_bucket = (
        rows.withColumn(_KEY, ordering_key(*order))
        .groupBy(key, BUCKET)
        .agg(F.struct(*[F.max_by(c, _KEY).alias(c) for c in fields]).alias(_CARRY))
    )
    carried = last_per_bucket.select(
        key, BUCKET, F.lag(_CARRY).over(Window.partitionBy(key).orderBy(BUCKET)).alias(_CARRY)
    )
    joined = paired.join(carried, [key, BUCKET], "left")
    prev = F.coalesce(F.col(_ROW), F.col(_CARRY))
    kept = [*df.columns, *([BUCKET] if keep_bucket and BUCKET not in df.columns else [])]
    return joined.select(*kept, *[prev[c].alias(prefix + c) for c in fields])


def with_last_marker(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    marker: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``marker`` at or before each row of
    the same ``key`` in ``order``.  Markers must grow with the order (for
    example the row's own :func:`ordering_key`), so the latest is also the
    greatest; use a number or timestamp so the summary hash-aggregates.
    Rows that already carry :data:`BUCKET` keep their partitioning."""
    rows = _with_bucket(df, order[0], bucket_seconds)

    running_window = (
        Window.partitionBy(key, BUCKET)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = rows.withColumn(out, F.max(marker).over(running_window))

    marks = rows.groupBy(key, BUCKET).agg(F.max(marker).alias(_MARK))
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.select(key, BUCKET, F.max(_MARK).over(before).alias(_CARRY))

    joined = running.join(carried, [key, BUCKET], "left")
    kept = [c for c in df.columns if c != BUCKET]
    return joined.select(*kept, F.coalesce(F.col(out), F.col(_CARRY)).alias(out))
