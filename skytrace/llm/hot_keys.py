"""Joins on keys of which a few may hold a large share of the rows.

At most ``MOST`` keys can each hold more than one row in ``MOST``.  Their
side of the join is therefore small at any size of the table and is broadcast,
so the rows of such a key stay where they are; only the rows of other keys are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.staging import staged

MOST = 1_000


def join_around(rows: DataFrame, table: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row a key.  ``hot``
    holds what ``table`` says on the keys with the most rows.  Rows with a null
    key are left out."""
    hot = F.broadcast(hot)
    rest = rows.where(F.col(key).isNotNull()).join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(table, key, "left"))


def spread_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """:func:`join_around` with the hot keys found by counting ``rows``, which
    should be a stored table."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    hot = counts.where(F.col("__rows") > rows.count() / MOST).select(key)
    return join_around(rows, table, staged(hot.join(table, key, "left"), "hot-keys"), key)
