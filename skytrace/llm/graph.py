"""Connected components of an undirected graph held as a DataFrame.

Alternating star operations: every node hands its larger neighbours, then
its smaller ones, to the smallest node it knows.  The edges become stars
around each component's smallest node after a logarithmic number of rounds.
Nodes and edges never leave the executors; each round is staged on shared
storage.  Nodes with very many neighbours are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.hot_keys import MOST, join_around
from skytrace.llm.staging import staged


def _with_lowest(edges: DataFrame, node: str, other: str, count: int) -> DataFrame:
    """``edges``, ``count`` in number, with ``m``: the smallest neighbour of ``node``."""
    lowest = edges.groupBy(node).agg(F.min(other).alias("m"), F.count(F.lit(1)).alias("n"))
    hot = lowest.where(F.col("n") > count / MOST)
    return join_around(edges, lowest.drop("n"), hot.drop("n"), node)


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    joined = _with_lowest(both, "u", "v", 2 * count).where("v > u")
    return joined.select(F.col("v").alias("a"), F.least("u", "m").alias("b")).distinct()


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    # The edge to the smallest neighbour stays; the others move on to it.
    ends = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
    return _with_lowest(edges, "a", "b", count).select(ends.alias("a"), F.col("m").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge; ``root`` is the smallest
    node of its component.  ``edges`` has two BIGINT columns ``a`` and ``b``;
    self-loops and repeated edges are allowed."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "components")
    before = _state(edges)
    while before[0]:
        stars = staged(_large_star(edges, before[0]), "components")
        edges = staged(_small_star(stars, stars.count()), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
