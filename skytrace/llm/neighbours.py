"""Approximate nearest neighbours on robust-pruned directed graphs.

Equal vectors become one node.  Nodes are dealt to shards by hash, and each
shard gets a graph: a greedy search from the shard's centre proposes a node's
neighbours, and pruning keeps an edge only if no kept edge already leads
``ALPHA`` times closer to its end, which leaves few but diverse edges.  Nodes
enter the graph in growing batches, so that searches run as array operations
over a whole batch.  Blocks of queries then visit every shard by beam search,
and the best of all shards are ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.staging import staged

SHARD_NODES = 8_192
DEGREE = 32
BEAM = 64
ALPHA = 1.2
QUERY_BLOCK = 1_024


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the ``beam`` nearest nodes found and their distances.

    All queries advance together: each step follows the edges of every
    query's nearest node not yet visited.  A node enters a query's beam once
    at most, so a search ends however many nodes are equally far away.
    ``edges`` is padded with -1; unit vectors are compared by one minus their
    dot product."""
    count = len(queries)
    seen = np.zeros((count, len(vectors)), bool)
    seen[:, entry] = True
    found = np.full((count, beam), -1)
    away = np.full((count, beam), np.inf, np.float32)
    found[:, 0], away[:, 0] = entry, 1 - queries @ vectors[entry]
    open_ = np.zeros((count, beam), bool)
    open_[:, 0] = True
    active = np.arange(count)
    while len(active):
        nearest = np.where(open_[active], away[active], np.inf).argmin(axis=1)
        nodes = found[active, nearest]
        open_[active, nearest] = False
        new = edges[nodes]
        new_away = 1 - np.einsum("qed,qd->qe", vectors[new], queries[active])
        known = seen[active[:, None], new] | (new < 0)
        reached = np.nonzero(~known)
        seen[active[reached[0]], new[reached]] = True
        new_away[known] = np.inf
        all_found = np.hstack([found[active], new])
        all_away = np.hstack([away[active], new_away])
        all_open = np.hstack([open_[active], ~known])
        best = np.argpartition(all_away, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(all_found, best, 1)
        away[active] = np.take_along_axis(all_away, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1) & np.isfinite(away[active])
        active = active[open_[active].any(axis=1)]
    order = np.argsort(away, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, away: np.ndarray) -> np.ndarray:
    """For each node, up to ``DEGREE`` diverse edges among its candidates."""
    away = np.where((candidates < 0) | (candidates == nodes[:, None]), np.inf, away).astype(np.float32)
    # A candidate listed twice counts once.
    order = np.argsort(candidates, axis=1, kind="stable")
    ordered = np.take_along_axis(candidates, order, 1)
    again = np.zeros(candidates.shape, bool)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    away[again] = np.inf
    edges = np.full((len(nodes), DEGREE), -1)
    near = vectors[candidates]
    rows = np.arange(len(nodes))
    for place in range(DEGREE):
        pick = away.argmin(axis=1)
        usable = np.isfinite(away[rows, pick])
        if not usable.any():
            break
        chosen = candidates[rows, pick]
        edges[usable, place] = chosen[usable]
        between = 1 - np.einsum("ncd,nd->nc", near, vectors[chosen])
        away[usable[:, None] & (ALPHA * between <= away)] = np.inf
        away[rows, pick] = np.inf
    return edges


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The edges of all nodes, padded with -1, and the node to start from."""
    size = len(vectors)
    entry = int((vectors @ vectors.mean(axis=0)).argmax())
    edges = np.full((size, DEGREE), -1)
    order = np.random.default_rng(0).permutation(size)
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < size:
        batch = order[done : done + min(done, 512)]
        candidates, away = beam_search(vectors, edges, entry, vectors[batch], BEAM)
        edges[batch] = robust_prune(vectors, batch, candidates, away)
        # Edges back, merged with those the targets have.
        sources, targets = np.repeat(batch, DEGREE), edges[batch].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        by_target = np.argsort(targets, kind="stable")
        touched, starts, counts = np.unique(targets[by_target], return_index=True, return_counts=True)
        back = np.full((len(touched), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(touched)), counts), np.arange(len(targets)) - np.repeat(starts, counts)] = sources[by_target]
        merged = np.hstack([edges[touched], back])
        full = (merged >= 0).sum(axis=1) > DEGREE
        packed = np.take_along_axis(merged, np.argsort(merged < 0, axis=1, kind="stable"), 1)
        edges[touched[~full]] = packed[~full, :DEGREE]
        if full.any():
            away = 1 - np.einsum("ncd,nd->nc", vectors[merged[full]], vectors[touched[full]])
            edges[touched[full]] = robust_prune(vectors, touched[full], merged[full], away)
        done += len(batch)
    return edges, entry


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _index_shard(table: pa.Table) -> pa.Table:
    """One row: the shard's vectors, the ids of each and the graph."""
    vectors = _matrix(table.column("vector"))
    edges, entry = build_graph(_unit(vectors))
    return pa.table(
        {
            "shard": table.column("shard").slice(0, 1).cast(pa.int32()),
            "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary()),
            "entry": pa.array([entry], pa.int32()),
        }
    )


def _search_shards(k: int):
    """Per shard and block of queries: the nearest ids and exact cosines."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["ids"])
                vectors = np.frombuffer(row["vectors"]).reshape(size, -1)
                edges = np.frombuffer(row["edges"], np.int32).reshape(size, DEGREE)
                queries = np.array([q["vector"] for q in row["queries"]], np.float64)
                found, _ = beam_search(_unit(vectors), edges, row["entry"], _unit(queries), BEAM)
                norms = np.linalg.norm(vectors, axis=1)
                hits = []
                for query, vector, nodes in zip(row["queries"], queries, found):
                    nodes = nodes[nodes >= 0]
                    cosine = (vectors[nodes] * vector).sum(axis=1) / (norms[nodes] * np.sqrt((vector * vector).sum()))
                    near = [(-score, i) for node, score in zip(nodes, cosine.tolist()) for i in row["ids"][node] if i != query["id"]]
                    hits += [(query["id"], i, -score) for score, i in sorted(near)[:k]]
                columns = list(zip(*hits)) or [(), (), ()]
                types = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    return search


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared: with
    an id, and neither null, empty, zero nor with null or non-finite parts."""
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int = 5) -> DataFrame:
    """One row per shard of the output of :func:`usable_vectors`.

    Of equal vectors, a search can return the ``k + 1`` smallest ids at most
    (one may be the query's own), so the index keeps those; repeated rows
    count once."""
    same = Window.partitionBy("vector").orderBy("id")
    ranked = vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = staged(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    shards = max(1, -(-nodes.count() // SHARD_NODES))
    # Vectors of different lengths cannot share a graph.
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)) + F.size("vector") * shards
    sharded = nodes.withColumn("shard", shard.cast("int"))
    schema = "shard int, ids array<array<bigint>>, vectors binary, edges binary, entry int"
    graphs = sharded.groupBy("shard").applyInArrow(_index_shard, schema)
    return staged(graphs.withColumn("shards", F.lit(shards)), "graphs")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query, the ``k`` nearest rows other than itself: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score`` (cosine), ties to smaller ids."""
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # Hash-dealt blocks hold about QUERY_BLOCK queries each, of one length.
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    width = F.size("vector").alias("width")
    blocked = queries.distinct().groupBy(block, width).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # Every block visits all shards of its vector length.
    shards = (index.agg(F.max("shards")).first()[0] or 1)
    first = F.col("width") * shards
    visits = blocked.select("queries", F.explode(F.sequence(first, first + shards - 1)).alias("shard"))
    hits = (
        visits.repartition(max(1, blocks * shards), "shard")
        .join(index, "shard")
        .mapInArrow(_search_shards(k), "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
