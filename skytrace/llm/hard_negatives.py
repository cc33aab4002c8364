"""Hard negatives by a threshold join over norm-bounded indexes.

For each anchor and each of its best positives (rows of its label), the best
rows of other labels that score a little below the positive.  Scores are inner
products.

Rows are dealt to shards by hash, and the anchors stream past each shard, which
a task holds in memory once.  A shard's index lists its rows by blocks of
dimensions, those with the most weight first, and leaves out a row's last
dimensions where the norm of what is left cannot reach the threshold.  Partial
scores are added up block by block, and pairs that cannot reach the threshold
with their remaining norms are dropped on the way; the scores of the others are
exact.  Thresholds start high and are lowered for the anchors whose windows are
not full yet, down to the windows' lower ends, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.staging import staged

SHARD_ROWS = 32_768
# Anchors compared at a time, and pairs scored at a time: they bound memory.
ANCHOR_BLOCK = 128
PAIR_BLOCK = 100_000
# Below this share of pairs still in question, they are scored one by one.
FEW = 1 / 16
# Rounding of norms must not drop a pair that just reaches its threshold.
SLACK = 1 + 1e-9


def _norms_left(vectors: np.ndarray, width: int) -> np.ndarray:
    """Per vector, the norm of its parts from each block on (last: 0)."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], width), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(vectors), 1))])) * SLACK


class ShardIndex:
    """One shard's rows, ready for threshold searches.  Repeated rows count
    once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        if len(np.unique(ids)) < len(ids):
            rows = np.unique(np.column_stack([ids, labels, vectors.astype(np.int64)]), axis=0)
            ids, labels, vectors = rows[:, 0], rows[:, 1], rows[:, 2:].astype(np.float64)
        self.ids, self.labels = ids, labels
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.width = max(8, vectors.shape[1] // 8)
        self.left = _norms_left(self.vectors, self.width)
        self.given = vectors
        self.by_label = {}

    def of_label(self, label: int) -> "ShardIndex":
        """The index of the rows with this label."""
        if label not in self.by_label:
            rows = self.labels == label
            self.by_label[label] = ShardIndex(self.ids[rows], self.labels[rows], self.given[rows])
        return self.by_label[label]

    def reaching(self, anchors: np.ndarray, at_least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs ``(anchor, row, score)`` with ``score >= at_least[anchor]``."""
        anchors = anchors[:, self.order]
        left = _norms_left(anchors, self.width)
        # Blocks from a row's depth on are covered by the bound and not indexed.
        depth = (self.left * left.max(axis=0) >= at_least.min()).sum(axis=1)
        depth = np.minimum(depth, self.left.shape[1] - 1)
        rows = np.argsort(-depth, kind="stable")
        vectors, row_left = self.vectors[rows], self.left[rows]
        partial = np.zeros((len(anchors), len(rows)))
        added = 0
        for block in range(depth.max(initial=0)):
            listed = np.searchsorted(-depth[rows], -block)
            part = slice(block * self.width, (block + 1) * self.width)
            partial[:, :listed] += anchors[:, part] @ vectors[:listed, part].T
            added = block + 1
            open_ = partial[:, :listed] + left[:, added, None] * row_left[:listed, added] >= at_least[:, None]
            if np.count_nonzero(open_) < FEW * partial.size:
                break
        # What is left out of the index, or not added up yet, counts by its bound.
        reached = np.minimum(depth[rows], added)
        bound = np.take_along_axis(row_left, reached[:, None], 1)[:, 0] * left[:, reached]
        anchor, row = np.nonzero(partial + bound >= at_least[:, None])
        score = np.concatenate(
            [np.zeros(0)]
            + [
                np.einsum("pd,pd->p", anchors[anchor[i : i + PAIR_BLOCK]], vectors[row[i : i + PAIR_BLOCK]])
                for i in range(0, len(anchor), PAIR_BLOCK)
            ]
        )
        enough = score >= at_least[anchor]
        return anchor[enough], rows[row[enough]], score[enough]


def _first(groups: np.ndarray, count: int) -> np.ndarray:
    """Which of the sorted ``groups`` are among the first ``count`` of theirs."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < count


def best_positives(index: ShardIndex, ids: np.ndarray, anchors: np.ndarray, count: int) -> list[tuple]:
    """``(anchor, id, score)`` of each anchor's first ``count`` other rows in an
    index of its label; scores below zero have no window and are left out."""
    found = []
    waiting = np.arange(len(ids))
    threshold = np.linalg.norm(anchors, axis=1) * index.left[:, 0].max(initial=0) / 2
    lowest = threshold / 16
    while len(waiting):
        anchor, row, score = index.reaching(anchors[waiting], threshold[waiting])
        anchor, row_id = waiting[anchor], index.ids[row]
        full = (np.bincount(anchor[row_id != ids[anchor]], minlength=len(ids)) >= count) | (threshold <= 0)
        use = np.flatnonzero(full[anchor] & (row_id != ids[anchor]))
        use = use[np.lexsort((row_id[use], -score[use], anchor[use]))]
        use = use[_first(anchor[use], count)]
        found.append((anchor[use], row_id[use], score[use]))
        waiting = waiting[~full[waiting]]
        threshold = np.where(threshold > lowest, threshold * 0.7, 0)
    return found


def best_negatives(
    index: ShardIndex, labels: np.ndarray, anchors: np.ndarray, positives: np.ndarray, percent: int, count: int
) -> list[tuple]:
    """``(anchor, place of the positive, row, score)`` of the first ``count``
    rows of other labels per window.  ``positives`` holds each anchor's positive
    scores, padded with NaN; a window reaches from ``percent`` % of the
    positive's score up to it."""
    found = []
    waiting = np.arange(len(labels))
    worst = np.nanmin(positives, axis=1)
    for share in (*range(95, percent, -5), percent):
        threshold = worst * share / 100
        anchor, row, score = index.reaching(anchors[waiting], np.floor(threshold[waiting]))
        anchor = waiting[anchor]
        other = index.labels[row] != labels[anchor]
        anchor, row, score = anchor[other], row[other], score[other]
        order = np.lexsort((index.ids[row], -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        full = np.ones(len(labels), bool)
        hits = []
        for place in range(positives.shape[1]):
            positive = positives[anchor, place]
            inside = np.flatnonzero((score <= positive) & (100 * score >= percent * positive))
            # Rows below the threshold may be missing, so only those above it fill.
            filled = np.bincount(anchor[inside][score[inside] >= threshold[anchor[inside]]], minlength=len(labels)) >= count
            full &= filled | np.isnan(positives[:, place]) | (threshold * 100 <= percent * positives[:, place])
            inside = inside[_first(anchor[inside], count)]
            hits.append((anchor[inside], np.full(len(inside), place), row[inside], score[inside]))
        full |= share == percent
        found += [tuple(column[full[hit[0]]] for column in hit) for hit in hits]
        waiting = waiting[~full[waiting]]
        if not len(waiting):
            break
    return found


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(batch), -1)


def _past_shards(answer):
    """Batches ordered by shard, each shard's rows before its anchors:
    ``answer(index, anchors)`` per piece of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, index, held = [], None, None
        for batch in batches:
            shard, is_anchor = _column(batch, "shard"), _column(batch, "is_anchor")
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start == end:
                    continue
                if shard[start] != held:
                    rows, index, held = [], None, shard[start]
                piece = batch.slice(start, end - start)
                if not is_anchor[start]:
                    rows.append((_column(piece, "id"), _column(piece, "label"), _matrix(piece, "vector")))
                    continue
                if index is None and rows:
                    index, rows = ShardIndex(*map(np.concatenate, zip(*rows))), []
                if index is not None:
                    for at in range(0, len(piece), ANCHOR_BLOCK):
                        yield answer(index, piece.slice(at, ANCHOR_BLOCK))

    return run


def _positives(count: int):
    def answer(index: ShardIndex, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, vectors = _column(anchors, "id"), _column(anchors, "label"), _matrix(anchors, "vector")
        found = []
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            for anchor, row_id, score in best_positives(index.of_label(label), ids[own], vectors[own], count):
                found.append((ids[own][anchor], row_id, score.astype(np.int64)))
        columns = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "positive_id", "positive_score"])

    return answer


def _negatives(percent: int, count: int):
    def answer(index: ShardIndex, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids, given = _column(anchors, "id"), anchors.column("positives").to_pylist()
        scores = np.full((len(ids), max(map(len, given))), np.nan)
        positive_ids = np.zeros(scores.shape, np.int64)
        for i, positives in enumerate(given):
            scores[i, : len(positives)] = [p["positive_score"] for p in positives]
            positive_ids[i, : len(positives)] = [p["positive_id"] for p in positives]
        found = best_negatives(index, _column(anchors, "label"), _matrix(anchors, "vector"), scores, percent, count)
        anchor, place, row, score = map(np.concatenate, zip(*found))
        columns = [ids[anchor], positive_ids[anchor, place], scores[anchor, place].astype(np.int64), index.ids[row], score.astype(np.int64)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    return answer


def _searched(rows: DataFrame, anchors: DataFrame, shards: int, answer, schema: str) -> DataFrame:
    """Every anchor against all shards of vectors as long as its own."""
    first = F.size("vector") * shards
    none = F.lit(None).cast(anchors.schema["positives"].dataType)
    held = rows.select((F.pmod(F.xxhash64("id"), F.lit(shards)) + first).alias("shard"), F.lit(0).alias("is_anchor"), "id", "label", "vector", none.alias("positives"))
    passing = anchors.select(F.explode(F.sequence(first, first + shards - 1)).alias("shard"), F.lit(1).alias("is_anchor"), "id", "label", "vector", "positives")
    both = held.union(passing).repartition(shards, "shard").sortWithinPartitions("shard", "is_anchor")
    return both.mapInArrow(_past_shards(answer), schema)


def usable_rows(rows: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of the rows that take
    part: id, label and vector are given, and no component is null."""
    named = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<bigint>").alias("vector"))
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & (F.size("vector") > 0)
    return named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Per anchor and positive, the best negatives: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``rows`` come from :func:`usable_rows`; ``is_anchor`` picks the anchors by
    ``id``.  Higher scores come first, ties by smaller id.  An anchor's
    positives are its first ``positives`` other rows of the same label; a
    negative has another label and from ``percent`` to 100 % of the positive's
    score.  Repeated rows count once, vectors of different lengths are not
    compared, an anchor without positives has no row, and no rows give an empty
    result.  Scores are exact up to 2^53."""
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    anchors = rows.where(is_anchor).distinct()
    pair = "struct<positive_score: bigint, positive_id: bigint>"
    near = _searched(
        rows, anchors.withColumn("positives", F.lit(None).cast(f"array<{pair}>")), shards, _positives(positives),
        "anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_score", "positive_id")).alias("positives"))
    hits = _searched(
        rows, staged(anchors.join(lists, "id"), "positives"), shards, _negatives(percent, negatives),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
