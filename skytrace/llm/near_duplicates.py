"""Near-duplicate documents by HyperMinHash.

1. Every text becomes its set of five-word shingles.  The set's hashes fall
   into 256 buckets; a bucket's register keeps its smallest hash as a count
   of leading zeros and ten mantissa bits.  Empty buckets borrow the register
   of another bucket in a fixed random order, so short texts have full
   sketches as well.
2. Registers are cut into bands.  Sets that agree on a band join one family;
   a band of seven registers makes pairs at the threshold meet with a
   probability above 0.999.
3. Within a family, the share of equal registers, corrected for chance
   collisions, estimates the Jaccard similarity.  Pairs whose estimate is
   well below the threshold are passed over; the others are confirmed on the
   full sets, unless already connected.
4. Links make components; each component's smallest ``doc_id`` stands for it.

Equal sets are one node of the graph, so copies cost nothing after the first
step.  A large family is cut into blocks by hash, and each pair of blocks is
one unit of work, which bounds a task's memory without losing a pair.  Copies
of one text are never brought together: one of them is read again for the full
sets, and the others get their component where they are.  Nodes are 64-bit set
hashes: two different sets out of six billion are expected to share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.graph import connected_components
from skytrace.llm.hot_keys import spread_join
from skytrace.llm.staging import staged
from skytrace.llm.words import mix, shingle_set

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 7
BANDS = BUCKETS // BAND_ROWS
# Shingles of one block of a family: 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 2_000
# Standard deviations of the estimate by which a pair may fall short.
SLACK = 4.5

_BOUNDS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
_DONORS = np.array([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)])
_BAND_FACTORS = np.random.default_rng(0).integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 256 HyperMinHash registers of a non-empty sorted set of hashes."""
    starts = np.searchsorted(hashes, _BOUNDS)
    filled = starts < np.append(starts[1:], len(hashes))
    rest = hashes[starts[filled]] << np.uint64(BUCKET_BITS)
    mantissa, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    bits = np.clip((mantissa * 2 - 1) * (1 << MANTISSA_BITS), 0, (1 << MANTISSA_BITS) - 1)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = (zeros << MANTISSA_BITS) + bits.astype(np.int64)
    if not filled.all():
        donors = _DONORS[~filled]
        out[~filled] = out[donors[np.arange(len(donors)), filled[donors].argmax(axis=1)]]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    rows = sketch[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def chance_levels(sizes: np.ndarray) -> np.ndarray:
    """Per set, the square-root weights whose products give the chance that
    registers of unrelated sets collide: equal leading zeros, equal mantissa."""
    zeros = np.arange(1, 64)
    load = np.maximum(np.asarray(sizes, float) / BUCKETS, 1.0)[:, None]
    level = (1 - 0.5**zeros) ** load - (1 - 0.5 ** (zeros - 1.0)) ** load
    return level / np.sqrt(1 << MANTISSA_BITS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, bands = [], [], []
        for text in batch.column("text").to_pylist():
            hashes = shingle_set(text)
            sizes.append(len(hashes))
            nodes.append(int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())))) if len(hashes) else None)
            bands.append(band_keys(registers(hashes)) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "bands"],
        )


class _Links:
    """Union-find over the sets of one unit of work."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Confirmed links that connect the sets: a spanning forest of all pairs
    with ``100 * intersection >= percent * union``.  ``side`` tells two blocks
    apart; when both occur, only pairs across them count."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    levels = chance_levels(sizes)
    want = percent / 100
    least = want - SLACK * np.sqrt(want * (1 - want) / BUCKETS) if len(sets) > 2 else 0.0
    across = side.min() != side.max()
    candidates = []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        ratio = np.minimum(sizes[i], sizes[others]) * 100 >= percent * np.maximum(sizes[i], sizes[others])
        others = others[ratio & (side[others] != side[i])] if across else others[ratio]
        if not len(others):
            continue
        chance = levels[others] @ levels[i]
        estimate = ((sketches[others] == sketches[i]).mean(axis=1) - chance) / (1 - chance)
        # Sets below 200 shingles share few registers' worth of evidence.
        near = (estimate >= least) | (np.minimum(sizes[others], sizes[i]) < 200) & (estimate >= least - 0.2)
        candidates.append(np.stack([np.full(near.sum(), i), others[near], estimate[near] * 1e6]).astype(np.int64))
    if not candidates:
        return
    pairs = np.concatenate(candidates, axis=1)
    links = _Links(len(sets))
    for i, j, _ in pairs[:, np.argsort(-pairs[2], kind="stable")].T.tolist():
        a, b = links.find(i), links.find(j)
        if a == b:
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            links.parent[b] = a
            yield i, j


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = [shingle_set(text) for text in table.column("text").to_pylist()]
        side = np.array(table.column("block").to_pylist())
        found = list(linked_pairs(sets, side, percent)) if len(sets) > 1 else []
        return pa.table(
            {
                "a": pa.array([nodes[i] for i, _ in found], pa.int64()),
                "b": pa.array([nodes[j] for _, j in found], pa.int64()),
            }
        )

    return confirm


def text_key(text: Column) -> Column:
    """A 128-bit digest that stands for a text in joins."""
    return F.unhex(F.md5(text.cast("binary")))


def keyed_rows(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as two columns, whole rows (``row``) and ``text_key``, so that
    none of its column names can clash in joins."""
    return docs.select(F.struct("*").alias("row"), text_key(F.col(text)).alias("text_key"))


def copy_key(doc_id: Column) -> Column:
    """Tells the copies of one text apart, null ids included."""
    return F.xxhash64(doc_id)


def _components(keyed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` of every shingle set that is linked to another one."""
    banded = sketches.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    meetings = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    families = staged(connected_components(meetings), "families")

    copy = F.struct("text_key", copy_key(F.col("doc_id")).alias("copy"))
    sets = sketches.groupBy("node").agg(F.min(copy).alias("text"), F.max("n_shingles").alias("n_shingles"))
    members = families.join(sets, "node").select("root", "node", "n_shingles", "text.*")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_SETS)).alias("blocks")
    )
    placed = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # One copy of each set's text; rows repeated with their id are dropped last.
    copies = keyed.select("text", "text_key", copy_key(F.col("doc_id")).alias("copy"))
    found = copies.join(placed, ["text_key", "copy"]).dropDuplicates(["text_key", "copy"])
    units = found.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))).select(
        "root", "node", "text", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    links = units.groupBy("root", "low", "high").applyInArrow(_confirm(percent), "a bigint, b bigint")
    return connected_components(links)


def duplicate_classes(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles`` and
    ``component``, the same for all linked shingle sets and null for texts that
    are null or without words."""
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), text_key(F.col(text)).alias("text_key")
    )
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key binary, n_shingles bigint, node bigint, bands array<bigint>"
    sketches = staged(keyed.mapInArrow(_sketches, schema), "sketches")
    worded = sketches.where("node IS NOT NULL")
    components = staged(_components(keyed, worded, percent), "components")
    rows = sketches.select("doc_id", "text_key", "n_shingles", "node")
    classes = spread_join(rows, components, "node").select(*rows.columns, F.coalesce("root", "node").alias("component"))
    wordless = rows.where("node IS NULL").withColumn("component", F.col("node"))
    return staged(classes.unionByName(wordless).drop("node"), "classes")


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id among all documents linked to it, directly or through others)
    and ``kept`` (whether it is that document).

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``percent`` / 100.  Null texts and texts without words have no
    shingles and stand alone.  Repeated rows share their component; a null id
    never names a component that has another id, and is never ``kept``."""
    classes = duplicate_classes(docs, percent, doc_id, text).drop("text_key")
    worded = classes.where("component IS NOT NULL")
    names = worded.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = classes.where("component IS NULL").withColumn("component_id", F.col("doc_id"))
    named = spread_join(worded, names, "component").unionByName(alone)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return named.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id,
    null ids last.  Rows without words are all kept.  Other columns may have any
    name."""
    classes = duplicate_classes(docs, percent, doc_id, text).where("component IS NOT NULL")
    # Order: rows with an id first, then by id, then by text.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    winners = classes.groupBy("component").agg(first).select("first.text_key", copy_key(F.col("first.doc_id")).alias("copy"))
    rows = keyed_rows(docs, text).withColumn("copy", copy_key(F.col("row")[doc_id]))
    kept = rows.join(winners, ["text_key", "copy"], "left_semi").dropDuplicates(["text_key", "copy"])
    has_words = F.coalesce(F.col("row")[text].cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.unionByName(rows.where(~has_words)).select("row.*")
