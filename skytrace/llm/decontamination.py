"""Benchmark questions found in documents, re-parameterised ones included.

A text becomes a template: numbers, units after numbers, and names (words with
a capital inside a sentence) turn into typed placeholders, consecutive names
into one; punctuation and case are dropped.  Windows of eight template tokens
are joined by hash with those of the benchmark, and so are windows of eight
plain words, which do not depend on where sentences start.  Windows that keep
their distance, up to a few words put in or left out, are one occurrence of an
item.  It counts when it covers half of the item, or a long run of it, and its
slots are consistent: each value of the item stands for one value of the
document, and the other way round, as when a question is copied with other
numbers or names.  A long run of the item's own words counts whatever its
slots.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.near_duplicates import keyed_rows, text_key
from skytrace.llm.staging import staged
from skytrace.llm.words import mix

WINDOW = 8
# Items with fewer tokens than a window are compared with lines of fewer words
# than this; names of several words are one token.
SHORT = 4 * WINDOW
COVERAGE = 0.5
# Literal words an occurrence needs, unless its slot values are equal as well.
LITERALS = 6
# Tokens by which the parts of one occurrence may be shifted against each other.
REACH = WINDOW
# Words in a row that count however long the item is: two windows end to end.
# Whatever the slots, so many of its own words count, or this share of a shorter
# item.
RUN = 2 * WINDOW
RUN_SHARE = 0.75
# Size of the filter that windows pass before the join: one byte a place.
FILTER_BITS = 22
MEMORY = 300_000
# Bytes of text that are cut into windows together, few enough for a processor's cache.
BLOCK = 1 << 20

# Units recognised after a number.
UNITS = frozenset(
    "% ° c f k kg g mg t lb lbs oz km m cm mm mi mile miles ft foot feet inch inches yd l ml s sec second seconds "
    "min minute minutes h hr hour hours day days week weeks month months year years mph kmh hz khz mhz ghz w kw mw "
    "v a j kj cal kcal pa bar b kb mb gb tb usd eur gbp dollar dollars euro euros cent cents percent".split()
)
_NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*")
_MARKS = string.punctuation.replace("_", "")
NUMBER, UNIT, NAME = (np.uint64(i) for i in (1, 2, 3))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Flags in the lowest bits of a word's code.
_IS_NUMBER, _IS_UNIT, _CAPITAL, _ENDS = (np.uint64(1 << i) for i in range(4))


class _Codes(dict):
    """Word -> hash of its letters and digits, with flags; 0 when it has none."""

    def __missing__(self, word: str) -> int:
        core, flags = word, 0
        if not word.isalnum():
            core = word.strip(_MARKS)
            if not (core[:1].isalnum() and core[-1:].isalnum()):
                core = re.sub(r"^\W+|\W+$", "", word)
            flags = 8 if word.rstrip("\"')]»”").endswith((".", "!", "?", ":")) else 0
        lower = core.lower()
        if core[:1].isdigit() and _NUMBER.fullmatch(core):
            flags |= 1
        elif lower in UNITS or word[:1] in "%°":
            flags |= 2
        elif core[:1].isupper():
            flags |= 4
        code = xxhash.xxh3_64_intdigest(lower or word[:1]) & ~15 | flags if core or flags & 3 else 0
        if len(self) < MEMORY:
            self[word] = code
        return code


_CODES = _Codes()


class Templates(NamedTuple):
    """Template tokens of texts, one text after the other, and, at placeholders,
    their values (elsewhere 0); the plain words and the token that each belongs
    to; the text that each token and each word belongs to."""

    tokens: np.ndarray
    slots: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    token_texts: np.ndarray
    word_texts: np.ndarray


def templates(texts: list[str | None]) -> Templates:
    split = [text.split() if text else [] for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    codes = np.fromiter(map(_CODES.__getitem__, chain.from_iterable(split)), np.uint64, counts.sum())
    places = np.repeat(np.arange(len(split)), counts)[codes != 0]
    codes = codes[codes != 0]
    values = codes >> np.uint64(4)
    number = (codes & _IS_NUMBER) != 0
    unit = (codes & _IS_UNIT) != 0
    name = (codes & _CAPITAL) != 0
    # The first word of a text follows nothing and starts a sentence.
    follows = places[1:] == places[:-1]
    unit[:1] = name[:1] = False
    unit[1:] &= follows & number[:-1]
    name[1:] &= follows & ((codes[:-1] & _ENDS) == 0)
    tokens = values.copy()
    for kind, placeholder in (name, NAME), (unit, UNIT), (number, NUMBER):
        tokens[kind] = placeholder
    slots = np.where(number | unit | name, values, np.uint64(0))
    # Consecutive names are one placeholder; its value covers all of them.
    first = np.ones(len(codes), bool)
    first[1:] = ~(name[1:] & name[:-1])
    owners = np.cumsum(first) - 1
    heads = np.flatnonzero(first)
    if len(heads) < len(codes):
        slots = np.where(name[heads], np.add.reduceat(slots, heads), slots[heads])
    return Templates(tokens[heads], slots, values, owners, places[heads], places)


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows, each put together from those of its two halves."""
    if width == 1:
        return tokens
    half = width // 2
    left = window_hashes(tokens, half)
    right = left if width == 2 * half else window_hashes(tokens, width - half)
    count = max(0, len(tokens) - width + 1)
    return mix(left[:count] * _FACTOR + right[half : half + count])


def _short_lines(texts: list[str | None]) -> tuple[list[int], list[str]]:
    """The lines that an item shorter than a window may equal, texts that are as
    short included, and the place of the text that each is from."""
    lines = [(i, line) for i, text in enumerate(texts) if text for line in {text, *text.splitlines()} if 0 < len(line.split(None, SHORT)) < SHORT]
    return [i for i, _ in lines], [line for _, line in lines]


WINDOWS = "key binary, plain boolean, width int, hash bigint, place int, last int, slots array<bigint>, length int, literals int"


def _filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A window's two places in the filter: the highest and the lowest bits."""
    return hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64((1 << FILTER_BITS) - 1)


def _cut(texts: Templates, plain: bool, width: int, table: np.ndarray | None) -> tuple[np.ndarray, list[pa.Array]]:
    """The windows of one kind that pass the filter: the text that each is from,
    and the columns of ``WINDOWS`` after its key.  Windows below the full width
    are whole texts."""
    cells, owner = (texts.words, texts.word_texts) if plain else (texts.tokens, texts.token_texts)
    hashes = window_hashes(cells, width)
    at = np.arange(len(hashes))
    if table is not None:
        high, low = _filter_places(hashes)
        at = np.flatnonzero(table[high])
        at = at[table[low[at]]]
    at = at[owner[at] == owner[at + width - 1]]
    if width < WINDOW:
        at = at[np.searchsorted(owner, owner[at], "right") - np.searchsorted(owner, owner[at]) == width]
    text = owner[at]
    place, last = (texts.owners[at], texts.owners[at + width - 1]) if plain else (at, at + width - 1)
    cover = place[:, None] + np.arange(width)
    inside = cover <= last[:, None]
    cover = np.minimum(cover, last[:, None])
    part = texts.slots[cover]
    # A name at the edge may go on outside, joined with words that are not the item's.
    edge = (cover == place[:, None]) | (cover == last[:, None])
    kept = inside & (part != 0) & ~(edge & (texts.tokens[cover] == NAME))
    start = np.searchsorted(texts.token_texts, text)
    length = np.searchsorted(texts.token_texts, text, "right") - start
    slots = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept.sum(1))), pa.int32()), pa.array(part[kept].view(np.int64)))
    literals = (inside & (part == 0)).sum(1)
    numbers = [pa.array(column, pa.int32()) for column in (place - start, last - start, length, literals)]
    kind = [pa.array(np.full(len(at), plain)), pa.array(np.full(len(at), width), pa.int32())]
    return text, [*kind, pa.array(hashes[at].view(np.int64)), *numbers[:2], slots, *numbers[2:]]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``BLOCK`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(start, end - start)


def _windows(wanted):
    """Windows of all texts, of template tokens and of plain words; with
    ``wanted``, a broadcast pair of kinds and filter, only those that may have
    a partner.  Places are those of template tokens in both kinds."""
    names = [field.split()[0] for field in WINDOWS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = [(plain, width) for plain in (False, True) for width in range(1, WINDOW + 1)]
        kinds, table = wanted.value if wanted else (every, None)
        for block in chain.from_iterable(map(_blocks, batches)):
            texts = block.column("text").to_pylist()
            whole = short = range(len(texts)), templates(texts)
            if wanted and any(width < WINDOW for _, width in kinds):
                origins, lines = _short_lines(texts)
                short = origins, templates(lines)
            for plain, width in kinds:
                origins, pieces = whole if width == WINDOW else short
                text, columns = _cut(pieces, plain, width, table)
                keys = block.column("key").take(pa.array(np.asarray(origins, np.int64)[text]))
                yield pa.RecordBatch.from_arrays([keys, *columns], names=names)

    return cut


def _longest_run(places: set[int]) -> int:
    best = run = 0
    for place in sorted(places):
        run = run + 1 if place - 1 in places else 1
        best = max(best, run)
    return best


def _verdict(length: int, parts: list[dict]) -> tuple[float, bool] | None:
    """Coverage and exactness of an item of ``length`` tokens in an occurrence,
    None when it does not count.  The first part is the occurrence's own; the
    others, shifted against it, belong to it as far as their slots agree."""
    to_doc, to_item, found, plain, literals = {}, {}, set(), set(), 0
    consistent = True
    for part in parts:
        there, back = dict(to_doc), dict(to_item)
        agrees = all(there.setdefault(p["item"], p["doc"]) == p["doc"] and back.setdefault(p["doc"], p["item"]) == p["item"] for p in part["slots"])
        if part is parts[0]:
            consistent = agrees
        elif not (consistent and agrees):
            continue
        to_doc, to_item, literals = there, back, max(literals, part["literals"])
        for window in part["windows"]:
            span = range(window["place"], window["last"] + 1)
            found.update(span)
            if window["plain"]:
                plain.update(span)
    exact = found == plain
    # Half of the item's own words are enough; with other values, it takes half
    # of the windows, of which a run of n tokens holds n - edge.
    edge = min(WINDOW, length) - 1
    needed = int(COVERAGE * length) if exact else edge + COVERAGE * (length - edge)
    enough = len(found) >= needed or _longest_run(found) >= RUN
    if (enough and consistent and (exact or literals >= LITERALS)) or _longest_run(plain) >= min(RUN, RUN_SHARE * length):
        return len(found) / length, exact
    return None


JUDGED = "text_key binary, key binary, coverage double, exact boolean"


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            near = sorted(row["near"], key=lambda n: (n["shift"] != row["shift"], -len(n["part"]["windows"])))
            verdict = _verdict(row["length"], [n["part"] for n in near])
            if verdict:
                rows.append((row["text_key"], row["key"], *verdict))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.binary(), pa.binary(), pa.float64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["text_key", "key", "coverage", "exact"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per distinct text of ``docs`` and benchmark item found in it:
    ``text_key``, ``item_id``, ``coverage`` (share of the item's template
    tokens) and ``exact`` (whether all words found are the item's own).

    Null and empty texts match nothing, on either side.  An item shorter than
    eight words, or eight template tokens, is found only where it is a whole line
    or a whole text: a few words occur in any text."""
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_id).cast("bigint").alias("item_id"), text_key(F.col(item_text)).alias("key"), F.col(item_text).alias("text")
    )
    questions = items.select("key", "text").distinct()
    asked = staged(questions.mapInArrow(_windows(None), WINDOWS), "benchmark-windows")
    # Both lists are bounded: by the window size and by the filter's size.
    kinds = [tuple(row) for row in asked.select("plain", "width").distinct().collect()]
    places = F.array(F.shiftrightunsigned("hash", 64 - FILTER_BITS), F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1))
    table = np.zeros(1 << FILTER_BITS, bool)
    table[asked.select(F.explode(places).alias("p")).distinct().toPandas()["p"].to_numpy(np.int64)] = True
    wanted = spark.sparkContext.broadcast((kinds, table))

    texts = docs.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    found = staged(texts.mapInArrow(_windows(wanted), WINDOWS), "document-windows")
    found = found.select(F.col("key").alias("text_key"), F.col("place").alias("at"), "plain", "width", "hash", F.col("slots").alias("values")).distinct()
    # Plain windows hold the item's own values, however the document's were read.
    pairs = F.arrays_zip(F.col("slots").alias("item"), F.when(F.col("plain"), F.col("slots")).otherwise(F.col("values")).alias("doc"))
    occurrences = (
        found.join(asked, ["plain", "width", "hash"])
        .groupBy("text_key", "key", (F.col("at") - F.col("place")).alias("shift"))
        .agg(
            F.max("length").alias("length"),
            F.struct(
                F.max("literals").alias("literals"),
                # At most one row per window of the item.
                F.collect_set(F.struct("plain", "place", "last")).alias("windows"),
                F.array_distinct(F.flatten(F.collect_list(pairs))).alias("slots"),
            ).alias("part"),
        )
    )
    around = Window.partitionBy("text_key", "key").orderBy("shift").rangeBetween(-REACH, REACH)
    matches = (
        occurrences.select("text_key", "key", "length", "shift", F.collect_list(F.struct("shift", "part")).over(around).alias("near"))
        .mapInArrow(_judged, JUDGED)
        .groupBy("text_key", "key")
        .agg(F.max("coverage").alias("coverage"), F.max("exact").alias("exact"))
    )
    return matches.join(items.select("item_id", "key"), "key").select("text_key", "item_id", "coverage", "exact")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold benchmark items: ``doc_id``, ``item_id``,
    ``coverage`` and ``exact``, one row per document row and item."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"))
    matches = staged(benchmark_matches(docs, benchmark, text), "matches")
    return rows.join(matches, "text_key").select("doc_id", "item_id", "coverage", "exact")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.  Rows with
    null and empty texts stay; other columns may have any name."""
    keys = staged(benchmark_matches(docs, benchmark, text).select("text_key").distinct(), "matches")
    return keyed_rows(docs, text).join(keys, "text_key", "left_anti").select("row.*")
