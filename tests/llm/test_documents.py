"""Operators on documents against brute-force versions, on small made-up
texts with null, empty, repeated and very long ones and clashing columns."""

from __future__ import annotations

import glob
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import decontamination, language_model, near_duplicates, packing, sharding, token_store, toxicity
from skytrace.llm.tokens import encoder, rank_file
from skytrace.session import run_folder

SCHEMA = "doc_id bigint, text string, node string, size int"


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(count)]


def _edited(words: list[str], places: list[int]) -> list[str]:
    return [f"x{i}" if i in places else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base, long = _words(1, 300), _words(2, 40_000)
    rows = [" ".join(base), "  ".join(base), " ".join(_edited(base, [10])), " ".join(_edited(base, [10, 90, 200])),
            " ".join(_edited(base, list(range(0, 300, 20)))), " ".join(long), " ".join(_edited(long, [5, 500])),
            None, "", " \n", "One two", "one TWO", "one two three four five six seven", "one two three four five six seven eight"]
    rows += [" ".join(_words(100 + i, 5 + i)) for i in range(40)]
    table = [(i, text, "clash", 1) for i, text in enumerate(rows)]
    return table + [table[0], (None, rows[0], None, None), (3, "another text under an id that is taken", None, 2)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    for percent in (80, 85):
        sets = [_shingles(row[1]) for row in texts]
        part = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    part = [part[j] if p == part[i] else p for p in part]
        ids = {p: min((r[0] for r, q in zip(texts, part) if q == p and r[0] is not None), default=None) for p in part}
        want = sorted((str(r[0]), len(s), ids[p]) for r, s, p in zip(texts, sets, part))
        got = near_duplicates.near_duplicates(docs, percent).collect()
        assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want
        assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)
        left = near_duplicates.without_near_duplicates(docs, percent)
        wordless = sum(not s for s in sets)
        assert left.columns == docs.columns and left.count() == len({p for p, s in zip(part, sets) if s}) + wordless
    assert near_duplicates.near_duplicates(empty).count() == near_duplicates.without_near_duplicates(empty).count() == 0


def test_register_estimate_is_close_to_the_similarity():
    draw = np.random.default_rng(3)
    shared, own = draw.integers(0, 2**64, 3000, np.uint64), draw.integers(0, 2**64, (2, 500), np.uint64)
    a, b = (near_duplicates.registers(np.unique(np.append(shared, o))) for o in own)
    assert abs((a == b).mean() - 3000 / 4000) < 0.12


def test_benchmark_items_are_found_with_other_numbers_and_names(spark, docs, empty):
    # Made-up questions.
    item = "A train leaves at noon and drives 120 km to the town of Marlow before Peter walks 3 km further to the old mill"
    other = item.replace("120", "75").replace("3 km", "9 km").replace("Marlow", "Denby").replace("Peter", "Anna")
    mixed = "a b c. " + item.replace("Peter", "Marlow") + " x y z"
    rows = [(1, "Some words first. " + item + " and more after"), (2, other), (3, mixed), (4, None), (5, ""), (6, "A train leaves at noon"), (1, "nothing")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id bigint, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).distinct().collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found) == [(1, 7, True), (2, 7, False)]
    assert decontamination.contaminated(docs, bench).count() == decontamination.contaminated(empty, bench).count() == 0
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == docs.count()


def _found(spark, item: str, texts: list[str]) -> list[tuple]:
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return sorted((r.doc_id, r.exact) for r in decontamination.contaminated(rows, bench).collect())


def test_items_full_of_names_are_found_beside_longer_names(spark):
    # Made-up question.
    item = "We gave Anna 5, Tom 9, Eve 7, Max 4, Ida 3 and Leo 8 coins."
    assert _found(spark, item, ["They live in New York now. " + item, item]) == [(0, True), (1, True)]


def test_items_are_found_below_headings_and_in_lower_case(spark):
    # Made-up question.
    item = "If Tom has 5 apples and gives 2 of them to Anna at school, how many apples does Tom have left?"
    other = item.replace("Tom", "Max").replace("5", "9")
    texts = ["Problem 3\n" + item, "Problem 3\n" + other, "and then " + item.lower()]
    assert _found(spark, item, texts) == [(0, True), (1, False), (2, True)]


def test_items_are_found_with_a_word_more_or_less_and_in_part(spark):
    # Made-up question.
    item = "the farmer sells 40 eggs at the market each morning and bakes the rest into cakes for all the children of the village school"
    more = item.replace("morning and", "morning early and")
    less = item.replace(" and bakes", " bakes")
    half, few = " ".join(item.split()[:12]), " ".join(item.split()[:5])
    assert _found(spark, item, [more, less, more.replace("40", "65"), half, few]) == [(0, True), (1, True), (2, False), (3, True)]


def test_toxic_texts_are_told_from_clean_ones_held_out(spark, docs, empty):
    insults = ("blarghead", "snotface", "dungbrain")  # made up for the test
    rows = [(i, " ".join(_words(i, 60) + ([insults[i % 3] + "en" * (i % 2)] * 3 if i % 3 == 0 else []))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = table.where("doc_id < 400").select("doc_id", F.lit(0).alias("spam"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    chain = toxicity.train(table, labels, ("spam", "toxic"))
    held_out = toxicity.scored(table.where("doc_id >= 400"), chain).collect()
    assert np.mean([(r.toxicity.toxic > 0.5) == (r.doc_id % 3 == 0) for r in held_out]) > 0.98
    assert toxicity.scored(docs, chain).count() == docs.count() and toxicity.scored(empty, chain).count() == 0
    unlabelled = toxicity.train(table, labels.limit(0), ("spam", "toxic"))
    assert toxicity.scored(table.limit(3), unlabelled).first().toxicity.toxic == 0.5


def test_boundaries_are_optimal():
    import itertools

    counts = {3: 5, 4: 1, 9: 7, 10: 2, 20: 1, 21: 4}

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= length) for length, n in counts.items())

    best = min(padded((*c, 21)) for c in itertools.combinations([3, 4, 9, 10, 20], 2))
    assert padded(packing.bucket_boundaries(counts, 3)) == best
    assert packing.bucket_boundaries({}, 3) == [] and packing.bucket_boundaries(counts, 99) == sorted(counts)


def test_every_token_is_packed_once(docs, empty, texts):
    coder = encoder(rank_file())
    rows = packing.packed_batches(docs, max_tokens=1_000, token_budget=4_000, buckets=4).collect()
    assert sum(r.n_tokens for r in rows) == sum(len(coder.encode(t[1])) // 2 + 1 for t in texts)
    assert all(r.n_tokens <= r.bucket_tokens for r in rows)
    places = {(r.bucket_tokens, r.batch, r.batch_row) for r in rows}
    assert len(places) == len(rows) and all((row + 1) * size <= 4_000 for size, _, row in places)
    assert packing.packed_batches(empty).count() == 0


def test_encoding_in_stretches_equals_encoding_whole_texts():
    draw, coder = random.Random(5), encoder(rank_file())
    for _ in range(3_000):
        text = "".join(draw.choice(" \n\t\x1c\x85 ab'sé1!.　") for _ in range(15))
        assert np.frombuffer(coder.encode(text), "<u2").tolist() == coder.coding.encode_ordinary(text)


def test_shards_are_even_and_keep_copies_together(docs, empty, texts):
    rows = sharding.balanced_shards(docs, 3).collect()
    assert len(rows) == len(texts) and sharding.balanced_shards(empty, 3).count() == 0
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.text_crc32 == rows[0].text_crc32}) == 1
    loads = sharding.least_loaded([(i, size) for i, size in enumerate([7, 6, 5, 4, 3, 2])], 2)
    assert sum(s for i, s in enumerate([7, 6, 5, 4, 3, 2]) if loads[i] == 0) in (13, 14)


def test_token_store_round_trip_and_resuming(spark, docs, empty, texts):
    store = run_folder(spark, "test-store")
    token_store.write_training_order(docs, store, length=64, key=9)
    rows = token_store.read_training_order(spark, store, length=64).orderBy("slot").collect()
    index = {r.slot: r for r in token_store.read_index(spark, store).collect()}
    coder = encoder(rank_file())
    assert [r.slot for r in rows] == sorted(index) == list(range(len(rows))) and {len(r.tokens) for r in rows} == {128}
    assert sum(r.n_tokens for r in index.values()) == sum(len(coder.encode(t[1])) // 2 + 1 for t in texts)
    assert token_store.read_training_order(spark, store, 10, length=64).count() == len(rows) - 10
    short = next(slot for slot, r in index.items() if 10 in r.doc_ids)
    assert coder.encode("One two") in rows[short].tokens
    # A long text's sequences follow each other before the permutation: joined, they hold all of it.
    place = {int(slot): i for i, slot in enumerate(token_store.training_slots(np.arange(len(rows)), len(rows), 9))}
    stream = b"".join(bytes(r.tokens)[: 2 * index[r.slot].n_tokens] for r in sorted(rows, key=lambda r: place[r.slot]))
    assert all(coder.encode(text) in stream for _, text, *_ in texts if text)
    # A slot is a range of bytes of its shard's only file.
    for slot in (0, 17, len(rows) - 1):
        shard, start, size = token_store.slot_place(slot, 64)
        (file,) = glob.glob(f"{store.removeprefix('file:')}/shards/shard={shard}/part-*")
        with open(file, "rb") as content:
            content.seek(start)
            assert content.read(size) == bytes(rows[slot].tokens)
    for size in (1, 2, 5, 1000):
        assert sorted(token_store.training_slots(np.arange(size), size, 3).tolist()) == list(range(size))
    token_store.write_training_order(empty, store + "-empty")
    assert token_store.read_training_order(spark, store + "-empty").count() == 0


def test_language_model_beats_single_words_on_held_out_text(spark, docs, empty):
    tongues = [_words(i, 150) for i in (50, 60)]
    rows = [(i, " ".join(random.Random(i).choices(tongues[i % 2], k=80))) for i in range(700)]
    table = spark.createDataFrame([*rows, (700, None), (701, "never seen words"), (None, "")], "doc_id bigint, text string")
    scores = language_model.text_scores(table, F.col("doc_id") % 7 == 2).collect()
    held_out = [r for r in scores if r.held_out and r.doc_id < 700]
    assert np.mean([r.score - r.base_score for r in held_out]) > 5
    assert all(r.n_known == r.n_tokens == 81 for r in held_out) and next(r for r in scores if r.doc_id == 700).n_tokens == 1
    assert len({r.train_tokens for r in scores}) == 1 and language_model.text_scores(empty, F.lit(False)).count() == 0
