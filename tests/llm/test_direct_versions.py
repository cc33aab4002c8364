"""Operators against slow, direct versions of what they compute.  All texts,
questions and chat turns are made up."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skytrace.llm import decontamination, language_model, sharding, transcripts


def _text(draw: random.Random, count: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(count))


def test_viterbi_equals_the_best_of_all_paths():
    draw = np.random.default_rng(1)
    shapes = (transcripts.STATES,), (transcripts.STATES, transcripts.STATES), (transcripts.STATES, transcripts.OBSERVATIONS)
    model = transcripts.SpeakerModel(*(np.log(draw.random(shape)) for shape in shapes))
    for length in (1, 2, 3, 5):
        seen = draw.integers(0, transcripts.OBSERVATIONS, length)

        def score(path):
            moves = sum(model.moves[a, b] for a, b in zip(path, path[1:]))
            return model.start[path[0]] + moves + sum(model.emits[state, o] for state, o in zip(path, seen))

        best = max(itertools.product(range(transcripts.STATES), repeat=length), key=score)
        assert tuple(model.states(seen)) == best


def test_base_scores_are_add_one_word_counts(spark):
    draw = random.Random(2)
    rows = [(i, _text(draw, draw.randint(0, 30)) + draw.choice(["", " The", "\x0bTHE \u00a0x"])) for i in range(200)] + [(200, None), (201, "")]
    words = lambda text: [w.decode("utf-8") for w in (text or "").encode().lower().split()] + [None]
    held_out = lambda i: i % 5 == 2
    counts = Counter(w for i, text in rows if not held_out(i) for w in words(text))
    total = sum(counts.values())
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in language_model.text_scores(table, F.col("doc_id") % 5 == 2).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(text))
        assert abs(found[i].base_score - want) < 1e-6 and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(words(text)), sum(counts[w] > 0 for w in words(text)))


def test_words_outside_the_table_count_like_the_others(spark, monkeypatch):
    rows = [(i, "often " * 50 + f"once{i} twice{i // 2}") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    columns = ("doc_id", "n_known", "train_tokens", F.round("base_score", 6))
    scores = lambda: sorted(language_model.text_scores(table, F.lit(False)).select(*columns).collect())
    whole = scores()
    monkeypatch.setattr(language_model, "LEAST_SHARE", 0.01)
    assert scores() == whole


def test_the_language_model_learns_from_long_texts_alone(spark):
    tongues = [_text(random.Random(i), 150).split() for i in (7, 8)]
    rows = [(i, " ".join(random.Random(i).choices(tongues[i % 2], k=20_000))) for i in range(14)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert min(len(text) for _, text in rows) > 1 << 16
    held_out = [r for r in language_model.text_scores(table, F.col("doc_id") % 7 == 2).collect() if r.held_out]
    # Knowing the tongue halves the words to choose from: 0.3 a token at most.
    assert len(held_out) == 2 and all(r.score - r.base_score > 0.2 * r.n_tokens for r in held_out)


def test_class_probabilities_sum_to_one():
    shares = np.random.default_rng(3).dirichlet(np.ones(language_model.CLASSES))
    model = language_model.LogBilinear.initial(shares)
    line = np.tile(np.array([7, 3, 9, 60, 0], np.uint8), language_model.CLASSES)
    places = np.arange(4, len(line), 5)
    line[places] = np.arange(language_model.CLASSES)
    assert abs(np.exp(model.log_probabilities(line, places)).sum() - 1) < 1e-5


def test_shards_differ_by_no_more_than_their_smallest_unit(spark):
    draw = random.Random(4)
    rows = [(i, "x" * draw.randint(0, 400)) for i in range(5_000)] + [(9_000 + i, "y" * 50_000) for i in range(3)] + [(8_000, None)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8).collect()
    loads, slots = Counter(), {}
    for row in placed:
        loads[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    # The copies stay together, so their shard holds them and little else.
    copies = {r.shard for r in placed if r.doc_id >= 9_000}
    others = [load for shard, load in loads.items() if shard not in copies]
    assert len(copies) == 1 and len(loads) == 8 and max(others) - min(others) <= 16 * 401
    assert all(sorted(each) == list(range(len(each))) for each in slots.values())


def test_questions_are_found_where_a_direct_search_finds_them(spark):
    draw = random.Random(5)
    questions = [(i, _text(draw, 20)) for i in range(12)] + [(50, "Yes"), (51, "It is so."), (52, None), (53, "")]
    docs = []
    for i in range(120):
        parts = [_text(draw, draw.randint(0, 60)) for _ in range(2)]
        asked = [questions[draw.randrange(12)][1]] if i % 3 == 0 else []
        docs.append((i, " ".join([parts[0], *asked, parts[1]])))
    docs += [(200, "Oh yes it is so nice"), (201, "Well.\nyes\nand no"), (202, "it is so"), (203, None), (204, questions[0][1].upper())]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(questions, "item_id bigint, text string")
    )
    want = {(i, item) for i, text in docs for item, question in questions[:12] if question in (text or "").lower()}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want | {(201, 50), (202, 51)}


def test_windows_are_cut_from_many_texts_at_once(monkeypatch):
    draw = random.Random(6)
    words = "the cat New York Tom. 5 km % \u2026 (A) b: 3,5 \u00c9t\u00e9 _x".split()
    texts = [None, "", " "] + [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(300)]
    keys = [b"%d" % i for i in range(len(texts))]
    batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(texts)], names=["key", "text"])
    steps, mix = [], decontamination.mix
    monkeypatch.setattr(decontamination, "mix", lambda values: steps.append(1) or mix(values))
    cut = lambda *batches: sorted((tuple(map(str, row.values())) for b in decontamination._windows(None)(iter(batches)) for row in b.to_pylist()))
    together = cut(batch)
    assert len(steps) < len(texts)
    assert together == cut(*(batch.slice(i, 1) for i in range(len(texts))))
    monkeypatch.setattr(decontamination, "BLOCK", 500, raising=False)
    assert together == cut(batch)
