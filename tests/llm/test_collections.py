"""Operators that compare documents with each other or with a benchmark."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeflow.llm.decontamination import benchmark_passages, without_benchmark
from aeflow.llm.embedding_links import link_embeddings, rotation
from aeflow.llm.mixing import in_stretches, mixed_documents, planned_copies
from aeflow.llm.near_duplicates import (LEADERS, across_classes, duplicate_classes, shingles, similarity,
                                        without_duplicates)
from aeflow.llm.shared import word_hashes

DOCS = "doc_id long, text string, source string, size int"


def _text(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


def test_similarity_counts_aligned_shingles():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**63, 200, dtype=np.uint64)
    edited = words.copy()
    edited[100] = 1
    a, b = shingles(words), shingles(edited)
    assert similarity(a, a) == 1 and similarity(a, b) == pytest.approx(191 / 201)
    assert similarity(a, shingles(np.roll(words, 100))) < 0.8


def test_duplicate_classes(spark):
    rng = random.Random(4)
    base = _text(rng, 120).split()

    def edited(at):
        return " ".join(base[:at] + ["other"] + base[at + 1:])

    rows = [(10, " ".join(base), "a", 1), (3, " ".join(base), "a", 1), (5, edited(60), "b", 1), (7, edited(5), "b", 1),
            (8, _text(rng, 120), "b", 1), (8, _text(rng, 90), "b", 1), (None, _text(rng, 50), None, None),
            (None, None, None, 1), (20, "", None, 1), (21, "short", None, 1), (21, "short", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(((r.doc_id, r.class_id, r.kept) for r in duplicate_classes(docs).collect()), key=str)
    assert got == sorted([(10, 3, False), (3, 3, True), (5, 3, False), (7, 3, False), (8, 8, True), (8, 8, True),
                          (None, None, True), (None, 20, False), (20, 20, True), (21, 21, True), (21, 21, True)], key=str)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 8, 8, None, 20, 21], key=str)
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_duplicate_classes_equal_brute_force(spark):
    """Copies that drift from one text, and unlike texts that share a long passage."""
    rng = random.Random(9)
    base, passage = _text(rng, 100).split(), _text(rng, 60)
    texts = []
    for _ in range(60):
        words = list(base)
        for at in rng.sample(range(100), rng.randint(0, 5)):
            words[at] = f"x{rng.randint(0, 5000)}"
        texts.append(" ".join(words))
    for _ in range(30):
        own = _text(rng, 40)
        texts += [f"{passage} {own}", f"{passage} {own} end"]
    elements = [shingles(word_hashes(pa.array([t]))[0]) for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if similarity(elements[a], elements[b]) >= 0.8 and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == dict(enumerate(expected))


def test_similar_pairs_among_many_pages_of_one_template(spark):
    """Pages that are too unlike to link, save for a few pairs that also share some of their own text."""
    rng = random.Random(12)
    template, rows = _text(rng, 170), []
    for i in range(600):
        rows.append((i, f"{template} {_text(rng, 28)}", "a", 1))
    pairs = {i: i + 300 for i in range(0, 300, 50)}
    for a, b in pairs.items():
        own = rows[a][1].split()
        rows[b] = (b, " ".join(own[:-17] + _text(rng, 17).split()), "a", 1)
    elements = [shingles(word_hashes(pa.array([r[1]]))[0]) for r in rows]
    assert similarity(elements[1], elements[2]) < 0.8 < min(similarity(elements[a], elements[b]) for a, b in pairs.items())
    got = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: i for i in range(600)} | {b: a for a, b in pairs.items()}


def test_texts_in_many_large_groups_meet_few_leaders(spark):
    members = spark.range(40).selectExpr("id AS node", "if(id < 30, 0, id) AS class", "explode(sequence(0, 13)) AS sketch",
                                         "5L AS key")
    pairs = across_classes(members, 1).collect()
    assert {r.node for r in pairs} == set(range(30, 40)) and {r.leader_class for r in pairs} == {0}
    assert len(pairs) <= 10 * LEADERS


def test_benchmark_passages(spark):
    rng = random.Random(5)
    # A made-up question and a copy with other names and numbers.
    question = "the train that {0} takes leaves at {1} with seats for {1} people and then {0} waits for the next one"
    items = spark.createDataFrame([(1, question.format("Anna", 40)), (2, _text(rng, 30).replace("w", "é")), (3, None), (4, "too short")],
                                  "item_id long, text string")
    changed, inconsistent = question.format("Bert", 72), question.replace("{1}", "7", 1).format("Bert", 72)
    item = items.where("item_id = 2").first().text
    rows = [(1, f"{_text(rng, 50)} {changed} {_text(rng, 50)}", "a", 1), (2, inconsistent, "a", 1),
            (3, f"{_text(rng, 9)}\n{item.upper()}", "a", 1), (None, item, None, 1), (5, _text(rng, 200), "a", 1),
            (6, None, "a", 1), (7, "too short", "a", 1), (8, " ".join(item.split()[:10]), "a", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.item_id): r.n_changed for r in benchmark_passages(docs, items).collect()}
    assert got == {(1, 1): 2, (3, 2): 0, (None, 2): 0, (7, 4): 0}
    left = without_benchmark(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 8]
    assert benchmark_passages(docs, items.limit(0)).count() == 0 == benchmark_passages(docs.limit(0), items).count()


# The questions of the next two tests are made up.
def _passages(spark, item, text):
    docs = spark.createDataFrame([(1, text, "a", 1)], DOCS)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return [(r.n_words, r.n_changed) for r in benchmark_passages(docs, items).collect()]


def test_benchmark_values_may_change_their_number_of_words(spark):
    question = "Anna pays {} dollars for each of the {} tickets and sells {} of them to her friend {} for 9 dollars"
    asked = question.format(5, 12, 8, "Tom")
    assert _passages(spark, asked, "So: " + question.format("2.50", "1,200", "4.75", "Mary Ann")) == [(22, 4)]


def test_benchmark_copies_of_numbers_and_of_short_items(spark):
    row = "2 4 8 16 32 64 128 256 512 what is the next number in this row"
    assert _passages(spark, row, f"Solve this: {row}") == [(17, 0)]
    assert _passages(spark, "What is 12 times 9?", "he asked: what is 12 times 9") == [(5, 0)]
    assert _passages(spark, "What is 12 times 9?", "he asked: what is 12 times 8") == []


def test_benchmark_names_that_start_sentences(spark):
    question = "{0} has {1} apples. {0} gives {2} apples to {3}. How many apples does {0} have left?"
    asked, changed = question.format("Anna", 12, 5, "Tom"), question.format("Peter", 9, 4, "Mary Ann")
    assert _passages(spark, asked, f"What do you think? {changed} Tell me.") == [(17, 4)]


def test_benchmark_copies_with_one_word_changed(spark):
    words = _text(random.Random(9), 20).split()
    assert _passages(spark, " ".join(words), " ".join([*words[:11], "other", *words[12:]])) == [(19, 0)]


def test_filters_keep_columns_named_like_their_own(spark):
    rows = [(1, "a text that nobody else has", 1, 2), (2, "what is the next number in this row", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, Held int")
    items = spark.createDataFrame([(1, rows[1][1])], "item_id long, text string")
    assert [tuple(r) for r in without_benchmark(docs, items).collect()] == rows[:1]
    assert sorted(map(tuple, without_duplicates(docs).collect())) == rows


def _targets(sizes, weights=(1, 2, 3)):
    """Share by weight, stop at three times the size and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    left = float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not full:
            target.update({s: weight[s] * level for s in open_})
            break
        target.update({s: 3.0 * sizes[s] for s in full})
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    many = [("big", 600), ("c", 20), ("a", 30), ("b", 25), (None, 15), ("Z", 40), ("é", 10)]
    rows = [(i, _text(rng, rng.randint(1, 60)), s, 1) for i, s in enumerate(s for s, n in many for _ in range(n))]
    rows += [rows[0], rows[0], (None, None, "big", None), (9999, "", "none", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = planned_copies(docs, keep=["doc_id", "source"]).select("doc.*", "size", "source_size", "target", "copies")
    got = plan.collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    sizes = {r.source: r.source_size for r in got}
    want = _targets(sizes)
    for source, target in want.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r["size"] * r.copies for r in mine) - target) <= 60
    assert sorted(plan.collect(), key=str) == sorted(got, key=str)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert planned_copies(docs.limit(0)).count() == 0


def test_mix_numbers_documents_in_stretches_of_the_asked_size(spark):
    rows = spark.range(10_000).selectExpr("id as doc_id", "id as tie", "if(id % 10 = 0, '=a', '=b') as key", "int(id % 3) as band")
    bands = rows.groupBy("key", "band").count().withColumnRenamed("count", "n")
    sizes = [r["count"] for r in in_stretches(rows, bands, 100).groupBy("key", "band", "stretch").count().collect()]
    assert 100 <= len(sizes) <= 110 and max(sizes) < 150
    docs = rows.selectExpr("doc_id", "repeat('w ', int(1 + doc_id % 7)) as text", "key as source")
    taken = planned_copies(docs, rows_per_stretch=100).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("n"))
    assert all(abs(r.n - r.target) <= 7 for r in taken.collect())


def test_links_at_the_edges_of_blocks(spark):
    # Pairs that differ within one block of coordinates only, by about its whole share.
    rng, turn = np.random.default_rng(8), rotation(16)
    rows = []
    for k in range(300):
        x, step = rng.normal(size=16), np.zeros(16)
        x /= np.linalg.norm(x)
        step[4 * (k % 4)] = np.sqrt(0.035) * (1 + rng.choice([-1, 0, 1]) * 10.0 ** -rng.integers(2, 9))
        y = x + turn @ step
        rows += [(2 * k, x.tolist(), k), (2 * k + 1, (y / np.linalg.norm(y)).tolist(), k)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.n_links for r in link_embeddings(vectors).collect()} == {1}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * 0.22).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [], 0),
           (905, vectors[0].tolist(), None), (906, [2.0, 0.0], 1), (907, [5.0, 0.1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in link_embeddings(table, 0.9).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 500
    assert [got[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    least = np.arange(300)
    for _ in range(300):
        least = np.minimum(least, np.where(linked, least, 300).min(axis=1))
    assert [got[i].component_id for i in range(300)] == least.tolist()
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert [got[i].n_links for i in range(900, 908)] == [0] * 6 + [1, 1]
    assert link_embeddings(table.limit(0)).count() == 0
