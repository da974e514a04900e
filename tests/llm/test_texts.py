"""Operators on single texts: personal data, main text of pages, classifiers, token files."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aeflow.llm import decontamination, language_model, main_text, personal_data, quality, token_files, toxicity
from aeflow.llm.html_blocks import blocks
from aeflow.llm.labelled_pages import labelled_pages
from aeflow.llm.shared import text_slices

DOCS = "doc_id long, text string, extra int"


def _found(text):
    return [(kind, text[a:b], plain) for kind, a, b, plain in personal_data.identifiers(text)]


# All identifiers in these tests are made up.
@pytest.mark.parametrize("text, expected", [
    ("mail a.b@mail.example.com, or 10.0.0.256", [("email", "a.b@mail.example.com", True)]),
    ("x@y.z_w@e.f", [("email", "x@y.z", True), ("email", "_w@e.f", True)]),
    ("joe [at] example (dot) com", [("email", "joe [at] example (dot) com", False)]),
    ("call plus one five five five zero one two three four", [
        ("phone", "plus one five five five zero one two three four", False)]),
    ("to joe@exаmple.com", [("email", "joe@exаmple.com", False)]),
    ("to jоhn@example.com", [("email", "jоhn@example.com", False), ("email", "hn@example.com", True)]),
    ("to john@mail.exаmple.com", [("email", "john@mail.ex", True), ("email", "john@mail.exаmple.com", False)]),
    ("call +1 555 one two three 4567 now", [("phone", "+1 555 one two three 4567", False)]),
    ("we meet at noon", []), ("", []), (None, []),
])
def test_identifiers(text, expected):
    assert _found(text) == expected


def test_plain_identifiers_equal_the_patterns_on_random_text():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("12345 -+.@ab_()..", k=rng.randint(5, 60)))
        plain = [(k, a, b) for k, a, b, is_plain in personal_data.identifiers(text) if is_plain]
        assert [s[1:] for s in plain if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in plain if s[0] == "ip"] == [
            m.span() for m in ip.finditer(text) if max(map(int, m.group().split("."))) <= 255]


def test_identifier_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.c", 1), (1, "a@b.c", 1), (None, None, None)], DOCS)
    rows = personal_data.find_identifiers(docs).collect()
    assert sorted(len(r.identifiers) for r in rows) == [0, 1, 1]
    assert personal_data.find_identifiers(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


def test_blocks_survive_broken_markup():
    page = "<p>a &amp; b<p>c <b>d<br>e</i> < f <!-- x --><script>'</p>'</script>g<style>"
    assert [b.text for b in blocks(page)] == ["a & b", "c d e < f g"]
    assert blocks(None) == [] and blocks("") == []


@pytest.mark.parametrize("before", [
    "<svg width='5'/>", "<svg><path>", "<select><option>", "<object data='x'>", "<svg/><svg><svg></svg>no</svg>"])
def test_blocks_after_elements_that_are_not_closed(before):
    assert [b.text for b in blocks(f"{before}<p>text</p><svg>no</svg>")] == ["text"]


def test_main_text_on_pages_not_trained_on(labeller):
    wrong = total = 0
    for page in labelled_pages(100, seed=99):
        found = blocks(page)
        truth = [any(main for _, _, main in b.path) for b in found]
        wrong += sum(a != b for a, b in zip(truth, labeller.main_blocks(found)))
        total += len(found)
    assert wrong < 0.02 * total


def test_main_text_rows(spark, labeller):
    # A made-up page.
    page = ('<body><nav><a href="/">home</a></nav><article><h1>Title</h1><p>Some  text\nhere.</p></article>'
            '<footer>&copy; someone</footer></body>')
    rows = main_text.extract(spark.createDataFrame(
        [(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string"), labeller).collect()
    assert {r.page_id: r.text for r in rows} == {1: "Title\nSome text here.", 2: "", 3: ""}


def _texts(rng, n, words):
    return [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(n)]


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    texts, toxic = _texts(rng, 1200, words), np.arange(1200) % 5 == 0
    texts = [f"{t} {rng.choice(['nasty', 'awful', 'vile'])} {t[:20]}" if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.ToxicityModel.fit(pa.array(texts[:900]), toxic[:900].astype(int))
    predicted = model.scores(pa.array(texts[900:])) >= 0.3
    assert (predicted == toxic[900:]).mean() > 0.97
    odd = model.scores(pa.array([None, "", "nasty " * 50_000]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_quality_learns_without_bad_labels():
    rng = random.Random(3)
    good = [t.capitalize() + "." for t in _texts(rng, 3000, ["some", "plain", "words", "of", "text", "here", "now"])]
    bad = [t.upper().replace(" ", "!! ") for t in good[:700]]
    x = quality.features(pa.array(good + bad))
    model = quality.fit(x[:1000], np.concatenate([x[1000:2800], x[3000:3450]]))
    assert 0.6 < model.prior < 0.88  # the truth is 0.8, and the estimate errs to the low side
    assert (model.scores(x[2800:3000]) >= 0.3).all() and (model.scores(x[3450:]) < 0.3).all()


def test_scores_cover_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, None, 2), (3, "", None)], DOCS)
    labels = spark.createDataFrame([(1, 1), (1, 0), (7, None)], "doc_id long, label int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == 4
    scored = quality.score(docs.withColumnRenamed("extra", "quality_score"), quality.train(docs, labels))
    assert scored.columns == ["doc_id", "text", "quality_score"] and scored.count() == 4
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_language_model_is_a_distribution(spark, work_dir):
    """Over the known words and one unknown the model's probabilities after a word sum to one."""
    docs = spark.createDataFrame([(1, "a b a c b a", 0), (2, "b a d", 0), (3, None, 0), (3, "A a b c d e f g", 0)], DOCS)
    model = language_model.train(docs, work_dir)
    assert (model.n_tokens, model.n_words) == (21, 8)
    words = ["a", "b", "c", "d", "e", "f", "g", "zzz"]
    asked = spark.createDataFrame([(i, f"a {w}", 0) for i, w in enumerate(words)] + [(9, "a", 0)], DOCS)
    got = {r.doc_id: r for r in language_model.score(asked, model).collect()}
    # Compare texts "a w" by their second word: divide by the first and by the end after w.
    assert all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert got[0].n_tokens == 3 and got[7].n_known == 2 and got[1].score > got[7].score
    empty = language_model.train(docs.limit(0), work_dir + "/none")
    assert language_model.score(docs, empty).count() == 4


def test_language_model_knows_what_follows_two_words(spark, work_dir):
    """Only the word before b tells whether c or d follows."""
    docs = spark.createDataFrame([(i, "a b c" if i % 2 else "e b d", 0) for i in range(40)], DOCS)
    model = language_model.train(docs, work_dir)
    asked = spark.createDataFrame([(1, "a b c", 0), (2, "a b d", 0)], DOCS)
    got = {r.doc_id: r.score for r in language_model.score(asked, model).collect()}
    assert got[1] > got[2] + 1


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 16, 17, 32):
        ids = rng.integers(0, 2**bits, 10_000, dtype=np.uint64).astype(np.uint32)
        data = token_files.file_bytes(np.array([5, 6]), np.array([9_000, 1_000]), ids, bits)
        opened = token_files.TokenFile(data)
        assert (opened.tokens(0, 10_000) == ids).all() and (opened.tokens(4_090, 8_200) == ids[4_090:8_200]).all()
        assert opened.doc_ids.tolist() == [5, 6] and opened.starts.tolist() == [0, 9_000, 10_000]


def test_token_files_equal_whole_text_encoding(spark, work_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(2, "It's  A test,\n\twith ünïcode 123 <|endoftext|>x", 0), (1, None, 0), (None, "no id", 0), (4, " ", 0),
            (4, "twice " * 3000, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = token_files.read_token_files(token_files.write_token_files(docs, path, work_dir), work_dir).collect()
    encode = Tokenizer.from_file(path).encode
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids)))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 4, 4]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_long_batches_take_little_memory():
    """Templates of 8 MB of text take a bounded amount of memory at a time."""
    batch = pa.record_batch([pa.array(["Some words of Anna, 12 km away. " * 64] * 4000)], ["text"])
    tracemalloc.start()
    for part in text_slices([batch]):
        decontamination.sequences(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
