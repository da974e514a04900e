"""The whole pipeline and the query functions, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aeflow.llm import queries

BENCHMARK = "Which of the two large rivers that cross the northern plain carries more water in a dry summer and why"


def _story(rng: random.Random) -> str:
    words = ["river", "market", "the", "morning", "and", "people", "walked", "over", "quiet", "bridge", "with", "bread",
             "children", "of", "valley", "sang", "under", "old", "trees", "while", "rain", "fell", "on", "their", "roofs"]
    return " ".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(8))


def _junk(rng: random.Random) -> str:
    return " ".join(rng.choice(["$$$", "CLICK!!!", "0x99", "###", "|||", "BUY>>>", "%%", "1234567"]) for _ in range(60))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Ids 0-119 are good (5 is a near copy of 4, 7 an exact one of 6, 8 holds a benchmark item), 120-179 junk."""
    rng = random.Random(3)
    texts = [_story(rng) for _ in range(120)] + [_junk(rng) for _ in range(60)]
    texts[5] = texts[4] + " Rain."
    texts[7] = texts[6]
    texts[8] += f" {BENCHMARK} {_story(rng)}"
    texts[9] += " Write to ann@example.com or +1 555 010 4567 about 10.0.0.1."
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", f"s{i % 3}", len(t), 0.5, "x", True) for i, t in enumerate(texts)]
    for name, rows, ddl in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, "
                                "quality_score double, _kept string, _held boolean"),
            ("labels", [(i, int(i < 120), int(i % 7 == 0)) for i in range(180)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, BENCHMARK)], "item_id long, text string")):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts


def test_stages_keep_clean_documents_and_all_columns(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"quality": set(range(120, 180)), "near_duplicates": {5, 7}, "decontamination": {8}}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names and kept.where("quality_score <> 0.5 or _kept <> 'x' or not _held").isEmpty()
        if name in gone:
            good = docs.where("doc_id < 120") if name != "quality" else docs
            left = {r.doc_id for r in stage(spark, good, folder).select("doc_id").collect()}
            assert left == {r.doc_id for r in good.select("doc_id").collect()} - gone[name]


def test_pipeline_encodes_what_the_stages_keep(spark, tables):
    folder, texts = tables
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(120)) - {5, 7, 8} and len(rows) > 80
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_query_functions_report_folds_and_spans(spark, tables):
    folder, texts = tables
    for score, folds, fold in ((queries.score_toxicity, 4, 2), (queries.score_quality, 5, 0)):
        rows = score(spark, folder).collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
        assert all(r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
                   for r in rows)
    found = {r.doc_id: r for r in queries.find_personal_data(spark, folder).collect()}
    at = {kind: texts[9].index(value) for kind, value in (("email", "ann@"), ("ip", "10.0"), ("phone", "+1 "))}
    spans = f"email:{at['email']}:{at['email'] + 15},ip:{at['ip']}:{at['ip'] + 8},phone:{at['phone']}:{at['phone'] + 15}"
    assert found[9].spans == spans and found[9].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[0].spans == "" and found[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_language_scores_count_the_training_words(spark, tables):
    folder, texts = tables
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.lower()), None] for i, t in enumerate(texts)}
    held_out = {i for i in words if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in words.items() if i not in held_out for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for r in queries.score_language(spark, folder).collect():
        mine = np.array([counts[w] for w in words[r.doc_id]])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held_out, len(mine), (mine > 0).sum(), total)
        assert r.base_score == pytest.approx(np.log10((mine + 0.5) / (total + 0.5 * (kinds + 1))).sum())


def test_mix_takes_whole_copies(spark, tables):
    folder, texts = tables
    for r in queries.mix_sources(spark, folder).collect():
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken in {k * r["size"] for k in range(4)}
