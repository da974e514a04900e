"""Packing pieces into sequences, against the documents' own token ids."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from aeflow.llm.packing import encode, fullest, pack, plan_sequences, sequences


def test_fullest_combination_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(300):
        room = int(rng.integers(1, 40))
        lengths = rng.integers(1, 41, rng.integers(0, 9))
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths.tolist(), k)}
        chosen = fullest(np.bincount(lengths, minlength=41), room)
        assert sum(n * k for n, k in chosen) == max(s for s in sums if s <= room)
        assert all(k <= (lengths == n).sum() for n, k in chosen)


def test_plan_comes_near_the_least_number_of_sequences():
    lengths = np.clip(np.random.default_rng(3).lognormal(5.5, 1.2, 20_000), 1, 2048).astype(int)
    plan = plan_sequences(np.bincount(lengths, minlength=2049))
    numbers = np.zeros(len(lengths), int)
    for n in np.unique(lengths):
        numbers[lengths == n] = np.arange((lengths == n).sum())
    sequence, _ = plan.place(lengths, numbers)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) * 1.001 + 1


def test_packed_ids_are_those_of_the_documents(spark):
    words = [f"word{i % 97} of" for i in range(1500)]
    rows = [(i, " ".join(words[:i * 13 % 700]), "x") for i in range(120)] + [
        (7, None, "null"), (7, "", "empty"), (None, "no id", "x"), (200, " ".join(words), "long"),
        (201, "copy of a row", "x"), (201, "copy of a row", "x"), (202, " \n\t ", "space")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(encode(docs, tokenizer_file, room=256, keep_ids=True), room=256)
    pieces = packed.collect()
    packs = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, k // 256, k, tuple(ids[k:k + 256])) for k in range(0, len(ids), 256)]
    got = [(p.doc_id, p.piece, p.start, tuple(packs[p.sequence_id][p.offset:p.offset + p.length])) for p in pieces]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) and len(p.ids) == p.length for p in pieces)
    filled = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    total = sum(filled.values())
    assert max(filled.values()) <= 256 and len(filled) <= -(-total // 256) + 2
    assert pack(encode(docs.limit(0), tokenizer_file)).count() == 0
