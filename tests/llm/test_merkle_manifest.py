"""The Merkle tree of a table against one built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from aeflow.llm.merkle_manifest import build, verify

DOCS = "doc_id long, text string, source string, lang string, n_chars long, root string, n int"


def _join(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _leaf(row, text):
    values = [row[0], row[2], row[3], row[4], text]
    return _join(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The top of a tree, and per lowest node its steps: digests before and after it."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            steps[leaf].append((nodes[first:i], nodes[i + 1:first + 3]))
            at[leaf] = i // 3
        nodes = [_join(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def _expected(rows, copy):
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
             for s in sources}
    built = {s: _tree([_leaf(r, r[1]) for r in trees[s]]) for s in sources}
    root, above = _tree([built[s][0] for s in sources])
    found = []
    for s, upper in zip(sources, above):
        for r, steps in zip(trees[s], built[s][1]):
            folded = _leaf(r, copy(r[1]))
            for before, after in steps + upper:
                folded = _join(*before, folded, *after)
            proof = _join(*[d for before, after in steps + upper for d in before + after])
            found.append((r[0], _leaf(r, r[1]), built[s][0], root, proof, folded, folded == root))
    return sorted(found, key=repr)


def _check(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = verify(build(docs, F.replace("text", F.lit("\n"), F.lit(""))))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(rows, lambda t: t and t.replace("\n", ""))


def test_proofs_of_sources_of_all_sizes(spark):
    # Sources of one, three, four and many documents, a null one, repeated ids and repeated rows.
    sizes = {"a": 1, "B": 3, "é": 4, "z": 82, None: 9, "": 2}
    rows = [(1000 * k + i * 7, f"text {i}\nof {s}" if i % 3 else f"one line {i} ü", s, "en", i, "x", 1)
            for k, (s, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "no id", "z", None, None, None, None), (3007, None, "z", "de", 5, None, 2),
             (3007, "", "z", "de", 5, None, 2), (3007, "", "z", "de", 5, None, 2), (9, "a\n" * 50_000, "long", "en", 1, "", 0)]
    _check(spark, rows)


def test_small_tables(spark):
    _check(spark, [(1, "only\none", None, "en", 3, None, None)])
    empty = build(spark.createDataFrame([], DOCS))
    assert empty.root is None and verify(empty).count() == 0


def test_leaves_move_once_however_high_the_tree(spark, capsys):
    rows = [(i, f"text {i}", "a", "en", i, None, None) for i in range(30)]
    verify(build(spark.createDataFrame(rows, DOCS))).explain()
    assert "UnionLoop" not in capsys.readouterr().out
