"""Score texts with an interpolated modified Kneser-Ney model of word triples.

Spark counts triples, then pairs and words: tasks count slices of text, shards
of the key space add the slices up.  A triple backs off to its last two words
and those to the last; these count by how many different words come before them.  The model is a folder of files that hold sorted 64-bit hashes
and counts, one file per shard.  Scoring tasks map the files into memory, so
all tasks of a machine share one copy and only touched pages are loaded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.kneser_ney import counts_of_counts, discounts, lookup, pair_keys, previous_words
from aeflow.llm.shared import open_file, put_file, stored, text_slices, word_hashes

SHARD_CHARS = 8 << 20
"""A shard counts the triples or pairs of about this many characters of text."""
SLICE_PAIRS = 2_000_000
"""Triples or pairs that a task gathers before it passes their counts on."""
_START, _END = np.uint64(1), np.uint64(2)

_PACKET = "shard long, first binary, second binary, counts binary"
_WORD_FIELDS = 6
"""Per word: its count, the different words before it, its count as context, and how many
different words follow it once, twice and more often."""
_PAIR_FIELDS = 5
"""Per pair: the different words before it, and the last four of these figures."""


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end token per text, the token before each, and tokens per text."""
    words, counts = word_hashes(texts)
    words = np.insert(words, np.cumsum(counts), _END)
    return words, previous_words(words, counts + 1, _START), counts + 1


def _pair_before(pairs: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The key of the pair that ends where each pair begins, 0 at the beginning of a text."""
    previous = np.append(np.uint64(0), pairs[:-1])[:len(pairs)]
    return np.where(before == _START, np.uint64(0), previous)


def _shards(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each shard that the sorted ``keys`` fall into, with its stretch of them."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for shard, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if b > a:
            yield shard, slice(int(a), int(b))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sums of their values, and where each first stands."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.empty(0, np.int64)
    sums = np.add.reduceat(values[order], first, axis=0) if len(keys) else values
    return ordered[first], sums, order[first]


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _count_slices(bits: int, triples: bool):
    """Count pairs of words, or triples as pairs of the keys of overlapping pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            v, w = np.concatenate(first), np.concatenate(second)
            keys, counts, at = _summed(pair_keys(v, w), np.ones(len(v), np.uint32))
            v, w = v[at], w[at]
            for shard, part in _shards(keys, bits):
                order = np.argsort(v[part], kind="stable")  # equal words side by side compress well
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "first": [v[part][order].tobytes()], "second": [w[part][order].tobytes()],
                    "counts": [counts[part][order].astype("<u4").tobytes()]})

        for batch in text_slices(batches):
            words, before, _ = _tokens(batch.column("text"))
            if triples:
                words = pair_keys(before, words)
                before = _pair_before(words, before)
                inside = before != 0
                before, words = before[inside], words[inside]
            first.append(before)
            second.append(words)
            size += len(words)
            if size >= SLICE_PAIRS:
                yield from flush()
                first, second, size = [], [], 0
        if size:
            yield from flush()

    return run


def _merge_triples(folder: str, bits: int):
    """Write a shard's triples and pass on what they tell about their pairs."""
    def run(table: pa.Table) -> pa.Table:
        before, pair = _joined(table, "first", "<u8"), _joined(table, "second", "<u8")
        keys, counts, at = _summed(pair_keys(before, pair), _joined(table, "counts", "<u4").astype(np.int64))
        put_file(folder, f"triples-{table.column('shard')[0].as_py():06d}",
                 keys.tobytes() + np.minimum(counts, 2**32 - 1).astype("<u4").tobytes())
        as_pair = np.zeros((len(keys), _PAIR_FIELDS), np.uint32)
        as_pair[:, 0] = 1
        as_context = np.zeros_like(as_pair)
        as_context[:, 1] = np.minimum(counts, 2**32 - 1)
        as_context[np.arange(len(keys)), 1 + np.minimum(counts, 3)] = 1
        pairs, figures, _ = _summed(np.concatenate([pair[at], before[at]]), np.concatenate([as_pair, as_context]))
        parts = [(shard, pairs[p].tobytes(), figures[p].astype("<u4").tobytes()) for shard, p in _shards(pairs, bits)]
        return pa.table({
            "shard": [-1, *(p[0] for p in parts)],
            "first": [counts_of_counts(counts).astype("<i8").tobytes(), *(p[1] for p in parts)],
            "second": [b"", *(p[2] for p in parts)], "counts": pa.nulls(len(parts) + 1, pa.binary())})

    return run


def _merge_pairs(folder: str, bits: int):
    """Write a shard's pairs and pass on what they tell about their words."""
    def run(table: pa.Table) -> pa.Table:
        from_triples = pa.compute.is_null(table.column("counts"))
        told, table = table.filter(from_triples), table.filter(pa.compute.invert(from_triples))
        v, w = _joined(table, "first", "<u8"), _joined(table, "second", "<u8")
        keys, counts, at = _summed(pair_keys(v, w), _joined(table, "counts", "<u4").astype(np.int64))
        v, w = v[at], w[at]
        pairs, sums, _ = _summed(_joined(told, "first", "<u8"),
                                 _joined(told, "second", "<u4").reshape(-1, _PAIR_FIELDS).astype(np.int64))
        figures = np.zeros((len(keys), _PAIR_FIELDS), np.int64)
        place, there = lookup(pairs, keys)
        figures[there] = sums[place[there]]
        # Nothing comes before the start of a text: pairs with it keep their count.
        figures[:, 0] = spread = np.where(v == _START, counts, figures[:, 0])
        put_file(folder, f"pairs-{table.column('shard')[0].as_py():06d}",
                 keys.tobytes() + np.minimum(figures, 2**32 - 1).astype("<u4").tobytes())
        as_word = np.zeros((len(keys), _WORD_FIELDS), np.int64)
        as_word[:, 0], as_word[:, 1] = counts, 1
        as_context = np.zeros_like(as_word)
        as_context[:, 2] = spread
        as_context[np.arange(len(keys)), 2 + np.minimum(spread, 3)] = 1
        words, figures, _ = _summed(np.concatenate([w, v]), np.concatenate([as_word, as_context]))
        parts = [(shard, words[p].tobytes(), figures[p].tobytes()) for shard, p in _shards(words, bits)]
        n = counts_of_counts(spread)
        return pa.table({
            "shard": [-1, *(p[0] for p in parts)], "first": [n.astype("<i8").tobytes(), *(p[1] for p in parts)],
            "second": [b"", *(p[2] for p in parts)], "counts": pa.nulls(len(parts) + 1, pa.binary())})

    return run


def _merge_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        figures = _joined(table, "second", "<i8").reshape(-1, _WORD_FIELDS)
        words, figures, _ = _summed(_joined(table, "first", "<u8"), figures)
        put_file(folder, f"words-{shard:06d}", words.tobytes() + figures.astype("<i8").tobytes())
        real = figures[:, 0] > 0  # the start of a text is a context, never a word
        n1, n2, n3, n4 = (int(x) for x in counts_of_counts(figures[real, 1]))
        return pa.table({"tokens": [int(figures[:, 0].sum())], "words": [int(real.sum())],
                         "contexts": [int(figures[:, 1].sum())], "n1": [n1], "n2": [n2], "n3": [n3], "n4": [n4]})

    return run


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's files lie, and its totals."""

    folder: str
    bits: int
    n_tokens: int
    n_words: int
    n_contexts: int
    triple_discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float
    """Share of the single-word probability that all words, known or not, hold in equal parts."""


def train(texts: DataFrame, folder: str) -> LanguageModel:
    """Count a model from the column text of ``texts`` into files below ``folder``.

    ``folder`` is a place that all executors reach.  A-Z count as a-z, words end
    at white space and each text, null and empty ones too, ends with a token of
    its own.  Without any text the model gives every word the same probability.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(2, int(-(-chars // SHARD_CHARS)).bit_length())
    triples, pairs = (texts.select("text").mapInArrow(_count_slices(bits, x), _PACKET) for x in (True, False))
    about_pairs = stored(triples.groupBy("shard").applyInArrow(_merge_triples(folder, bits), _PACKET), "triple-counts")
    about_words = stored(pairs.unionByName(about_pairs.where("shard >= 0")).groupBy("shard").applyInArrow(_merge_pairs(folder, bits), _PACKET), "pair-counts")
    totals = stored(about_words.where("shard >= 0").groupBy("shard").applyInArrow(
        _merge_words(folder), "tokens long, words long, contexts long, n1 long, n2 long, n3 long, n4 long"), "word-counts")
    sums = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in totals.columns)).first()
    d = discounts(*sums[3:])
    more = sums[1] - sum(sums[3:5])
    rest = (d[1] * sums[3] + d[2] * sums[4] + d[3] * more) / sums[2] if sums[2] else 1.0
    return LanguageModel(folder, bits, sums[0], sums[1], sums[2], _discounts(about_pairs), _discounts(about_words),
                         tuple(d), float(rest))


def _discounts(merged: DataFrame) -> tuple[float, ...]:
    """Discounts from the counts of counts that each shard passed on."""
    total = np.zeros(4)
    for row in merged.where("shard < 0").select("first").toLocalIterator():
        total += np.frombuffer(row[0], "<i8")
    return tuple(discounts(*total))


class _Shards:
    """Sorted keys in one memory-mapped file per shard, each with a row of numbers."""

    def __init__(self, model: LanguageModel, kind: str, dtype: str, fields: int):
        self.model, self.kind, self.dtype, self.fields = model, kind, dtype, fields
        self.files: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _open(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self.files:
            try:
                data = open_file(self.model.folder, f"{self.kind}-{shard:06d}")
            except FileNotFoundError:  # nothing fell into this shard
                data = memoryview(b"")
            n = len(data) // (8 + self.fields * np.dtype(self.dtype).itemsize)
            self.files[shard] = (np.frombuffer(data, "<u8", n),
                                 np.frombuffer(data, self.dtype, n * self.fields, 8 * n).reshape(n, self.fields))
        return self.files[shard]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key, 0 where it is missing."""
        distinct, place = np.unique(keys, return_inverse=True)
        out = np.zeros((len(distinct), self.fields))
        for shard, part in _shards(distinct, self.model.bits):
            known, numbers = self._open(shard)
            at, there = lookup(known, distinct[part])
            out[part][there] = numbers[at[there]]
        return out[place]


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) per row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with half a count added to each; ``n_known`` tokens occur
    in the training texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = _Shards(model, "words", "<i8", _WORD_FIELDS), _Shards(model, "pairs", "<u4", _PAIR_FIELDS)
        triples = _Shards(model, "triples", "<u4", 1)
        of_triples, of_pairs, of_words = map(np.array, (model.triple_discounts, model.pair_discounts, model.word_discounts))
        for batch in text_slices(batches):
            tokens, before, n_tokens = _tokens(batch.column("text"))
            word, context = words[tokens], words[before]
            keys = pair_keys(before, tokens)
            about = pairs[keys]
            pair = about[:, 0]
            spread = word[:, 1]
            single = (spread - of_words[np.minimum(spread, 3).astype(int)]) / max(1, model.n_contexts)
            single += model.word_rest / (model.n_words + 1)
            total = np.maximum(context[:, 2], 1)
            left = np.where(context[:, 2] > 0, context[:, 3:] @ of_pairs[1:] / total, 1)
            p = (pair - of_pairs[np.minimum(pair, 3).astype(int)]) / total + left * single
            # The first word of a text has no pair before it.
            earlier = _pair_before(keys, before)
            ahead = np.where((earlier != 0)[:, None], np.roll(about, 1, axis=0), 0)
            triple = np.where(earlier != 0, triples[pair_keys(earlier, keys)][:, 0], 0)
            left = np.where(ahead[:, 1] > 0, ahead[:, 2:] @ of_triples[1:] / np.maximum(ahead[:, 1], 1), 1)
            p = (triple - of_triples[np.minimum(triple, 3).astype(int)]) / np.maximum(ahead[:, 1], 1) + left * p
            base = (word[:, 0] + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
            starts = np.cumsum(n_tokens) - n_tokens
            per_text = lambda x: pa.array(np.add.reduceat(x, starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens), per_text((word[:, 0] > 0).astype(np.int64)),
                 per_text(np.log10(base)), per_text(np.log10(p))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
