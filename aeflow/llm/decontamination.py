"""Find documents that hold benchmark items, also with other numbers, names or units.

Numbers, names and units become typed placeholders, and windows of the template
that remains are hash-joined between documents and benchmark.  Windows that
follow each other at the same distance form one passage.  In a passage each
value of the benchmark must always stand for the same value of the document:
a re-parameterised question keeps that, a chance match of templates does not.
Windows of the words as they stand are joined likewise, so that a copy is found
whatever share of it are numbers and names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.llm.shared import mixed, split_words, stored, text_slices, unused_name, window_hashes, word_hashes

WINDOW = 8
"""Words per window."""
MATCHED_WORDS = 13
"""A passage counts from this many words on, or the whole item where it is shorter."""
_FILTER_BITS = 24

_NUMBER, _UNIT, _NAME, _EXACT = (np.uint64(x) for x in (0x6E756D, 0x756E6974, 0x6E616D65, 0x9D39247E33776D41))
UNITS = ("mm cm m km g kg mg t l ml s ms min h hz kb mb gb tb v w kw usd eur gbp percent "
         "inch inches foot feet yard yards mile miles ounce ounces pound pounds gallon gallons "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram "
         "kilograms liter liters litre litres dollar dollars euro euros cent cents degree degrees")
"""Words that count as a unit after a number."""

# All ASCII characters but letters and digits stand between words.
_APART = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

NAME_REACH = 50


@dataclass(frozen=True)
class Sequence:
    """The words of many texts, as they stand or as a template."""

    words: np.ndarray
    values: np.ndarray
    """What a placeholder stands for, 0 for an ordinary word."""
    counts: np.ndarray
    """Entries per text."""
    bounds: np.ndarray
    """The first word of the texts that each entry stands for, and the end."""


def _near_same(keys: np.ndarray, asked: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the entries ``asked`` stand near an entry of ``known`` with the same key."""
    asked, known, near = np.flatnonzero(asked), np.flatnonzero(known), np.zeros(len(keys), bool)
    if len(known) == 0:
        return near
    distinct, rank = np.unique(keys[known], return_inverse=True)
    width = len(keys) + 2 * NAME_REACH  # no place of one key comes near those of the next
    places = np.sort(rank * width + known)
    own = np.searchsorted(distinct, keys[asked])
    held = distinct[np.minimum(own, len(distinct) - 1)] == keys[asked]
    place = own * width + asked
    after = np.searchsorted(places, place)
    gap = np.minimum(np.abs(places[np.minimum(after, len(places) - 1)] - place), np.abs(place - places[np.maximum(after - 1, 0)]))
    near[asked[held & (gap <= NAME_REACH)]] = True
    return near


def sequences(texts: pa.Array) -> tuple[Sequence, Sequence]:
    """The texts' templates, and their words as they stand.

    A name is a capitalised word after a space and a word or comma.  At the start
    of a sentence, a line or the text it is one if it stands as a name not more than
    ``NAME_REACH`` words away.  All words of one name and all
    parts of one number (1,200 or 2.50) share a placeholder, so that a value
    can change its number of words.
    """
    words = split_words(texts, _APART)
    # Letters of every script match in either case; lower-casing moves no word boundary.
    hashes = split_words(pa.compute.utf8_lower(texts), _APART).hashes
    at, data = words.starts, words.data
    exact = Sequence(hashes, np.zeros_like(hashes), words.counts, np.arange(len(hashes) + 1))
    if len(at) == 0:
        return exact, exact
    is_number = (data[at] >= ord("0")) & (data[at] <= ord("9"))
    units = np.sort(word_hashes(pa.array([UNITS]))[0])
    known = units[np.minimum(np.searchsorted(units, hashes), len(units) - 1)] == hashes
    ends = np.cumsum(words.counts)
    firsts = (ends - words.counts)[words.counts > 0]
    is_unit = known & np.append(False, is_number[:-1])
    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = (data >= ord("a")) & (data <= ord("z"))
    before = data[np.maximum(at - 2, 0)]
    inside = ~_APART[before] | (before == ord(","))
    is_name = upper[at] & lower[np.minimum(at + 1, len(data) - 1)] & (data[at - 1] == ord(" ")) & inside
    is_unit[firsts] = is_name[firsts] = False
    is_capital = upper[at] & lower[np.minimum(at + 1, len(data) - 1)]
    is_name |= _near_same(mixed(hashes + np.repeat(np.arange(len(words.counts)), words.counts).astype(np.uint64)),
                          is_capital & ~is_name, is_name)
    kind = np.select([is_number, is_unit, is_name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    # One character stands between the parts of a value: a space in names, a sign in numbers.
    goes_on = (kind == np.append(np.uint64(0), kind[:-1])) & ~_APART[before] & (
        (kind == _NAME) | (is_number & (data[at - 1] > ord(" "))))
    goes_on[firsts] = False
    begins = np.flatnonzero(~goes_on)
    part = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    with np.errstate(over="ignore"):
        values = np.add.reduceat(mixed(hashes + part.astype(np.uint64)), begins)
    kind = kind[begins]
    before_word = np.append(0, np.cumsum(~goes_on))
    return Sequence(np.where(kind > 0, mixed(kind), hashes[begins]), np.where(kind > 0, values, np.uint64(0)),
                    before_word[ends] - before_word[ends - words.counts], np.append(begins, len(at))), exact


def _windows(found: Sequence, size: int) -> tuple[np.ndarray, ...]:
    """Windows of ``size`` entries: row, place in the text, hash, and whether it lies in one text with enough words."""
    hashes = window_hashes(found.words, size)
    n = len(hashes)
    row = np.repeat(np.arange(len(found.counts)), found.counts)[:n]
    place = np.arange(n) - (np.cumsum(found.counts) - found.counts)[row]
    ordinary = np.concatenate([[0], np.cumsum(found.values == 0)])
    enough = ordinary[size:size + n] - ordinary[:n] >= min(size, WINDOW // 2)
    return row, place, hashes, (place + size <= found.counts[row]) & enough


_WINDOW_TYPE = ("exact boolean, size int, place int, window long, hidden array<long>, "
                "first_word int, end_word int")


def _window_rows(df: DataFrame, keys: list[str], sizes: list[tuple[bool, int]] | None = None,
                 wanted: np.ndarray | None = None) -> DataFrame:
    """One row per window of each text, for benchmark items or documents.

    An item has windows of 8 entries, or one of the whole item where it is
    shorter; items of fewer than 8 words match only as they stand.  Documents
    have windows of all ``sizes`` (exact, size), of which only those in the
    bitmap ``wanted`` are returned.
    """
    bitmap = df.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None
    asked = sizes if sizes is not None else [(exact, size) for exact in (False, True) for size in range(1, WINDOW + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            template, words = sequences(batch.column("text"))
            first = np.cumsum(words.counts) - words.counts
            for exact, size in asked:
                found = words if exact else template
                row, place, hashes, keep = _windows(found, size)
                if exact:
                    hashes = hashes ^ _EXACT
                if bitmap is not None:
                    keep = keep & bitmap.value[hashes >> np.uint64(64 - _FILTER_BITS)]
                else:
                    keep = keep & (np.minimum(found.counts, WINDOW)[row] == size) & (exact | (words.counts[row] >= WINDOW))
                at = np.flatnonzero(keep)
                hidden = found.values[at[:, None] + np.arange(size)].view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(hidden))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(row[at])) for k in keys),
                     pa.array(np.full(len(at), exact)), pa.array(np.full(len(at), size), pa.int32()),
                     pa.array(place[at], pa.int32()), pa.array(hashes[at].view(np.int64)), lists,
                     *(pa.array(found.bounds[at + i] - first[row[at]], pa.int32()) for i in (0, size))],
                    [*keys, "exact", "size", "place", "window", "hidden", "first_word", "end_word"])

    types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    return df.select(*keys, "text").mapInArrow(run, f"{types}, {_WINDOW_TYPE}")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match an item of ``benchmark`` (item_id, text).

    One row (doc_key, doc_id, item_id, n_words, n_changed) per document and
    item: the longest passage in words of the item, and how many values differ
    in it.  ``doc_key``
    is ``document_key`` of the row, which also tells rows without an id apart.
    Items of fewer than 8 words match where they stand whole; null texts match nothing;
    equal documents are reported once; an empty table on either side gives an
    empty result.

    Only windows that a bitmap of 16 MB lets through leave the scan, so the
    documents' text is never shuffled whatever the benchmark's size.
    """
    items = stored(_window_rows(benchmark.withColumn("item_key", F.xxhash64("item_id", "text")).dropDuplicates(["item_key"]),
                                ["item_key", "item_id"]), "benchmark-windows")
    lengths = items.groupBy("item_key", "exact").agg(F.max("end_word").alias("item_words"))
    sizes = [(r.exact, r["size"]) for r in items.select("exact", "size").distinct().collect()]
    prefix = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[np.array(items.select(prefix.alias("p")).distinct().toArrow().column("p"), dtype=np.int64)] = True

    found = _window_rows(docs.select("doc_id", "text", document_key(docs)), ["doc_key", "doc_id"], sizes, wanted)
    found = found.select("doc_key", "doc_id", "place", "window", "hidden").distinct()
    values = F.zip_with("i.hidden", "d.hidden", lambda i, d: F.struct(i.alias("item"), d.alias("doc")))
    matched = (found.alias("d").join(items.alias("i"), "window")
               .select("doc_key", "doc_id", "item_key", "item_id", "exact", "first_word", "end_word",
                       (F.col("d.place") - F.col("i.place")).alias("distance"),
                       F.filter(values, lambda v: v["item"] != 0).alias("values")))
    passage = ["doc_key", "doc_id", "item_key", "item_id", "exact", "distance"]
    pairs = F.array_distinct(F.flatten(F.collect_set("values")))
    # Words that any window covers, counted from window to window.
    n_words = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first_word", "end_word"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, w: F.struct((seen["n"] + F.greatest(w["end_word"] - F.greatest(w["first_word"], seen["upto"]), F.lit(0)))
                                 .alias("n"), F.greatest(seen["upto"], w["end_word"]).alias("upto")))["n"]
    return (matched.groupBy(*passage)
            .agg(n_words.alias("n_words"), pairs.alias("pairs"))
            .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item"))))
            .join(lengths, ["item_key", "exact"])
            .where(F.col("n_words") >= F.least(F.lit(MATCHED_WORDS), "item_words"))
            .groupBy("doc_key", "doc_id", "item_id")
            .agg(F.max(F.struct("n_words", F.size(F.filter("pairs", lambda v: v["item"] != v["doc"])).alias("n_changed")))
                 .alias("best"))
            .select("doc_key", "doc_id", "item_id", "best.n_words", "best.n_changed"))


def document_key(docs: DataFrame) -> Column:
    """A key of id and text, defined for null ids too."""
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("doc_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the documents that hold a benchmark passage, columns unchanged."""
    # Written keys have a known size: few enough, they are sent to the documents, whose texts then stay in place.
    key = unused_name(docs, "held")
    held = stored(benchmark_passages(docs, benchmark).select(F.col("doc_key").alias(key)).distinct(), "benchmark-documents")
    return docs.join(held, F.xxhash64(docs["doc_id"], docs["text"]) == F.col(key), "left_anti")
