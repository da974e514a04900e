"""Near-duplicate documents by order min-hash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it
has occurred before, so that every element is unique.  One sketch of a text
takes the few elements with the smallest values of a random hash and keeps them
in text order; texts that agree on a sketch share those shingles in the same
order.  Pairs that agree on some sketch are verified by aligning both sequences
within a band: as the elements are unique, the longest common subsequence is
the longest increasing run of matched places.  The similarity is the aligned
part of all shingles of both texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.llm.shared import mixed, stored, text_slices, unused_name, window_hashes, word_hashes
from aeflow.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 14
"""Two texts of similarity 0.8 agree on a sketch about every second time; 14 miss them once in 20,000 times."""
MINIMA = 3
LEADERS = 8
"""Texts of a group's largest class that a member of another class is compared with in one round."""
SMALL_GROUP = 16
"""Groups of up to this many texts are left to the search by rare elements."""
_COUNTER_BITS = 22
_FILTER_BITS = 24


def shingles(words: np.ndarray) -> np.ndarray:
    """The occurrence-labelled shingles of one text in order; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    found = window_hashes(words, min(SHINGLE, len(words)))
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    labelled = np.empty_like(found)
    with np.errstate(over="ignore"):
        labelled[order] = ordered + (np.arange(len(found)) - first).astype(np.uint64)
    return mixed(labelled)


def sketches(elements: np.ndarray) -> np.ndarray:
    """One key per sketch: the elements with the smallest hashes, in text order."""
    keys = np.empty(SKETCHES, np.uint64)
    size = min(MINIMA, len(elements))
    with np.errstate(over="ignore"):
        for i in range(SKETCHES):
            ranks = (elements ^ mixed(np.full(1, i + 1, np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
            ranks ^= ranks >> np.uint64(32)
            least = np.sort(np.argpartition(ranks, size - 1)[:size]) if len(elements) > size else np.arange(size)
            keys[i] = window_hashes(elements[least], size)[0]
    return keys


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned elements over all elements of both sequences; 0 if it must be below the threshold."""
    short, long = sorted((len(a), len(b)))
    if short < SIMILARITY * long:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # Similar texts differ by few shingles, so matches far off the diagonal cannot count.
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * (short + long) + 1
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    aligned = len(places)
    if aligned < SIMILARITY * (short + long - aligned):
        return 0.0
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for p in places.tolist():
            i = bisect_left(ends, p)
            ends[i:i + 1] = [p]
        aligned = len(ends)
    return aligned / (short + long - aligned)


def _text_shingles(texts: pa.Array) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    return [shingles(words[a:b]) for a, b in zip(ends - counts, ends)]


def _sketched(docs: DataFrame) -> DataFrame:
    """(node, text_key, first_id, keys) per distinct text of ``docs`` (doc_id, text, text_key).

    Copies are brought together by their sketch keys, so no text leaves its place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys = [sketches(s).view(np.int64) if len(s) else [] for s in _text_shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("doc_id"), pa.array(keys, pa.list_(pa.int64()))],
                ["text_key", "doc_id", "keys"])

    found = docs.select("text_key", "doc_id", "text").mapInArrow(run, "text_key string, doc_id long, keys array<long>")
    return (found.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))
            .withColumn("node", F.xxhash64("text_key")))


def _elements(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, elements) for the texts of ``docs`` (text, text_key) that ``nodes`` lists, and perhaps a few others.

    A bitmap of 16 MB picks the texts where they lie, so only the elements of these are moved.
    """
    prefix = F.shiftrightunsigned("node", 64 - _FILTER_BITS)
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[np.array(nodes.select(prefix.alias("p")).distinct().toArrow().column("p"), dtype=np.int64)] = True
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            node = batch.column("node").to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(bitmap.value[node >> np.uint64(64 - _FILTER_BITS)]))
            # 32 bits tell the elements of two texts apart.
            found = [(s >> np.uint64(32)).astype("<u4").tobytes() for s in _text_shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "elements"])

    return (docs.select(F.xxhash64("text_key").alias("node"), "text").mapInArrow(run, "node long, elements binary")
            .groupBy("node").agg(F.any_value("elements").alias("elements")))


def _linked(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The classes (a, b) of those pairs (node, class, leader, leader_class) whose texts are similar."""
    # Written pairs have a known size: where they are few, Spark sends them to the elements, not all elements to them.
    pairs = stored(pairs, "led-pairs")
    leaders = (elements.join(pairs.select(F.col("leader").alias("node")).distinct(), "node")
               .select(F.col("node").alias("leader"), F.col("elements").alias("y")))
    both = pairs.join(elements.withColumnRenamed("elements", "x"), "node").join(leaders, "leader")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [similarity(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")) >= SIMILARITY
                       for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select(F.col("class").alias("a"), F.col("leader_class").alias("b"), "x", "y").mapInArrow(
        run, "a long, b long").distinct()


def _similar_texts(sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, component_id) for each distinct text that shares a sketch with another.

    Texts that share a sketch form a group.  No group is expanded into all its
    pairs: members are compared with leaders.  In the first round each text
    meets one leader, of all texts in its groups the one that shares most
    sketches with others; that joins a large group of copies at one comparison
    a text.  Further rounds compare each text that is not in the largest class of
    its group with some texts of that class, until a round links few or none.  What leaders did not join is then
    searched for every similar pair by the rarest elements of each text.
    """
    places = sketched.select("node", F.posexplode("keys").alias("sketch", "key"))
    sizes = places.groupBy("sketch", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(places.join(sizes, ["sketch", "key"]), "shared-sketches")
    elements = stored(_elements(docs, shared.select("node")), "elements")
    fame = shared.groupBy("node").agg(F.sum("n").alias("fame"))
    members = shared.drop("n").withColumn("class", F.col("node"))
    links = stored(_linked(_most_shared(shared.join(fame, "node")), elements), "links")
    turn, few = 0, fame.count() // 100
    while turn == 0 or links.count() > few:
        members = _merged(members, links)
        turn += 1
        links = stored(_linked(across_classes(members, turn), elements), "links")
    members = _merged(members, links)
    links = stored(_linked(_sharing_rare(members, elements), elements), "links")
    return _merged(members, links).select("node", F.col("class").alias("component_id")).distinct()


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with linked classes made one."""
    joined = connected_components(links).withColumnRenamed("node", "class")
    return stored(members.join(joined, "class", "left")
                  .withColumn("class", F.coalesce("component_id", "class")).drop("component_id"), "sketch-groups")


def _most_shared(members: DataFrame) -> DataFrame:
    """Each text with the one of its groups' texts that shares most sketches."""
    leaders = members.groupBy("sketch", "key").agg(F.max(F.struct("fame", "node")).alias("leader"))
    return (members.join(leaders, ["sketch", "key"]).groupBy("node").agg(F.max("leader")["node"].alias("leader"))
            .where("node <> leader")
            .select("node", F.col("node").alias("class"), "leader", F.col("leader").alias("leader_class")))


def across_classes(members: DataFrame, turn: int) -> DataFrame:
    """Members of large groups with this turn's leaders of the group's largest class, if they are not in it.

    There are several leaders, as a text at the edge of a class is similar to
    some of its texts only.  A text in several such groups follows the largest
    class, so the pairs of a round grow with the texts, not with their groups.
    """
    def drawn(i: int) -> Column:
        return F.min(F.struct(F.xxhash64("node", "sketch", F.lit(turn * LEADERS + i)).alias("rank"), "node"))["node"]

    classes = members.groupBy("sketch", "key", "class").agg(
        F.count("*").alias("n"), F.array(*map(drawn, range(LEADERS))).alias("nodes"))
    led = (classes.groupBy("sketch", "key")
           .agg(F.sum("n").alias("texts"), F.count("*").alias("classes"), F.max(F.struct("n", "class", "nodes")).alias("largest"))
           .where((F.col("classes") > 1) & (F.col("texts") > SMALL_GROUP)).select("sketch", "key", "largest"))
    return (members.join(led, ["sketch", "key"]).where("class <> largest.class")
            .groupBy("node", "class").agg(F.max("largest").alias("largest"))
            .select("node", "class", F.col("largest.class").alias("leader_class"),
                    F.explode(F.array_distinct("largest.nodes")).alias("leader")))


def _sharing_rare(members: DataFrame, elements: DataFrame) -> DataFrame:
    """All pairs of texts from different classes that can be similar, where a group holds several classes.

    Sort the elements of all texts in one order.  If two texts of sizes m and n
    have k elements in common, the first of these has k - 1 others after it in
    both, so it stands among the first m - k + 1 and n - k + 1.  Any order will
    do; with the rarest elements first, few other texts share them.
    """
    mixed_groups = members.groupBy("sketch", "key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    unsettled = members.join(mixed_groups, ["sketch", "key"], "left_semi").select("node", "class").distinct()
    texts = stored(elements.join(unsettled, "node"), "unsettled")
    rare = stored(_rarest(texts, _element_counts(texts)), "rare-elements")
    # Pairs within an element's largest class are never formed.
    largest = (rare.groupBy("element", "class").agg(F.count("*").alias("n"))
               .groupBy("element").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1").drop("classes"))
    x = rare.join(largest, "element").where("class <> largest").alias("x")
    y = rare.alias("y")
    common = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.class") != F.col("y.class"))
                   & ((F.col("y.class") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node")))
                   & (F.col("x.size") - F.col("x.place") >= common) & (F.col("y.size") - F.col("y.place") >= common))
            .select("x.node", "x.class", F.col("y.node").alias("leader"), F.col("y.class").alias("leader_class")).distinct())


def _element_counts(texts: DataFrame) -> np.ndarray:
    """About how many of ``texts`` hold an element, by its first bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for elements in batch.column("elements"):
                np.add.at(counts, np.frombuffer(elements.as_py(), "<u4") >> (32 - _COUNTER_BITS), 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["counter", "n"])

    found = texts.select("elements").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
    counts[found.column("counter").to_numpy()] = np.minimum(found.column("n").to_numpy(), 2**32 - 1)
    return counts


def _rarest(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """(node, class, size, element, place) for the elements of each text one of which any similar text shares."""
    known = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, found, places = [], [], [], []
            for row, elements in enumerate(batch.column("elements")):
                elements = np.frombuffer(elements.as_py(), "<u4")
                n = known.value[elements >> (32 - _COUNTER_BITS)]
                first = np.lexsort((elements, n))[:int((1 - SIMILARITY) * len(elements) + 1e-6) + 1]
                place = np.flatnonzero(n[first] > 1)  # no other text holds the rest
                rows.append(np.full(len(place), row))
                sizes.append(np.full(len(place), len(elements)))
                found.append(elements[first[place]])
                places.append(place)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(at), batch.column("class").take(at),
                     *(pa.array(np.concatenate(x).astype(np.int64)) for x in (sizes, found, places))],
                    ["node", "class", "size", "element", "place"])

    return texts.select("node", "class", "elements").mapInArrow(
        run, "node long, class long, size long, element long, place long")


def text_key(text: Column) -> Column:
    """128 bits that equal texts share."""
    return F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept, row_key) per row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id among the document, its copies and all
    documents linked to it by similarity; ``kept`` marks that document.  Null
    and empty texts are copies of each other.  Rows without an id take part;
    a class without any id has a null class_id and keeps one of its texts.
    Rows that repeat id and text share ``row_key`` and all else.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"), _row_key(docs).alias("row_key"))
    # Equal texts count once, however many copies there are.
    sketched = stored(_sketched(keyed), "sketches")
    named = (sketched.select("node", "text_key", "first_id").join(_similar_texts(sketched, keyed), "node", "left")
             .withColumn("component_id", F.coalesce("component_id", "node")))
    order = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
    leads = named.groupBy("component_id").agg(F.min("first_id").alias("class_id"), F.min(order)["text_key"].alias("lead"))
    by_text = stored(named.join(leads, "component_id").select(
        "text_key", "first_id", "class_id", (F.col("text_key") == F.col("lead")).alias("leads")), "text-classes")
    kept = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return (keyed.select("doc_id", "text_key", "row_key").join(by_text, "text_key")
            .select("doc_id", "class_id", kept.alias("kept"), "row_key"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, columns unchanged."""
    key = unused_name(docs, "kept")
    kept = duplicate_classes(docs).where("kept").select(F.col("row_key").alias(key)).distinct()
    rows = docs.withColumn(key, _row_key(docs)).join(kept, key, "left_semi")
    return rows.dropDuplicates([key]).select(*docs.columns)
