"""Pack documents into token sequences of one length, by minimum bin slack.

Sequences are filled one after another: each takes the longest piece left and,
for the rest of its room, the fullest combination of the lengths still available,
which a subset-sum search over a bitset finds.  Pieces of one length can stand in
for each other, so the search only needs to know how many pieces each length has:
at most one number per token of a sequence, however large the table is.  A
combination is used again for as long as its lengths last, since the search
would find the same one.

Spark encodes and cuts the documents, counts the lengths, and numbers the pieces
of every length; a piece's number tells which sequence takes it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.shared import stored, text_slices
from aeflow.llm.token_files import word_encoder

ROOM = 2048
"""Tokens of a sequence."""
END_ID = 0
"""Appended to every document."""


def encode(docs: DataFrame, tokenizer_file: str, room: int = ROOM, end_id: int = END_ID,
           keep_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text): each document's ids, cut only where they exceed ``room``.

    Returns (doc_id, piece, start, length, ids_crc32, part, nth) and, if asked
    for, ``ids``.  ``start`` counts the document's ids before the piece, ``nth``
    the pieces of this length before it in its part of the table.  A null or empty
    text gives one piece that holds the end id; repeated rows are packed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        for batch in text_slices(batches):
            ids, n = encoder(batch.column("text"))
            ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
            n = n + 1
            n_pieces = -(-n // room)
            doc = np.repeat(np.arange(len(n)), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            length = np.minimum(room, n[doc] - piece * room)
            ends = np.cumsum(length)
            # Number equal lengths in order of appearance, after those of earlier slices.
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=room + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            nth += seen[length]
            seen += counts
            found = {"doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                     "start": piece * room, "length": length,
                     "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - length, ends)], pa.int64()),
                     "part": pa.array(np.full(len(doc), part), pa.int32()), "nth": nth}
            if keep_ids:
                found["ids"] = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_pydict(found)

    key = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, part int, nth long"
             + (", ids array<int>" if keep_ids else "")), "token-pieces")


@dataclass(frozen=True)
class Plan:
    """Which sequence takes the pieces of which length.

    Rows are sorted by length and first piece.  From piece number ``first`` of its
    length on, each sequence from ``sequence`` on takes ``each`` pieces, starting at
    ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and their numbers among equal lengths."""
        row = np.empty(len(length), np.int64)
        for size in np.unique(length):
            a, b = np.searchsorted(self.length, [size, size + 1])
            mine = length == size
            row[mine] = a + np.searchsorted(self.first[a:b], number[mine], "right") - 1
        taken = number - self.first[row]
        return self.sequence[row] + taken // self.each[row], self.offset[row] + taken % self.each[row] * length


def fullest(left: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The (length, count) pairs that fill ``room`` best, given how many pieces of each length are left.

    Bit s of ``reached`` tells whether some pieces sum up to s.  Longer pieces are
    tried first, and the search ends once they fill the room.
    """
    every, reached, steps = (1 << room + 1) - 1, 1, []
    for length in np.flatnonzero(left[:room + 1])[::-1].tolist():
        steps.append((length, reached))
        copies, width = min(int(left[length]), room // length), 1
        while copies:
            width = min(width, copies)
            reached |= reached << width * length & every
            copies, width = copies - width, 2 * width
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        count = 0
        while not before >> total & 1:
            count, total = count + 1, total - length
        if count:
            chosen.append((length, count))
    return chosen


def plan_sequences(counts: np.ndarray, room: int = ROOM) -> Plan:
    """Fill sequences until no piece is left; ``counts[n]`` is the number of pieces of length n."""
    left, used, rows, sequence = counts.astype(np.int64), np.zeros(len(counts), np.int64), [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        chosen = dict(fullest(left, room - longest))
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(int(left[n]) // k for n, k in chosen.items()), 0
        for n, k in chosen.items():
            rows.append((n, used[n], k, sequence, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """``pieces``, as ``encode`` gives them, with ``sequence_id`` and ``offset``.

    A sequence's pieces leave no gap between them.  An empty table gives no rows.
    """
    counted = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    totals = np.zeros(room + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        totals[length] = n
    plan = plan_sequences(totals, room)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.asarray(batch.column("earlier")) + np.asarray(batch.column("nth"))
            sequence, offset = plan.place(np.asarray(batch.column("length")), number)
            yield (batch.drop_columns(["earlier"]).append_column("sequence_id", pa.array(sequence))
                   .append_column("offset", pa.array(offset)))

    numbered = pieces.join(starts, ["part", "length"]).select(*pieces.columns, "earlier")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces that kept their ids."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))
