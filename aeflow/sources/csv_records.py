"""Cut a CSV file into its records, in parallel.

A quoted field may hold line breaks, so a task that starts in the middle of a file
cannot tell whether a line break ends a record.  But it can count quotes: a line
break is inside a field exactly if the number of quotes before it is odd, doubled
quotes included.  So every split first reports its number of quotes and how many
records would begin in it in either case.  A running sum over the splits, one small
row each, settles the case and the number of each split's first record.  Then every
split joins its lines into records, and Spark's own CSV parser reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\n"


@dataclass(frozen=True)
class Split:
    """What a split needs to know of the others."""

    first: int
    """The number of its first record; the header has number 0."""
    inside: bool
    """Whether it begins inside a quoted field."""
    rest: bytes | None = None
    """What later splits hold of its last record."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("line"))


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The lines of one split after another, in pieces."""
    for batch in batches:
        split = np.asarray(batch.column("split"))
        cuts = [0, *(np.flatnonzero(np.diff(split)) + 1).tolist(), len(split)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield int(split[a]), batch.column("line").slice(a, b - a)


def _quotes(lines: pa.Array) -> np.ndarray:
    return np.asarray(pc.count_substring(lines, '"'), np.int64)


def _inside(quotes: np.ndarray, before: int) -> np.ndarray:
    """Whether each line begins inside a quoted field, given the number of quotes before them all."""
    return (before + np.cumsum(quotes) - quotes) % 2 == 1


def _filled(lines: pa.Array) -> np.ndarray:
    """Lines that hold something; others are no records."""
    return ~np.asarray(pc.is_in(lines, pa.array([b"", b"\r"], lines.type)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(split, quotes, outside, within) per piece: records that begin in it if its split begins so."""
    seen: dict[int, int] = {}
    for split, lines in _by_split(batches):
        quotes, filled = _quotes(lines), _filled(lines)
        inside = _inside(quotes, seen.get(split, 0))
        seen[split] = seen.get(split, 0) + int(quotes.sum())
        yield pa.RecordBatch.from_pydict({"split": [split], "quotes": [int(quotes.sum())],
                                          "outside": [int((filled & ~inside).sum())],
                                          "within": [int((filled & inside).sum())]})


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(split, head): the lines that a split that begins inside a field holds of the record before its own."""
    seen: dict[int, int] = {}
    for split, lines in _by_split(batches):
        before = seen.get(split, 1)
        if before < 0:  # the record has ended
            continue
        quotes = _quotes(lines)
        outside = np.flatnonzero(~_inside(quotes, before))
        seen[split] = -1 if len(outside) else before + int(quotes.sum())
        head = lines[:outside[0] if len(outside) else len(lines)]
        yield pa.RecordBatch.from_pydict({"split": np.full(len(head), split), "head": head})


def _settled(lines: DataFrame) -> dict[int, Split]:
    """One small entry per split: a few bytes, and the end of a record where one is cut."""
    counts = (lines.mapInArrow(_count, "split long, quotes long, outside long, within long")
              .groupBy("split").agg(F.sum("quotes"), F.sum("outside"), F.sum("within")).orderBy("split").collect())
    found, own, quotes, first = {}, {}, 0, 0
    for split, n_quotes, outside, within in counts:
        found[split] = Split(first, quotes % 2 == 1)
        own[split] = within if quotes % 2 else outside
        first, quotes = first + own[split], quotes + n_quotes
    heads: dict[int, list[bytes]] = {split: [] for split, s in found.items() if s.inside}
    if heads:
        cut = lines.where(F.col("split").isin(list(heads))).mapInArrow(_heads, "split long, head binary")
        for row in cut.collect():
            heads[row.split].append(bytes(row.head))
    later: list[bytes] = []
    for split in sorted(found, reverse=True):
        if own[split]:
            found[split] = Split(found[split].first, found[split].inside, BREAK.join(later) if later else None)
            later = []
        later = heads.get(split, []) + later
    return found


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(number, record): every record of a CSV file as its text, the header being number 0.

    Lines end in a line feed, with or without a carriage return, and empty lines are
    no records.  Quotes stand in quoted fields only; after a stray one, line breaks
    are mistaken until the next stray one, and what results does not have the
    header's number of fields.  Invalid UTF-8 bytes are kept.
    """
    lines = _lines(spark, path)
    splits = _settled(lines)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records(number: int, lines: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
            whole = pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines)
            return pa.RecordBatch.from_pydict({"number": number + np.arange(len(starts)),
                                               "record": pc.binary_join(whole, BREAK)})

        def last(split: int, number: int, open_: pa.Array) -> pa.RecordBatch:
            rest = splits[split].rest
            lines = open_ if rest is None else pa.concat_arrays([open_, pa.array([rest], open_.type)])
            return records(number, lines, np.zeros(1, np.int64))

        at, quotes, number, open_ = None, 0, 0, None
        for split, lines in _by_split(batches):
            if split != at:
                if open_ is not None:
                    yield last(at, number, open_)
                at, quotes, number, open_ = split, int(splits[split].inside), splits[split].first, None
            own = _quotes(lines)
            inside, filled = _inside(own, quotes), _filled(lines)
            quotes += int(own.sum())
            kept = inside | filled
            lines, starts = lines.filter(pa.array(kept)), np.flatnonzero(~inside[kept])
            # The newest record stays open, as later lines may belong to it.
            if open_ is not None:
                lines, starts = pa.concat_arrays([open_, lines]), np.append(0, starts + len(open_))
            if len(starts):
                if len(starts) > 1:
                    yield records(number, lines[starts[0]:starts[-1]], starts[:-1] - starts[0])
                number, open_ = number + len(starts) - 1, lines[starts[-1]:]
        if open_ is not None:
            yield last(at, number, open_)

    return lines.mapInArrow(join, "number long, record binary").select("number", F.col("record").cast("string"))
