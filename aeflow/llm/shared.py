"""Helpers that several operators of this package use."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.session import local_path, new_work_dir

# ASCII white space separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SLICE_BYTES = 1 << 20
"""Text is handled in slices of about this many bytes, to bound a task's memory, which is many times as much."""


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id written as text falls into this fold; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write below the shared checkpoint folder and read back, which cuts lineage.

    The written copy survives a lost executor, unlike cached blocks.  What was
    shuffled to make it is dropped at once, so steps do not add up on disk.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer name where ``df`` has such a column."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return keys ^ (keys >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        factors = np.full(max(n, 1), _BASE, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)


@dataclass(frozen=True)
class Words:
    """The words of many texts: a hash and a place in the bytes ``data`` for each."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    """Words per text."""


def split_words(texts: pa.Array, apart: np.ndarray = _SPACE) -> Words:
    """Split at the bytes that ``apart`` marks, ASCII white space by default.

    A-Z hash as a-z; a null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    none = Words(np.empty(0, np.uint8), np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts), np.int64))
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return none
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    letter = ~apart[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = letter[first]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return none
    at = np.flatnonzero(letter)
    word_at = np.searchsorted(at, starts)
    lengths = np.diff(np.append(word_at, len(at)))
    place = np.arange(len(at)) - np.repeat(word_at, lengths)
    with np.errstate(over="ignore"):
        terms = _BYTE_VALUES[_LOWER[data[at]]] * _powers(int(lengths.max()))[place]
        hashes = mixed(np.add.reduceat(terms, word_at))
    return Words(data, hashes, starts, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the number of words per text."""
    words = split_words(texts)
    return words.hashes, words.counts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` hashes; the last ``size - 1`` places have no run of their own."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mixed(out)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
        group = np.cumsum(lengths) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def array_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The same for an array of texts."""
    return (part.column("text") for part in text_slices([pa.record_batch([texts], ["text"])]))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    path = local_path(folder)
    return pa.fs.FileSystem.from_uri(path) if "://" in path else (pa.fs.LocalFileSystem(), path)


def put_file(folder: str, name: str, data: bytes) -> None:
    """Write a file in one step: under a name of its own, then moved into place.

    ``folder`` is a place that all executors reach, a mounted path or a URI.
    """
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    draft = f"{root}/_{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(data)
    files.move(draft, f"{root}/{name}")


def open_file(folder: str, name: str) -> memoryview:
    """A file's content: memory-mapped where the folder is mounted, else fetched."""
    files, root = _file_system(folder)
    if isinstance(files, pa.fs.LocalFileSystem):
        return memoryview(np.memmap(f"{root}/{name}", np.uint8, "r"))
    with files.open_input_file(f"{root}/{name}") as source:
        return memoryview(source.read())


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of a fixed random sample of about ``max_texts`` labelled documents.

    ``labels`` holds (doc_id, label) with labels 0 and 1; others are ignored,
    and of several labels of one document the highest counts.
    """
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label").toArrow()
    # Rows arrive in any order; the fit must not depend on it.
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    text = rows.column("text").cast(pa.large_string())
    return pa.concat_arrays(text.chunks or [pa.array([], pa.large_string())]), rows.column("label").to_numpy()
