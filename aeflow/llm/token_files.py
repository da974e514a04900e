"""Token ids in bit-packed files.

File format, all numbers little-endian:

    8 bytes   ``TOKPACK1``
    uint64    bits per id, the fewest that hold the largest id of the vocabulary
    uint64    n_docs
    uint64    n_tokens
    int64     doc_id of each document                       (n_docs)
    uint64    first token of each document, then n_tokens   (n_docs + 1)
    blocks    ``BLOCK`` ids each, the last one padded with 0, bit-packed from
              the lowest bit up

Blocks are equally long, so the block of any token is found by division and
unpacked without the rest.  A dataset is a folder of such files; their names
sort in ascending doc_id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.shared import open_file, put_file, stored, text_slices

MAGIC = b"TOKPACK1"
BLOCK = 4096
END_ID = 1
"""Appended to every document."""
FILE_BYTES = 32 << 20
"""Documents are packed into files of about this many characters of text."""
NULL_ID = -2**63
"""Stands for a null doc_id in a file."""


def bits_for(vocab_size: int) -> int:
    return max(1, int(vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as whole blocks of ``bits`` bits each, packed some blocks at a time to bound memory."""
    step = 64 * BLOCK
    return b"".join(_pack(ids[i:i + step], bits) for i in range(0, len(ids), step))


def _pack(ids: np.ndarray, bits: int) -> bytes:
    ids = np.concatenate([ids.astype(np.uint32), np.zeros(-len(ids) % BLOCK, np.uint32)])
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    as_bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(as_bits[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes | memoryview, bits: int) -> np.ndarray:
    """The ids of whole blocks."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}").astype(np.uint32)
    as_bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").reshape(-1, bits)
    whole = np.zeros((len(as_bits), 32), np.uint8)
    whole[:, :bits] = as_bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


def file_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    head = np.array([bits, len(doc_ids), len(ids)], "<u8").tobytes()
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
    return b"".join([MAGIC, head, doc_ids.astype("<i8").tobytes(), starts.tobytes(), pack(ids, bits)])


@dataclass(frozen=True)
class TokenFile:
    """One file's content, opened from bytes or a memory map; tokens are unpacked on demand."""

    data: bytes | memoryview

    def __post_init__(self) -> None:
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("not a packed token file")

    @property
    def _head(self) -> tuple[int, int, int]:
        return tuple(int(x) for x in np.frombuffer(self.data, "<u8", 3, 8))

    @property
    def doc_ids(self) -> np.ndarray:
        return np.frombuffer(self.data, "<i8", self._head[1], 32)

    @property
    def starts(self) -> np.ndarray:
        n_docs = self._head[1]
        return np.frombuffer(self.data, "<u8", n_docs + 1, 32 + 8 * n_docs).astype(np.int64)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` to before ``end``; reads only the blocks that hold them."""
        if end <= start:
            return np.empty(0, np.uint32)
        bits, n_docs, _ = self._head
        first, last, size = start // BLOCK, -(-end // BLOCK), BLOCK * bits // 8
        at = 40 + 16 * n_docs
        ids = unpack(memoryview(self.data)[at + first * size:at + last * size], bits)
        return ids[start - first * BLOCK:end - first * BLOCK]


class WordEncoder:
    """Encodes texts, encoding each word once and looking it up afterwards.

    Only for tokenizers that drop white space and encode what stands between
    two spaces on its own.  At most ``keep`` words are remembered at a time.
    """

    def __init__(self, tokenizer_file: str, keep: int = 1_000_000):
        # Spark runs a task per core, so a task's tokenizer keeps to one.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        ids, lengths = [self.ids], []
        for group, e in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True,
                                                                add_special_tokens=False)):
            ids.append(np.array(e.ids, np.uint32))
            lengths.append(np.bincount(np.array(e.word_ids, np.int64), minlength=len(group)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text; null texts have none."""
        if len(self.known) > self.keep:
            self._forget()
        # The tokenizer lowers letters and drops line feeds like spaces, so this only makes fewer distinct words.
        # Line feeds go first: pyarrow's ascii_lower misplaces the texts of a sliced array.
        plain = pc.ascii_lower(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "))
        parts = pc.split_pattern(plain, " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(words.indices)]
        found = pa.LargeListArray.from_arrays(self.starts, self.ids).take(pa.array(at))
        text_ends = np.append(0, np.cumsum(np.asarray(parts.value_lengths())))
        return found.values.to_numpy(), np.diff(np.asarray(found.offsets)[text_ends])


@lru_cache(1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files below ``folder``.

    ``folder`` must be a place that all executors reach: a mounted path or a
    URI that pyarrow opens.  Documents stand in ascending doc_id order, null
    ids first (stored as the lowest int64) and repeated ids by text; a null
    text counts as empty and still gets its end id.  An empty table gives no
    files.  Each file appears whole under its final name, so a task that is
    run again replaces its files with equal ones.

    Returns (file, n_docs, n_tokens), one row per file.
    """
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("tie", F.xxhash64("text"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
              .select("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = word_encoder(tokenizer_file)
        bits = bits_for(encode.tokenizer.get_vocab_size())
        part, n_files = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{part:08d}-{n_files:06d}.tok"
            every = np.concatenate(lengths)
            put_file(folder, name, file_bytes(np.concatenate(doc_ids), every, np.concatenate(ids), bits))
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(every)],
                                               "n_tokens": [int(every.sum())]})

        for batch in text_slices(batches):
            texts = batch.column("text")
            found, n = encode(texts)
            doc_ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
            ids.append(np.insert(found, np.cumsum(n), end_id))
            lengths.append(n + 1)
            size += pc.sum(pc.utf8_length(texts)).as_py()
            if size >= FILE_BYTES:
                yield flush()
                n_files += 1
                doc_ids, lengths, ids, size = [], [], [], 0
        if lengths:
            yield flush()

    return stored(placed.mapInArrow(write, "file string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold: (doc_id, start, n_tokens, ids_crc32) per document.

    ``files`` is the result of ``write_token_files``.  ``start`` counts the
    tokens of all documents before this one; ``ids_crc32`` is the crc32 of its
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(open_file(folder, row["file"]))
                starts, doc_ids = tokens.starts, tokens.doc_ids
                # Whole documents, about a million tokens at a time.
                cuts = np.unique([0, *np.searchsorted(starts, np.arange(0, starts[-1], 1 << 20)), len(doc_ids)])
                for a, b in zip(cuts[:-1], cuts[1:]):
                    ids = tokens.tokens(starts[a], starts[b]).astype("<u4")
                    at = starts[a:b + 1] - starts[a]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids[a:b], mask=doc_ids[a:b] == NULL_ID),
                        "start": row["first"] + starts[a:b],
                        "n_tokens": np.diff(at),
                        "ids_crc32": pa.array([zlib.crc32(ids[i:j]) for i, j in zip(at[:-1], at[1:])], pa.int64())})

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
