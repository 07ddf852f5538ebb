"""Packs documents into training sequences in the order of a space-filling curve.

Every document becomes a vector of hashed words, projected to a few dimensions; its place on a
Hilbert curve through them is a single sortable number, and documents near each other on the
curve use similar words. The documents are range-sorted by that number, tokenised, and cut into
full sequences, so a sequence holds related text. What remains at the end of a range is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .textblocks import HashCache, slices, span_hashes, text_bytes, word_hashes

DIMENSIONS, BITS = 4, 8
SEPARATOR = 0


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (row of integers below ``2 ** bits``) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> k) & 1)
    return index


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert keys of texts by their words; a text without words lies in the middle of the space."""
    hashes, first = word_hashes(texts)
    words = np.maximum(np.diff(first), 1)
    grid = np.empty((len(texts), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        signs = np.concatenate([[0], np.cumsum(((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1)])
        z = (signs[first[1:]] - signs[first[:-1]]) / np.sqrt(words)
        grid[:, d] = (1 + np.tanh(z / 4)) / 2 * ((1 << BITS) - 1)
    return hilbert_index(grid, BITS)


class SegmentEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct segment once.

    Texts are cut before a space that follows a printable ASCII character. The tokenizer's split
    pattern lets a space only begin a word, so no token ever crosses such a cut.
    """

    def __init__(self, definition: str, max_segments: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.max_segments = Tokenizer.from_str(definition), max_segments
        self._clear()

    def _clear(self) -> None:
        self.cache, self.pool = HashCache(self._encode, max_keys=1 << 62), np.empty(0, np.uint32)

    def _encode(self, new: np.ndarray) -> np.ndarray:
        segments = [self.data[a:b].tobytes().decode() for a, b in zip(self.starts[new], self.ends[new])]
        ids, sizes = [self.pool], []
        for i in range(0, len(segments), 2000):  # few at a time: the library's results are large
            part = [e.ids for e in self.tokenizer.encode_batch_fast(segments[i:i + 2000], add_special_tokens=False)]
            sizes += map(len, part)
            ids.append(np.fromiter(chain.from_iterable(part), np.uint32))
        sizes = np.array(sizes, np.int64)
        begins = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate(ids)
        return np.stack([begins, sizes], axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.cache.keys) > self.max_segments:
            self._clear()
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        cut[offsets] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, index, segments = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.data, self.starts, self.ends = data, starts[index], ends[index]
        begins, sizes = self.cache.get(keys)[segments].T if len(keys) else np.zeros((2, 0), np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return np.split(ids, bounds[np.searchsorted(starts, offsets[1:-1])])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> SegmentEncoder:
    """The encoder of this Python worker, which goes on using its known segments from task to task."""
    return SegmentEncoder(definition)


class Packer:
    """Fills sequences with documents in the order they come; pieces are cut at sequence ends."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.waiting: deque[tuple[int, int, np.ndarray, int]] = deque()
        self.tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.tokens += len(ids)
        while self.tokens >= self.length:
            self._fill(self.length)

    def finish(self) -> None:
        while self.tokens:
            self._fill(1 << (self.tokens.bit_length() - 1))

    def _fill(self, size: int) -> None:
        offset = 0
        while offset < size:
            doc_id, start, ids, total = self.waiting.popleft()
            piece = ids[:size - offset]
            if len(piece) < len(ids):
                self.waiting.appendleft((doc_id, start + len(piece), ids[len(piece):], total))
            self.pieces.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total,
                                self.sequence, offset))
            offset += len(piece)
        self.tokens -= size
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces)) or [()] * len(PIECE_COLUMNS)
        self.pieces = []
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], PIECE_COLUMNS)


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer_path: str, *, length: int = 1024) -> DataFrame:
    """One row per piece of a document: where it begins, its length and checksum, and its place.

    Each document is its token ids followed by one separator (id 0); a null text counts as empty.
    Every id lies in exactly one piece, and every sequence has ``length`` ids or a power of two.
    Other columns are ignored; repeated rows are packed each on its own.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def curve_key(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(curve_keys(b.column(0))) for b in slices(
            [pa.record_batch([texts], ["text"])])] or [pa.array([], pa.int64())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, max_bytes=2 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                packer.add(doc_id, np.append(ids, np.uint32(SEPARATOR)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.withColumn("curve_key", curve_key("text"))
            .repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
            .select("doc_id", "text").mapInArrow(packed, ", ".join(f"{c} long" for c in PIECE_COLUMNS)))
