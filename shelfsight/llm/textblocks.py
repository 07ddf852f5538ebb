"""Words and word shingles of Arrow text columns as numpy arrays.

Operators that look at every word of a corpus run these helpers inside Spark's Arrow batches.
A word is a run of bytes outside ``\\x20\\x09-\\x0D``; A-Z counts as a-z unless told otherwise.
Words and shingles are represented by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_CHUNK = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_SHINGLE_FACTOR = np.uint64(0xD1342543DE82EF95)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_FACTOR, 2 * _CHUNK + 1)
_INVERSES = _powers(pow(_FACTOR, -1, 1 << 64), 2 * _CHUNK + 1)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry: the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; the spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        if ends[i] - begin > _CHUNK:
            digest = hashlib.blake2b(data[begin:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(ends, begin + _CHUNK, "right")))
        part = data[begin:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        a, b = starts[i:j] - begin, ends[i:j] - begin
        out[i:j] = (sums[b] - sums[a]) * _INVERSES[a]
        i = j
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more: the end)."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` words in a row, and the index of each text's first shingle.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words = np.diff(first)
    codes = hashes.copy()
    for k in range(1, min(width, len(hashes))):
        codes[:-k] = codes[:-k] * _SHINGLE_FACTOR + hashes[k:]
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = codes[np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])]
    for n in range(1, width):
        short = np.flatnonzero(words == n)
        whole = hashes[first[short]]
        for k in range(1, n):
            whole = whole * _SHINGLE_FACTOR + hashes[first[short] + k]
        out[bounds[short]] = whole + np.uint64(n)
    return mix(out), bounds


def short_runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``n`` words in a row as the shingle of a text of just these words, and the text of each."""
    at = np.arange(len(hashes) - n + 1)
    texts = np.searchsorted(first, at, "right") - 1
    inside = at + n <= first[texts + 1] if len(at) else np.empty(0, bool)
    at, texts = at[inside], texts[inside]
    codes = hashes[at]
    for k in range(1, n):
        codes = codes * _SHINGLE_FACTOR + hashes[at + k]
    return mix(codes + np.uint64(n)), texts


class HashCache:
    """Values by 64-bit key, computed once per key as long as they fit.

    Words repeat, so a task computes what depends on a word alone only for new words. Past
    ``max_keys`` the cache starts afresh; results never depend on it.
    """

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], max_keys: int = 500_000):
        self.compute, self.max_keys = compute, max_keys
        self.keys, self.values = np.empty(0, np.uint64), None

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of sorted distinct keys; ``compute`` gets the positions of the new ones."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        fresh = self.compute(new)
        if self.values is None:
            self.values = fresh[:0]
        out = np.empty((len(keys), *fresh.shape[1:]), fresh.dtype)
        known = np.ones(len(keys), bool)
        known[new] = False
        out[known], out[new] = self.values[at[known]], fresh
        if len(self.keys) + len(new) > self.max_keys:
            self.keys, self.values = keys, out
        elif len(new):
            where = np.searchsorted(self.keys, keys[new])
            self.keys = np.insert(self.keys, where, keys[new])
            self.values = np.insert(self.values, where, fresh, axis=0)
        return out
