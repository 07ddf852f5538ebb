"""Finds benchmark items inside documents of any length.

Test items are short and documents can be huge, so their similarity says little; what counts is
how much of the item the document contains. Items are partitioned by size: of items with many
shingles the index keeps the minima under independent hash functions, of the smallest ones all
shingles. A document is a candidate for an item if it contains enough of these: it contains each
minimum with a probability equal to the containment, whatever the document's length. Candidates
are verified by the exact share of the item's distinct shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import without
from .textblocks import mix, shingles, short_runs, slices, word_hashes

MISS = 1e-9


def _needed(minima: int, containment: float) -> int:
    """How many of ``minima`` a true match has at least, but for a chance of ``MISS``."""
    missed, k = 0.0, 0
    while (missed := missed + comb(minima, k) * containment ** k * (1 - containment) ** (minima - k)) < MISS:
        k += 1
    return max(k, 1)


class ItemIndex:
    """Minimum shingles of a block of test items by size class, and their full shingle sets."""

    def __init__(self, items: pa.Table, width: int, containment: float, minima: int):
        hashes, first = word_hashes(items.column("text").combine_chunks())
        codes, bounds = shingles(hashes, first, width)
        self.width, self.short = width, [n for n in range(1, width) if (np.diff(first) == n).any()]
        sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.ids = items.column("item_id").to_pylist()
        self.sizes = np.array([len(s) for s in sets])
        self.full = self._postings(sets)
        keep, need = [], np.ones(len(sets), np.int64)
        salts = mix(np.arange(1, minima + 1, dtype=np.uint64))
        for i, s in enumerate(sets):
            if len(s) > minima:
                keep.append(s[np.argmin(mix(s[None, :] ^ salts[:, None]), axis=1)])
                need[i] = _needed(minima, containment)
            else:
                keep.append(s)
                need[i] = max(np.ceil(containment * len(s) - 1e-9), 1)
        self.minima, self.need = self._postings(keep), need
        self.flags = np.zeros(1 << 24, bool)
        self.flags[self.full[0] >> np.uint64(40)] = True

    @staticmethod
    def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Shingles in order, with the item of each; a minimum of several hash functions comes as often."""
        codes = np.concatenate([*sets, np.empty(0, np.uint64)])
        items = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(codes, kind="stable")
        return codes[order], items[order]

    @staticmethod
    def _hits(postings: tuple[np.ndarray, np.ndarray], codes: np.ndarray, n: int) -> np.ndarray:
        a, b = np.searchsorted(postings[0], codes), np.searchsorted(postings[0], codes, "right")
        where = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        return np.bincount(postings[1][where], minlength=n)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of every candidate among texts given by their words."""
        codes, bounds = shingles(hashes, first, self.width)
        likely = np.flatnonzero(self.flags[codes >> np.uint64(40)])
        codes, docs = codes[likely], np.searchsorted(bounds, likely, "right") - 1
        for n in self.short:
            runs, texts = short_runs(hashes, first, n)
            likely = np.flatnonzero(self.flags[runs >> np.uint64(40)])
            codes, docs = np.append(codes, runs[likely]), np.append(docs, texts[likely])
        order = np.argsort(docs, kind="stable")
        codes, docs = codes[order], docs[order]
        for part in np.split(np.arange(len(docs)), np.flatnonzero(np.diff(docs)) + 1) if len(docs) else []:
            found = np.unique(codes[part])
            candidates = np.flatnonzero(self._hits(self.minima, found, len(self.ids)) >= self.need)
            if len(candidates):
                shared = self._hits(self.full, found, len(self.ids))
                yield from ((docs[part[0]], i, shared[i]) for i in candidates)


def find_leaks(docs: DataFrame, items: DataFrame, *, width: int = 5, containment: float = 0.8,
               minima: int = 24, items_per_pass: int = 50_000) -> DataFrame:
    """One row per document and test item it contains: ``doc_id, item_id, n_shared, n_item, containment``.

    A match holds at least ``containment`` of the item's distinct shingles of ``width`` words. An
    item with fewer words is one shingle, found wherever a document has these words in a row. Null and empty texts match nothing. Items with equal texts each give their own rows;
    rows repeated in ``docs`` or ``items`` repeat their matches. Matches of an item
    without an id have a null ``item_id``.

    The items are the fixed query set and go to the tasks in blocks of ``items_per_pass``, each
    with its own pass over the documents, so a benchmark of any size fits; documents are read as
    they lie, without a shuffle.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    passes = max(1, -(-items.count() // items_per_pass))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, n_shared long, n_item long, containment double"

    def one_pass(block: DataFrame) -> DataFrame:
        table = block.toArrow()

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(table, width, containment, minima)
            for batch in slices(batches):
                ids = batch.column("doc_id")
                hits = [(ids[int(d)].as_py(), index.ids[i], int(n), int(index.sizes[i]), n / index.sizes[i])
                        for d, i, n in index.search(*word_hashes(batch.column("text")))
                        if n >= containment * index.sizes[i] - 1e-9]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*hits) if hits else [[]] * 5, [
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()])],
                    ["doc_id", "item_id", "n_shared", "n_item", "containment"])

        return rows.mapInArrow(found, schema)

    if passes == 1:
        return one_pass(items)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    out = one_pass(items.where(part == 0))
    for k in range(1, passes):
        out = out.unionAll(one_pass(items.where(part == k)))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that contain no test item, with all their columns.

    Settings are those of :func:`find_leaks`. A document without an id can't be matched and stays.
    """
    return without(docs, find_leaks(docs, items, **settings))
