"""Aligns the tokens of two tokenizers over whole texts and rates the token pairs that meet.

Two token sequences of one text are cut into groups wherever a token of each ends at the same
byte. Tokens whose bytes overlap are linked.

The alignment of a text is put together from fragments. A fragment covers a range of the text and
holds an open head, closed groups and an open tail; joining two neighbours closes what lies
between them, and the result doesn't depend on the order of joining. Texts are cut where neither
tokenizer can have a token across: before a space between two printable characters that no piece
holds next to each other. What stands between two such places is aligned once per task and looked
up after that. Texts of over ``chunk`` bytes are cut into byte ranges that Spark deals to all
tasks; the fragments are then joined level by level.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import fresh_dir
from .textblocks import slices

SPACE_MARK = "▁"
FAN_IN = 16
B_IDS = 1 << 20  # a linked pair is the A id times this plus the B id
GROUPS = "groups string, pairs array<long>, times array<int>, n_a long, n_b long, n_groups long"
FRAGMENT = f"row long, node long, head string, tail string, cut boolean, valid boolean, {GROUPS}"


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Closed(NamedTuple):
    """Finished groups of a range: their text, linked id pairs with how often each occurs, and sizes.

    Every group ends with a semicolon here; results leave out the last one.
    """

    groups: str
    pairs: np.ndarray
    times: np.ndarray
    n_a: int
    n_b: int
    n_groups: int


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B), each distinct segment once."""

    def __init__(self, definition: str, model: bytes, max_segments: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = _byte_alphabet()
        self.a_bytes = {i: bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode()
                        for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(pieces)}
        joined = {p[i - 1] for p in pieces for i in range(1, len(p)) if p[i] == SPACE_MARK} - {SPACE_MARK}
        # U+180E counts as white space in some versions of Unicode only.
        self.between = re.compile(rf" (?<=[^\s\u180e{re.escape(''.join(sorted(joined)))}] )(?=[^\s\u180e])")
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_sizes = np.array([len(x) for x in self.b_bytes.values()])
        self.max_segments = max_segments
        self.known: dict[str, int] = {}
        self.texts: list[str | None] = []
        self.sizes, self.pairs, self.used = np.zeros((1, 4), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keep only the segments that came up again after they were learned."""
        kept = np.flatnonzero(self.used > 1) if self.used.sum() > len(self.used) else np.empty(0, np.int64)
        kept = kept[:self.max_segments // 2]
        keep, begins = np.zeros(len(self.texts), bool), self.sizes[:, 0]
        keep[kept] = True
        n_links = np.diff(begins)
        self.pairs = self.pairs[np.repeat(keep, n_links)]
        self.known = {s: i for i, s in enumerate(s for s, k in zip(self.known, keep.tolist()) if k)}
        self.texts = [self.texts[i] for i in kept.tolist()]
        self.sizes = np.concatenate([self.sizes[:1], self.sizes[1:][keep]])
        self.sizes[1:, 0] = np.cumsum(n_links[keep])
        self.used = np.zeros(len(kept), np.int64)

    @staticmethod
    def _decoded(entries: Mapping[int, bytes], ids: list[int]) -> bytes:
        return b"".join(map(entries.__getitem__, ids))

    def _encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for all segments in a row, and the bytes of each segment, 0 where bytes got lost.

        Segments that the split pattern finds again in their joined text are one text for A; B is faster one by one.
        """
        text = " ".join(segments)
        joined = len(segments) > 1 and len(self.between.split(text)) == len(segments)
        texts = [text] if joined else segments
        a = list(chain.from_iterable(e.ids for e in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)))
        b = list(chain.from_iterable(self.b.encode(segments, num_threads=1)))
        raw = "".join(f" {t}" for t in texts).encode()
        if raw == self._decoded(self.b_bytes, b) and (self.a.normalizer is None or raw == self._decoded(self.a_bytes, a)):
            return np.array(a, np.int64), np.array(b, np.int64), np.array([len(s.encode()) + 1 for s in segments])
        if len(segments) == 1:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        half = len(segments) // 2
        return tuple(map(np.concatenate, zip(self._encode(segments[:half]), self._encode(segments[half:]))))

    def learn(self, segments: list[str]) -> None:
        """Align segments that aren't known yet, all at once: they lie one after another."""
        a, b, n_bytes = map(np.concatenate, zip(*[self._encode(segments[k:k + 200]) for k in range(0, len(segments), 200)]))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.union1d(a_ends, b_ends)
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = a[at_a] * B_IDS + b[at_b] if len(ends) else self.pairs[:0]
        both = ends[(a_ends[at_a] == ends) & (b_ends[at_b] == ends)] if len(ends) else ends
        # Every id is written with what follows it: a comma, or the end of its half of the group.
        order = np.argsort(np.concatenate([np.searchsorted(both, a_ends) * 2, np.searchsorted(both, b_ends) * 2 + 1]), kind="stable")
        marks = np.concatenate([np.isin(a_ends, both) * 1, np.isin(b_ends, both) * 2])
        written = [f"{i}{',|;'[m]}" for i, m in zip(np.concatenate([a, b])[order].tolist(), marks[order].tolist())]
        segment_ends = np.cumsum(n_bytes)
        n_a, n_b, n_groups = (np.diff(np.searchsorted(x, segment_ends, "right"), prepend=0) for x in (a_ends, b_ends, both))
        cuts = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[i:j]) or None for i, j in zip([0, *cuts], cuts)]
        self.known.update(zip(segments, range(len(self.texts), len(self.texts) + len(segments))))
        self.texts += groups
        sizes = [np.searchsorted(ends, segment_ends, "right") + len(self.pairs), n_a, n_b, n_groups]
        self.sizes = np.concatenate([self.sizes, np.stack(sizes, axis=1)])
        self.pairs = np.concatenate([self.pairs, links])

    def close(self, texts: list[list[str]]) -> list[Closed | None]:
        """The groups of texts given as segments; None where bytes got lost."""
        if len(self.known) > self.max_segments:
            self._forget()
        if new := [s for s in dict.fromkeys(chain.from_iterable(texts)) if s not in self.known]:
            self.learn(new)
        codes = [np.fromiter(map(self.known.__getitem__, t), np.int64, len(t)) for t in texts]
        flat = np.concatenate([*codes, np.empty(0, np.int64)])
        text = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        self.used = np.bincount(flat, minlength=len(self.texts)) + np.append(self.used, np.zeros(len(self.texts) - len(self.used), np.int64))
        begins = self.sizes[:, 0]  # row i + 1 belongs to segment i and begins with the end of its links
        n_links = begins[flat + 1] - begins[flat]
        before = np.cumsum(n_links) - n_links
        links = self.pairs[np.arange(n_links.sum()) + np.repeat(begins[flat] - before, n_links)]
        ids, code = np.unique(links, return_inverse=True)
        found, times = np.unique(np.repeat(text, n_links) * max(len(ids), 1) + code, return_counts=True)
        cuts = np.searchsorted(found, np.arange(len(texts) + 1) * max(len(ids), 1))
        found = ids[found % max(len(ids), 1)] if len(found) else found
        sums = [np.bincount(text, self.sizes[flat + 1, k], len(texts)).astype(np.int64) for k in (1, 2, 3)]
        out = []
        for t, c in enumerate(codes):
            groups = [self.texts[i] for i in c.tolist()]
            span = slice(cuts[t], cuts[t + 1])
            out.append(None if None in groups else
                       Closed("".join(groups), found[span], times[span], *(int(s[t]) for s in sums)))
        return out


@lru_cache(maxsize=1)
def shared_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(definition, model)


def _closed_columns(closed: list[Closed | None]) -> list[pa.Array]:
    """The columns of ``GROUPS``."""
    empty = Closed("", np.empty(0, np.int64), np.empty(0, np.int64), 0, 0, 0)
    closed = [c or empty for c in closed]
    cuts = np.cumsum([0, *(len(c.pairs) for c in closed)]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([empty.pairs, *(x[k] for x in closed)]), kind))
             for k, kind in ((1, pa.int64()), (2, pa.int32()))]
    return [pa.array([c.groups for c in closed], pa.string()), *lists,
            *[pa.array([c[k] for c in closed], pa.int64()) for k in (3, 4, 5)]]


def _merge(parts: list[Closed]) -> Closed:
    """Closed groups of neighbouring ranges as one."""
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(at, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.int64)
    return Closed("".join(p.groups for p in parts), pairs, times, *(sum(p[k] for p in parts) for k in (3, 4, 5)))


class Fragment(NamedTuple):
    """A range of a text: text not closed yet at both ends, and closed groups between.

    Without any place to cut, all of it is in ``head``. ``valid`` is false if bytes got lost.
    """

    head: str
    tail: str
    cut: bool
    valid: bool
    closed: Closed


NOTHING = Closed("", np.empty(0, np.int64), np.empty(0, np.int64), 0, 0, 0)


def fragment(aligner: Aligner, text: str) -> Fragment:
    """The fragment of a part of a text."""
    parts = aligner.between.split(text)
    if len(parts) == 1:
        return Fragment(text, "", False, True, NOTHING)
    closed = aligner.close([parts[1:-1]])[0]
    return Fragment(parts[0], parts[-1], True, closed is not None, closed or NOTHING)


def join(aligner: Aligner, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; joining is associative."""
    parts = aligner.between.split((left.tail if left.cut else left.head) + right.head)
    if not left.cut and not right.cut and len(parts) == 1:
        return Fragment(parts[0], "", False, True, NOTHING)
    head = left.head if left.cut else parts.pop(0)
    tail = right.tail if right.cut else parts.pop()
    middle = aligner.close([parts])[0]
    return Fragment(head, tail, True, left.valid and right.valid and middle is not None,
                    _merge([left.closed, middle or NOTHING, right.closed]))


def finish(aligner: Aligner, whole: Fragment) -> Closed | None:
    """The groups of a whole text, whose ends close its first and last segment."""
    if not whole.valid:
        return None
    ends = aligner.close([[whole.head], [whole.tail] if whole.cut else []])
    return _merge([ends[0], whole.closed, ends[1]]) if None not in ends else None


def _fragment_batch(rows: list[tuple[int, int]], found: list[Fragment]) -> pa.RecordBatch:
    columns = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
    columns += [pa.array([f[k] for f in found], kind) for k, kind in ((0, pa.string()), (1, pa.string()), (2, pa.bool_()), (3, pa.bool_()))]
    return pa.record_batch([*columns, *_closed_columns([f.closed for f in found])], [c.split()[0] for c in FRAGMENT.split(", ")])


def _fragments(table: pa.Table) -> list[tuple[int, Fragment]]:
    """(node, fragment) of every row."""
    rows = table.to_pydict()
    closed = [Closed(g, np.array(p, np.int64), np.array(t, np.int64), *n) for g, p, t, *n in
              zip(*(rows[c] for c in ("groups", "pairs", "times", "n_a", "n_b", "n_groups")))]
    return list(zip(rows["node"], map(Fragment, rows["head"], rows["tail"], rows["cut"], rows["valid"], closed)))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_model_path: str, *, chunk: int = 1 << 16) -> DataFrame:
    """One row per document: ``doc_id, groups, pairs, times, n_a, n_b, n_groups``.

    Every text is encoded behind one space: by the byte-level tokenizer at ``byte_level_path`` (A)
    and by the sentencepiece model at ``piece_model_path`` (B), which adds that space itself.
    Strings of special tokens are ordinary text. ``groups`` lists the groups in order as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked pairs, each as
    ``A id * B_IDS + B id``, and ``times`` how often each is linked.

    Null and empty texts, and texts whose bytes a tokenizer doesn't give back, have no tokens.
    Repeated rows are aligned each on its own; other columns are ignored; an empty table gives no
    rows. Texts of over ``chunk`` bytes are aligned in ranges of that size.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as f, open(piece_model_path, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    names = [c.split()[0] for c in GROUPS.split(", ")]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*files.value)
        for batch in slices(batches, max_bytes=1 << 20):
            texts = [aligner.between.split(t) if t else [] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), *_closed_columns(aligner.close(texts))], ["doc_id", *names])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                data, begin, parts = text.encode(), 0, []
                while begin < len(data):
                    end = min(begin + chunk, len(data))
                    while end < len(data) and data[end] & 0xC0 == 0x80:  # a range ends between characters
                        end += 1
                    parts.append(data[begin:end].decode())
                    begin = end
                columns = [doc_id] * len(parts), [row] * len(parts), range(len(parts))
                yield pa.record_batch([*[pa.array(c, pa.int64()) for c in columns], pa.array(parts)],
                                      ["doc_id", "row", "node", "text"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*files.value)
        for batch in slices(batches):
            row, node, text = (batch.column(c).to_pylist() for c in ("row", "node", "text"))
            yield _fragment_batch(list(zip(row, node)), [fragment(aligner, t) for t in text])

    def joined(key: tuple, table: pa.Table) -> pa.Table:
        aligner = shared_aligner(*files.value)
        parts = [f for _, f in sorted(_fragments(table), key=lambda x: x[0])]
        whole = reduce(lambda left, right: join(aligner, left, right), parts)
        return pa.Table.from_batches([_fragment_batch([(key[0].as_py(), key[1].as_py())], [whole])])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*files.value)
        for batch in batches:
            for i, (_, f) in enumerate(_fragments(pa.Table.from_batches([batch]))):
                yield pa.record_batch([batch.column("row").slice(i, 1), *_closed_columns([finish(aligner, f)])], ["row", *names])

    size, listed = F.octet_length("text"), F.rtrim("groups", F.lit(";"))
    short = rows.where(size <= chunk).mapInArrow(aligned, f"doc_id long, {GROUPS}")
    path = fresh_dir(spark, "long-texts")
    (rows.where(size > chunk).withColumn("row", F.monotonically_increasing_id())
     .mapInArrow(ranges, "doc_id long, row long, node long, text string").write.parquet(path))
    parts = spark.read.parquet(path)
    last = parts.agg(F.max("node")).first()[0]
    if last is None:
        return short.withColumn("groups", listed)
    found = parts.drop("doc_id").repartition("row", "node").mapInArrow(opened, FRAGMENT)
    while last:
        above = F.floor(F.col("node") / FAN_IN).cast("long").alias("above")
        found = found.groupBy("row", above).applyInArrow(joined, FRAGMENT)
        last //= FAN_IN
    whole = found.mapInArrow(finished, f"row long, {GROUPS}")
    return short.unionByName(parts.where("node = 0").select("doc_id", "row").join(whole, "row").drop("row")).withColumn("groups", listed)


def rate_links(aligned: DataFrame, *, common_share: float = 2e-7) -> DataFrame:
    """The stored rows of :func:`align_tokens` with ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that link it. ``count_sum`` adds up the counts of a
    document's links, and ``n_best`` tells how many of them are with the partner, or one of the
    partners, that the A token meets in most documents.

    Pairs that make up at least ``common_share`` of all are limited in number by that, and every
    task looks them up; the rest are joined by key. ``aligned`` must be a stored table and have a
    column ``row`` that numbers its rows.
    """
    spark = aligned.sparkSession
    path = fresh_dir(spark, "pair-counts")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    a_id = F.shiftright("pair", 20).cast("int").alias("a")
    counts.withColumn("a", a_id).write.parquet(path)
    counts = spark.read.parquet(path)
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    least = max(2.0, common_share * (counts.agg(F.sum("n")).first()[0] or 0))
    common = rated.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast((common.column("pair").to_numpy(), np.append(common.column("n").to_numpy(), 0),
                                           np.append(common.column("best").to_numpy().astype(np.int64), 0)))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row of the batch, pair, times, place among the common pairs or one past them) of each pair."""
        pairs, times = batch.column("pairs"), batch.column("times")
        row = np.repeat(np.arange(batch.num_rows), pairs.value_lengths().to_numpy())
        pair, times, keys = pairs.flatten().to_numpy(), times.flatten().to_numpy(), shared.value[0]
        at = np.searchsorted(keys, pair)
        if len(keys):
            at[keys[np.minimum(at, len(keys) - 1)] != pair] = len(keys)
        return row, pair, times, at

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, times, at = look_up(batch)
            _, n, best = shared.value
            sums = [np.bincount(row, w, batch.num_rows).astype(np.int64) for w in (times, times * best[at], times * n[at])]
            yield pa.record_batch([*[batch.column(c) for c in kept.fieldNames()], *map(pa.array, sums)],
                                  [*kept.fieldNames(), "n_links", "_best", "_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pair, times, at = look_up(batch)
            rare = at == len(shared.value[0])
            rows = batch.column("row").to_numpy()[row[rare]]
            yield pa.record_batch([pa.array(rows), pa.array(pair[rare]), pa.array(times[rare], pa.int32())], ["row", "pair", "times"])

    kept = aligned.drop("pairs", "times").schema
    rare = (aligned.select("row", "pairs", "times").mapInArrow(others, "row long, pair long, times int").join(rated.where(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("best_rare"), F.sum(F.col("times") * F.col("n")).alias("sum_rare")))
    sums = T.StructType([*kept.fields, *[T.StructField(c, T.LongType()) for c in ("n_links", "_best", "_sum")]])
    zero = F.lit(0)
    return (aligned.mapInArrow(summed, sums).join(rare, "row", "left")
            .withColumns({"n_best": F.col("_best") + F.coalesce("best_rare", zero),
                          "count_sum": F.col("_sum") + F.coalesce("sum_rare", zero)})
            .drop("row", "_best", "_sum", "best_rare", "sum_rare"))
