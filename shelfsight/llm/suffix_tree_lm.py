"""Language-model scores from a probabilistic suffix tree over words, next to a unigram base.

The state for predicting a word is the longest run of up to two words before it that is a state of
the tree; if none is, the word's own frequency serves. A context becomes a state if a leave-one-out
likelihood-ratio test shows that its next words differ from what its own shorter suffix predicts.
Its distribution is smoothed with that of the shorter suffix.

All counts cover the whole training corpus and every word in it. Each position is sent to a group
where all positions with its context come together. A hot context has more positions than a group
should hold: its positions are spread over groups by what lies before it, or by the next word, and
whether it is a state is found from its next words beforehand. Tasks look up frequent words, alone
and after hot contexts. How often the others occur is joined to the groups that need it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .textblocks import mix, slices, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)
RARE = np.uint64(1 << 63)
HALF = np.uint64(32)
LOW = np.uint64((1 << 32) - 1)
MIN_GAIN = 1e-6
HOT_SHARE = 0.003

DOCUMENTS, RUNS = range(2)
PACKED = "bucket long, chunk long, kind int, size int, packed binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and one end, and the index of its first token."""
    hashes, first = word_hashes(texts)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _sums(batches: Iterator[pa.RecordBatch], keys_of: Callable[[pa.RecordBatch], np.ndarray],
          max_keys: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of the keys of all batches of a task; past ``max_keys`` different ones the sums so far are passed on."""
    def record(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["token", "n"])

    keys, n = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in slices(batches, max_bytes=8 << 20):
        new, n_new = np.unique(keys_of(batch), return_counts=True)
        at, known = _find(keys, new)
        n[at[known]] += n_new[known]
        where = np.searchsorted(keys, new[~known])
        keys, n = np.insert(keys, where, new[~known]), np.insert(n, where, n_new[~known])
        if len(keys) > max_keys:
            yield record(keys, n)
            keys, n = keys[:0], n[:0]
    yield record(keys, n)


def count_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``token, n``: how often each key occurs in all texts; equal ones are summed up in the tasks first."""
    return (docs.select("text").mapInArrow(lambda batches: _sums(batches, keys_of), "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in order, how often each occurs, and the chance of an unseen word."""

    keys: np.ndarray
    n: np.ndarray
    total: int
    unseen_chance: float

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Second last word, last word and word of every position, and the index of each text's first one.

        A frequent word is its index, another one its hash with the top bit set. What lies before a
        text is a start mark.
        """
        codes, first = tokens(texts)
        distinct, word = np.unique(codes, return_inverse=True)
        at, found = _find(self.keys, distinct)
        words = np.where(found, at.astype(np.uint64), distinct | RARE)[word]
        start = np.uint64(np.searchsorted(self.keys, START))
        last = np.roll(words, 1)
        last[first[:-1]] = start
        second = np.roll(last, 1)
        second[first[:-1]] = start
        return second, last, words, first

    def counts(self, words: np.ndarray) -> np.ndarray:
        return np.where(words < RARE, self.n[np.where(words < RARE, words, 0).astype(np.int64)], 0)

    def chances(self, n: np.ndarray) -> np.ndarray:
        """Probability without a context of words that occur ``n`` times."""
        return np.where(n > 0, n / (self.total + 1), self.unseen_chance)


class OtherCounts(NamedTuple):
    """How often words occur that the tasks don't list, alone (context 0) or after a hot context."""

    keys: np.ndarray
    n: np.ndarray

    @staticmethod
    def key(contexts: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        return mix(words + np.asarray(contexts, np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    @classmethod
    def of(cls, table: pa.Table) -> OtherCounts:
        keys = cls.key(table.column("context").to_numpy(), table.column("word").to_numpy().view(np.uint64))
        keys, first = np.unique(keys, return_index=True)
        return cls(keys, table.column("n").to_numpy()[first])

    def get(self, contexts: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        at, found = _find(self.keys, self.key(contexts, words))
        return np.where(found, self.n[at], 0) if len(self.n) else np.zeros(len(words), np.int64)


NO_COUNTS = OtherCounts(np.empty(0, np.uint64), np.empty(0, np.int64))


class HotContexts(NamedTuple):
    """Contexts with many positions, how they are smoothed, and their frequent next words.

    ``grams`` are context index and word in one number. A context that is no state has equal weights.
    """

    contexts: np.ndarray
    shorter_weight: np.ndarray
    weight: np.ndarray
    grams: np.ndarray
    n: np.ndarray

    def listed(self, at: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word after the context with index ``at`` is in the list, and whether it is there."""
        where, found = _find(self.grams, (at.astype(np.uint64) << HALF) | (words & LOW))
        return where, found & (words < RARE)

    def counts(self, at: np.ndarray, words: np.ndarray, first_id: int, others: OtherCounts) -> np.ndarray:
        where, found = self.listed(at, words)
        n = np.zeros(len(words), np.int64)
        n[found] = self.n[where[found]]
        n[~found] = others.get(at[~found] + first_id, words[~found])
        return n

    def smooth(self, at: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probability of words that occur ``n`` times after their context."""
        back, norm = self.shorter_weight[at], self.weight[at]
        return np.where(norm > back, (n + back * shorter) / norm, shorter)


def after_context(contexts: np.ndarray, words: np.ndarray, learned: np.ndarray, shorter: np.ndarray,
                  prior: float) -> np.ndarray:
    """Probability of each word after its context, or ``shorter`` where the context is no state.

    All positions with the same context must be given; those with ``learned`` are training text.
    """
    context = np.unique(contexts, return_inverse=True)[1]
    gram = np.unique(mix(contexts) + words * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)[1]
    n, total = np.bincount(gram, learned)[gram], np.bincount(context, learned)[context]
    at = np.flatnonzero(learned)
    gains = np.log10((n[at] - 1 + prior * shorter[at]) / ((total[at] - 1 + prior) * shorter[at]))
    state = np.bincount(context[at], gains, context.max(initial=0) + 1) > MIN_GAIN
    return np.where(state[context], (n + prior * shorter) / (total + prior), shorter)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte numbers, compressed byte by byte of equal weight."""
    flat = np.concatenate([np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.ravel() for c in columns])
    return pa.compress(flat.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, *types: type) -> list[np.ndarray]:
    flat = np.frombuffer(pa.decompress(packed, 8 * size * len(types), "zstd", asbytes=True), np.uint8)
    return [np.ascontiguousarray(c.T).view(t).ravel() for c, t in zip(flat.reshape(len(types), 8, size), types)]


class SuffixTree(NamedTuple):
    """What every task knows of the tree, and the steps that find the rest in groups."""

    vocabulary: Vocabulary
    after_word: HotContexts
    after_pair: HotContexts
    buckets: int
    prior: float

    def _hot(self, second: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the last word and of the word pair among the hot contexts, each with whether it is one."""
        word_at, word_hot = _find(self.after_word.contexts, last)
        pair_at, pair_hot = _find(self.after_pair.contexts, (second << HALF) | (last & LOW))
        return word_at, word_hot, pair_at, pair_hot & word_hot & (second < RARE)

    def _groups(self, second: np.ndarray, last: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A key for the shortest context of each position that is not hot, the word included if all are."""
        _, word_hot, _, pair_hot = self._hot(second, last)
        keys = last.copy()
        keys[word_hot] += mix(second[word_hot])
        keys[pair_hot] = mix(keys[pair_hot]) + words[pair_hot]
        return mix(keys)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> HALF) * np.uint64(self.buckets)) >> HALF

    def wanted(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Which counts that are not listed each bucket needs for its positions."""
        second, last, words, _ = self.vocabulary.runs(batch.column("text"))
        buckets = self._buckets(self._groups(second, last, words))
        word_at, word_hot, pair_at, pair_hot = self._hot(second, last)
        rare = np.flatnonzero(words >= RARE)
        positions, contexts = [rare], [np.zeros(len(rare), np.int64)]
        for hot, at, known, first_id in ((word_hot, word_at, self.after_word, 1),
                                         (pair_hot, pair_at, self.after_pair, 1 + len(self.after_word.contexts))):
            hot = np.flatnonzero(hot)
            hot = hot[~known.listed(at[hot], words[hot])[1]]
            positions.append(hot)
            contexts.append(at[hot] + first_id)
        at, contexts = np.concatenate(positions), np.concatenate(contexts)
        once = np.unique(OtherCounts.key(contexts, words[at]) + buckets[at], return_index=True)[1]
        return pa.record_batch([pa.array(buckets[at[once]].astype(np.int64)), pa.array(contexts[once]),
                                pa.array(words[at[once]].view(np.int64))], ["bucket", "context", "word"])

    def split(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Pack the positions by bucket, and what is known of the documents without them."""
        second, last, words, first = self.vocabulary.runs(batch.column("text"))
        n_docs, chunk = batch.num_rows, batch.column("row")[0].as_py()
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
        docs = np.repeat(np.arange(n_docs), np.diff(first))
        n = self.vocabulary.counts(words)
        ids = batch.column("doc_id")
        yield (chunk % self.buckets, chunk, DOCUMENTS, n_docs, _pack(
            ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64),
            held_out.astype(np.int64), np.diff(first).astype(np.int64), np.bincount(docs, n > 0, n_docs),
            np.bincount(docs, np.log10(n + 1.0), n_docs)))
        del n
        marks = (docs * 2 + np.repeat(~held_out, np.diff(first))).astype(np.uint64)
        buckets = self._buckets(self._groups(second, last, words))
        # Positions of a bucket may have any order; in this one, similar numbers lie together and pack well.
        order = np.argsort((buckets << np.uint64(44)) | ((last >> np.uint64(63)) << np.uint64(43))
                           | ((last & np.uint64((1 << 23) - 1)) << np.uint64(20)) | (second & np.uint64((1 << 20) - 1)))
        for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if len(order) else []:
            yield int(buckets[part[0]]), chunk, RUNS, len(part), _pack(*[c[part] for c in (second, last, words, marks)])

    def score_bucket(self, table: pa.Table, others: OtherCounts) -> Iterator[tuple]:
        """Sums per document of what the positions of one bucket add."""
        rows = table.to_pylist()
        for r in rows:
            if r["kind"] == DOCUMENTS:
                yield tuple(r.values())
        own = [r for r in rows if r["kind"] == RUNS]
        if not own:
            return
        ends = np.cumsum([r["size"] for r in own])
        second, last, words, marks = np.empty((4, ends[-1]), np.uint64)
        for r, end in zip(own, ends):
            for column, part in zip((second, last, words, marks), _unpack(r.pop("packed"), r["size"], *[np.uint64] * 4)):
                column[end - r["size"]:end] = part
        values = np.log10(self._probabilities(second, last, words, (marks & np.uint64(1)) > 0, others))
        for r, a, b in zip(own, [0, *ends[:-1]], ends):
            docs, at = np.unique(marks[a:b] >> np.uint64(1), return_inverse=True)
            rare = np.flatnonzero(words[a:b] >= RARE)
            n = others.get(0, words[a:b][rare])
            yield 0, r["chunk"], RUNS, len(docs), _pack(
                docs, np.bincount(at[rare], n > 0, len(docs)), np.bincount(at[rare], np.log10(n + 1.0), len(docs)),
                np.bincount(at, values[a:b]))

    def _probabilities(self, second: np.ndarray, last: np.ndarray, words: np.ndarray, learned: np.ndarray,
                       others: OtherCounts = NO_COUNTS, parts: int = 8) -> np.ndarray:
        """Probability of each word; contexts are taken in several parts, which need less memory than all at once."""
        part, out = np.empty(len(words), np.uint8), np.empty(len(words))
        for begin in range(0, len(words), 1 << 18):
            at = slice(begin, begin + (1 << 18))
            part[at] = self._groups(second[at], last[at], words[at]) % np.uint64(parts)
        for i in range(parts):
            at = np.flatnonzero(part == i)
            out[at] = self._after_contexts(second[at], last[at], words[at], learned[at], others)
        return out

    def _after_contexts(self, second: np.ndarray, last: np.ndarray, words: np.ndarray, learned: np.ndarray,
                        others: OtherCounts) -> np.ndarray:
        n, rare = self.vocabulary.counts(words), words >= RARE
        n[rare] = others.get(0, words[rare])
        p = self.vocabulary.chances(n)
        word_at, word_hot, pair_at, pair_hot = self._hot(second, last)
        for known, at, hot, first_id, contexts in (
                (self.after_word, word_at, word_hot, 1, last),
                (self.after_pair, pair_at, pair_hot, 1 + len(self.after_word.contexts), mix(second) + last)):
            n = known.counts(at[hot], words[hot], first_id, others)
            p[hot] = known.smooth(at[hot], n, p[hot])
            p[~hot] = after_context(contexts[~hot], words[~hot], learned[~hot], p[~hot], self.prior)
        return p


def _sum_chunk(table: pa.Table) -> pa.Table:
    """One row per document from the packed sums of its chunk."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["size"], r["packed"]))
    ids, valid, held_out, n_tokens, known, base = _unpack(rows[0]["packed"], rows[0]["size"], *[np.int64] * 4, *[np.float64] * 2)
    score = np.zeros(len(ids))
    for r in rows[1:]:
        docs, *sums = _unpack(r["packed"], r["size"], np.uint64, *[np.float64] * 3)
        for total, part in zip((known, base, score), sums):
            total[docs.astype(np.int64)] += part
    return pa.table({"doc_id": pa.array(ids, mask=valid == 0), "held_out": pa.array(held_out > 0), "n_tokens": n_tokens,
                     "n_known": np.rint(known).astype(np.int64), "base": base, "score": score})


def _packed_rows(rows: Iterator[tuple]) -> pa.Table:
    types = [("bucket", pa.int64()), ("chunk", pa.int64()), ("kind", pa.int32()), ("size", pa.int32()), ("packed", pa.binary())]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, types)], [name for name, _ in types])


def _next_words(training: DataFrame, vocabulary: Vocabulary, contexts: np.ndarray, pairs: bool, first_id: int) -> DataFrame:
    """``context, word, n``: how often each word follows each of the contexts, which are numbered from ``first_id``."""
    shared = training.sparkSession.sparkContext.broadcast((vocabulary, contexts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, contexts = shared.value
        for batch in slices(batches, max_bytes=8 << 20):
            second, last, words, _ = vocabulary.runs(batch.column("text"))
            at, found = _find(contexts, (second << HALF) | (last & LOW) if pairs else last)
            found &= (last < RARE) & ((second < RARE) | (not pairs))
            at, words = at[found] + first_id, words[found]
            _, first, n = np.unique(OtherCounts.key(at, words), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(at[first]), pa.array(words[first].view(np.int64)), pa.array(n)], ["context", "word", "n"])

    return (training.select("text").mapInArrow(count, "context long, word long, n long")
            .groupBy("context", "word").agg(F.sum("n").alias("n")))


def _learn_hot(next_words: DataFrame, contexts: np.ndarray, totals: np.ndarray, first_id: int, least: float, prior: float,
               shorter: Callable[[pa.RecordBatch], np.ndarray]) -> HotContexts:
    """Test the contexts by all their next words, and list those that occur ``least`` times.

    ``shorter`` gives the probability of each row's word after the shorter context.
    """
    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n, p = batch.column("context").to_numpy() - first_id, batch.column("n").to_numpy(), shorter(batch)
            own, at_own = np.unique(at, return_inverse=True)
            gain = n * np.log10((n - 1 + prior * p) / ((totals[at] - 1 + prior) * p))
            yield pa.record_batch([pa.array(own), pa.array(np.bincount(at_own, gain, len(own)))], ["at", "gain"])

    sums = next_words.mapInArrow(gains, "at long, gain double").groupBy("at").agg(F.sum("gain").alias("gain")).toArrow()
    state = np.zeros(len(contexts), bool)
    state[sums.column("at").to_numpy()] = sums.column("gain").to_numpy() > MIN_GAIN
    often = next_words.where(F.col("n") >= least).select("context", "word", "n").toArrow()
    grams = ((often.column("context").to_numpy() - first_id).astype(np.uint64) << HALF) | often.column("word").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return HotContexts(contexts, np.where(state, prior, 1.0), np.where(state, prior + totals, 1.0), grams[order],
                       often.column("n").to_numpy()[order])


def score_texts(docs: DataFrame, held_out: Column, *, weight: float = 0.5, common_share: float = 2e-7,
                bucket_tokens: int = 2_000_000) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all rows.

    One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the lower-cased words and one end. ``n_known`` counts those that occur in the
    training rows, which have ``train_tokens`` in all. ``base_score`` is the log10 probability
    under add-one smoothed token frequencies, ``score`` that under the suffix tree. Null and empty
    texts are just an end. Repeated rows are scored each on its own; other columns are ignored.

    ``weight`` is how many observations the shorter context is worth in a state. The other two only
    set how the work is dealt out, not the scores: words from ``common_share`` of all tokens on
    (twice at least) are looked up in the tasks, and a group has about ``bucket_tokens`` positions.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training, counts_dir = rows.where("NOT held_out"), fresh_dir(spark, "token-counts")
    count_keys(training, lambda batch: tokens(batch.column("text"))[0]).write.parquet(counts_dir)
    counts = spark.read.parquet(counts_dir)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2.0, common_share * total)
    # A share keeps the work in proportion to the corpus; in very large ones, half a group is the bound.
    many = max(least, min(HOT_SHARE * total, bucket_tokens / 2))
    common = counts.where(F.col("n") >= least).toArrow()
    keys, n = common.column("token").to_numpy().view(np.uint64), common.column("n").to_numpy()
    n_texts = counts.where(F.col("token") == int(END.view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    keys, n = np.append(keys, START), np.append(n, n_texts)
    order = np.argsort(keys)
    vocabulary = Vocabulary(keys[order], n[order], total, 1 / (total + 1))
    start = np.searchsorted(vocabulary.keys, START)

    # Words that are not listed, by the codes that they have in the tasks.
    others = counts.where(F.col("n") < least).select(
        F.lit(0).cast("long").alias("context"), F.col("token").bitwiseOR(F.lit(-1 << 63)).alias("word"), "n")

    def chances(batch: pa.RecordBatch) -> np.ndarray:
        words = batch.column("word").to_numpy().view(np.uint64)
        return vocabulary.chances(np.where(words < RARE, vocabulary.counts(words), batch.column("n_word").fill_null(0).to_numpy()))

    hot = np.flatnonzero((vocabulary.n >= many) & (vocabulary.keys != END)).astype(np.uint64)
    none = np.empty(0, np.uint64)
    after_word = after_pair = HotContexts(none, np.empty(0), np.empty(0), none, np.empty(0, np.int64))
    if len(hot):
        after_dir = fresh_dir(spark, "next-words")
        (_next_words(training, vocabulary, hot, False, 1)
         .join(others.select("word", F.col("n").alias("n_word")), "word", "left").write.parquet(after_dir))
        next_words = spark.read.parquet(after_dir)
        after_word = _learn_hot(next_words, hot, vocabulary.n[hot.astype(np.int64)], 1, least, weight, chances)
        others = others.union(next_words.where(F.col("n") < least).select("context", "word", "n"))
        often = (after_word.n >= many) & (vocabulary.keys[(after_word.grams & LOW).astype(np.int64)] != END)
        pairs = (hot[(after_word.grams[often] >> HALF).astype(np.int64)] << HALF) | (after_word.grams[often] & LOW)
        totals = after_word.n[often]
        if n_texts >= many:
            pairs, totals = np.append(pairs, np.uint64(start << 32 | start)), np.append(totals, n_texts)
        order = np.argsort(pairs)
        pairs, totals = pairs[order], totals[order]
    if len(hot) and len(pairs):
        last, first_id = _find(hot, pairs & LOW)[0], 1 + len(hot)

        def after_last(batch: pa.RecordBatch) -> np.ndarray:
            return after_word.smooth(last[batch.column("context").to_numpy() - first_id], batch.column("n_last").to_numpy(), chances(batch))

        pair_dir = fresh_dir(spark, "next-words")
        last_of = spark.createDataFrame([(first_id + i, int(at) + 1) for i, at in enumerate(last)], "context long, last long")
        (_next_words(training, vocabulary, pairs, True, first_id).join(F.broadcast(last_of), "context")
         .join(next_words.select(F.col("context").alias("last"), "word", F.col("n").alias("n_last"), "n_word"), ["last", "word"])
         .write.parquet(pair_dir))
        next_words = spark.read.parquet(pair_dir)
        after_pair = _learn_hot(next_words, pairs, totals, first_id, least, weight, after_last)
        others = others.union(next_words.where(F.col("n") < least).select("context", "word", "n"))
    tree = spark.sparkContext.broadcast(
        SuffixTree(vocabulary, after_word, after_pair, int(total // bucket_tokens) + 1, weight))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            yield tree.value.wanted(batch)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            yield from _packed_rows(tree.value.split(batch)).to_batches()

    other_counts = (rows.select("text").mapInArrow(wanted, "bucket long, context long, word long")
                    .join(others, ["context", "word"]).select("bucket", "context", "word", "n"))
    sums = (rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(split, PACKED)
            .groupBy("bucket").cogroup(other_counts.groupBy("bucket"))
            .applyInArrow(lambda table, n: _packed_rows(tree.value.score_bucket(table, OtherCounts.of(n))), PACKED)
            .groupBy("chunk").applyInArrow(_sum_chunk, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                       "base double, score double"))
    base = F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       base.alias("base_score"), "score")
