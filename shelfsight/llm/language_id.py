"""Language identification with unigram models that sum over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, computed by the forward algorithm;
a text's probability is the product over its words. Piece probabilities are learned by
expectation maximisation over the same segmentations, from a bounded sample of labelled texts.

Words repeat, so each task scores a word once and looks it up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .textblocks import LOWER, HashCache, slices, span_hashes, text_bytes, word_spans

UNDETERMINED = "und"
#: Forward sums are rescaled after this many bytes of a word, before they get too small for a double.
BLOCK = 24
_BASE = np.uint64(0x100000001B3)


def _piece_code(piece: bytes) -> int:
    code = 0
    for byte in piece:
        code = (code * int(_BASE) + byte + 1) % (1 << 64)
    return code


def vocabulary(model_path: str) -> tuple[np.ndarray, int]:
    """Codes of all single bytes and all pieces of the vocabulary, in order, and the longest piece's bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.get_piece_size())
              if not model.is_byte(i) and not model.is_control(i)}
    pieces = (pieces | {bytes([b]) for b in range(256)}) - {b""}
    return np.unique(np.array([_piece_code(p) for p in pieces], np.uint64)), max(map(len, pieces))


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, starts and ends of their words, and each word's text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first))


def cut_words(starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same words with those of over ``BLOCK`` bytes cut into several."""
    parts = (ends - starts + BLOCK - 1) // BLOCK
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * BLOCK
    return starts, np.minimum(starts + BLOCK, np.repeat(ends, parts)), np.repeat(rows, parts)


class PieceModel(NamedTuple):
    """Piece codes in order, each piece's probability in every language, and the longest piece's bytes."""

    languages: list[str]
    pieces: np.ndarray
    probabilities: np.ndarray
    longest: int

    def lattice(self, data: np.ndarray, starts: np.ndarray, begin: int, end: int) -> np.ndarray:
        """``[end, size - 1, word]``: index of the piece that ends at a byte from ``begin`` to ``end``, or -1."""
        back = min(self.longest - 1, begin)
        at = starts[None, :] + np.arange(begin - back, end)[:, None]
        text = data[np.minimum(at, len(data) - 1)].astype(np.uint64) + np.uint64(1)
        out = np.full((end - begin, self.longest, len(starts)), -1, np.int32)
        codes = np.zeros_like(text)
        for size in range(1, min(self.longest, len(text)) + 1):
            codes = np.concatenate([codes[:1] * 0, codes[:-1]]) * _BASE + text
            skip = max(size - 1, back)
            place = np.minimum(np.searchsorted(self.pieces, codes[skip:]), len(self.pieces) - 1)
            out[skip - back:, size - 1] = np.where(self.pieces[place] == codes[skip:], place, -1)
        return out

    def forward(self, lattice: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """``[end, word, language]``: summed probability of all segmentations up to each end.

        The first rows are the sums ``before`` the lattice begins; at a word's start that is one row of 1.
        """
        length, longest, words = lattice.shape
        padded = np.vstack([self.probabilities, np.zeros(len(self.languages))])
        before = np.ones((1, words, len(self.languages))) if before is None else before
        alpha = np.concatenate([before, np.zeros((length, words, len(self.languages)))])
        for end in range(len(before), len(alpha)):
            reach = min(longest, end)
            alpha[end] = (alpha[end - reach:end][::-1] * padded[lattice[end - len(before), :reach]]).sum(axis=0)
        return alpha

    def _groups(self, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Words of equal size up to ``BLOCK`` and all longer ones, in parts that fit in memory."""
        most = max(1, 2_000_000 // (self.longest * max(len(self.languages), 1)))
        sizes = np.minimum(sizes, BLOCK + 1)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, len(rows) // most + 1):
                yield int(size), part

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(starts), len(self.languages)))
        for size, rows in self._groups(ends - starts):
            if size <= BLOCK:
                out[rows] = np.log(self.forward(self.lattice(data, starts[rows], 0, size))[-1])
                continue
            begin, before = 0, None
            while len(rows):
                alpha = self.forward(self.lattice(data, starts[rows], begin, begin + BLOCK), before)
                left = ends[rows] - starts[rows] - begin
                done = left <= BLOCK
                out[rows[done]] += np.log(alpha[len(alpha) - BLOCK - 1 + left[done], np.flatnonzero(done)])
                rows, before = rows[~done], alpha[-self.longest:, ~done]
                scale = before[-1]
                out[rows] += np.log(scale)
                before, begin = before / scale, begin + BLOCK
        return out

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> PieceModel:
        """One step of expectation maximisation over words of up to ``BLOCK`` bytes with their counts per language."""
        expected = np.zeros_like(self.probabilities)
        padded = np.vstack([self.probabilities, np.zeros(len(self.languages))])
        for length, part in self._groups(ends - starts):
            lattice = self.lattice(data, starts[part], 0, length)
            alpha = self.forward(lattice)
            beta = np.zeros_like(alpha)
            beta[-1] = counts[part] / alpha[-1]
            for end in range(length, 0, -1):
                for size in range(1, min(self.longest, end) + 1):
                    pieces = lattice[end - 1, size - 1]
                    found = np.flatnonzero(pieces >= 0)
                    used = beta[end, found] * padded[pieces[found]]
                    beta[end - size, found] += used
                    used *= alpha[end - size, found]
                    for k in range(len(self.languages)):
                        expected[:, k] += np.bincount(pieces[found], used[:, k], len(self.pieces))
        expected += 0.01
        return self._replace(probabilities=expected / expected.sum(axis=0))


def train_language_model(docs: DataFrame, learn_from: Column, model_path: str, *, docs_per_language: int = 300,
                         max_chars: int = 20_000, steps: int = 4) -> PieceModel:
    """Learn from ``text`` and ``lang`` of the rows where ``learn_from`` holds and both are given.

    The sample is bounded: at most ``docs_per_language`` texts of up to ``max_chars`` characters for
    each language, chosen by a hash of text and ``doc_id``, so that copies of one text don't fill it.
    Words of over ``BLOCK`` bytes are learned in parts. Without labelled texts the model knows no
    language.
    """
    usable = docs.where(learn_from & F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    (pieces, longest), languages = vocabulary(model_path), sorted(counts)
    model = PieceModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)), longest)
    if not languages:
        return model
    order = F.xxhash64("text", "doc_id")
    # Twice the share needed, so that a window over few rows finds enough.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (2 * docs_per_language + 50) / n))])
    likely = usable.where(F.pmod(order, F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))
    by_hash = Window.partitionBy("lang").orderBy(F.pmod(order, F.lit(1 << 40)), "text")
    sample = (likely.select("text", "lang", F.row_number().over(by_hash).alias("nth"))
              .where(F.col("nth") <= docs_per_language).select("text", "lang").toArrow())
    data, *spans = lower_words(sample.column("text").combine_chunks())
    starts, ends, rows = cut_words(*spans)
    _, index, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    label = np.array([languages.index(x) for x in sample.column("lang").to_pylist()], np.int64)
    weights = np.bincount(words * len(languages) + label[rows], minlength=len(index) * len(languages))
    for _ in range(steps):
        model = model.learn(data, starts[index], ends[index], weights.reshape(len(index), -1))
    return model


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, evidence``.

    ``score`` is the probability of the predicted language among the learned ones. ``evidence`` is
    the logarithm of how much likelier the text's words are in that language than as random bytes,
    numbers and codes with digits left out; below zero the text is in none of the learned languages. A text that is null or has no letter
    gets ``und``, score 0 and no evidence, and so does every text if no language was learned. Other
    columns are ignored and repeated rows are scored each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        context = {}
        cache = HashCache(lambda new: model.log_probabilities(
            context["data"], context["starts"][new], context["ends"][new]))
        for batch in slices(batches):
            data, starts, ends, rows = lower_words(batch.column("text"))
            keys, index, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            context.update(data=data, starts=starts[index], ends=ends[index])
            by_word = cache.get(keys)
            total = np.stack([np.bincount(rows, by_word[words, k], batch.num_rows) for k in range(len(model.languages))], 1)
            best = total.argmax(axis=1)
            digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
            odds = by_word[words, best[rows]] + np.log(256) * (ends - starts)
            evidence = np.bincount(rows, np.where(digits[ends] == digits[starts], odds, 0), batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array([model.languages[i] for i in best]),
                                   pa.array(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)), pa.array(evidence)],
                                  ["doc_id", "lang_pred", "score", "evidence"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                          F.lit(None).cast("double").alias("evidence"), has_letter.alias("known"))
    if not model.languages:
        return unknown.drop("known")
    return (rows.where(has_letter).mapInArrow(scored, "doc_id long, lang_pred string, score double, evidence double")
            .unionAll(unknown.where("NOT known").drop("known")))
