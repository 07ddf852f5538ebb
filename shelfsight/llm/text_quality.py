"""Quality verdicts for documents: fixed limits on plain counts, then a learned classifier.

Every text is measured (words, symbols, repeated lines and passages). Texts that are too short or
mostly repeat themselves fail at once. The others are judged by a logistic regression over hashed
characters-in-a-row, words and word pairs, trained on labelled documents. Its scores are calibrated
on documents it wasn't trained on, so that a fixed threshold is a fixed probability.

Training reads a bounded sample; measuring and scoring read every whole text once, in Arrow
batches and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textblocks import SPACE, mix, slices, span_hashes, text_bytes, word_spans

BITS = 18
GRAM = 3
WINDOW = 8
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Measured(NamedTuple):
    """Texts as bytes with their words, as the counts and the classifier need them."""

    data: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Measured:
        data, offsets = text_bytes(texts)
        starts, ends, first = word_spans(data, offsets)
        return cls(data, offsets, span_hashes(data, starts, ends), first)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each span."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def _within(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Codes that are equal only for equal codes of the same text."""
    return mix(codes + (texts.astype(np.uint64) + np.uint64(1)) * _FACTOR)


def repeated_lines(t: Measured) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    begins = np.union1d(t.offsets[:-1], np.flatnonzero(t.data == 0x0A) + 1)
    begins = begins[begins < len(t.data)]
    ends = np.append(begins[1:], len(t.data))[:len(begins)]
    ends = ends - (t.data[ends - 1] == 0x0A) if len(ends) else ends
    filled = _sums(~SPACE[t.data], begins, ends) > 0
    begins, ends = begins[filled], ends[filled]
    text = np.searchsorted(t.offsets, begins, "right") - 1
    _, one_each = np.unique(_within(span_hashes(t.data, begins, ends), text), return_index=True)
    n = len(t.offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[one_each], minlength=n)


def repeated_words(t: Measured, window: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found more than once in it."""
    text = np.repeat(np.arange(len(t.first) - 1), np.diff(t.first))
    begins = np.flatnonzero(np.arange(len(text)) + window <= t.first[1:][text])
    codes = np.zeros(len(begins), np.uint64)
    for k in range(window):
        codes = codes * _FACTOR + t.words[begins + k]
    _, same, times = np.unique(_within(codes, text[begins]), return_inverse=True, return_counts=True)
    twice = begins[times[same] > 1]
    change = np.bincount(twice, minlength=len(text) + 1) - np.bincount(twice + window, minlength=len(text) + 1)
    return _sums((np.cumsum(change) > 0)[:len(text)], t.first[:-1], t.first[1:])


def counts(t: Measured) -> dict[str, np.ndarray]:
    """The plain counts of each text."""
    begin, end = t.offsets[:-1], t.offsets[1:]
    return {"n_words": np.diff(t.first), "word_chars": _sums(((t.data & 0xC0) != 0x80) & ~SPACE[t.data], begin, end),
            "n_symbols": _sums(SYMBOL[t.data], begin, end), "n_dup_lines": repeated_lines(t),
            "n_repeat_words": repeated_words(t)}


def grams(t: Measured) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features of three kinds, each with the span that belongs to every text."""
    codes = np.zeros(max(len(t.data) - GRAM + 1, 0), np.uint32)
    for k in range(GRAM):
        codes = (codes << np.uint32(8)) | t.data[k:len(codes) + k]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    begin, end = t.offsets[:-1], t.offsets[1:]
    pairs = mix(t.words[:-1] * _FACTOR + t.words[1:])
    high = np.uint64(64 - BITS)
    return [(codes, np.minimum(begin, np.maximum(end - GRAM + 1, 0)), np.maximum(end - GRAM + 1, np.minimum(begin, len(codes)))),
            (t.words >> high, t.first[:-1], t.first[1:]),
            (pairs >> high, np.minimum(t.first[:-1], len(pairs)), np.maximum(t.first[1:] - 1, np.minimum(t.first[:-1], len(pairs))))]


class QualityModel(NamedTuple):
    """Weights by kind of feature and hash; ``slope`` and ``shift`` turn a sum into log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def sums(self, t: Measured) -> np.ndarray:
        """Mean weight of each kind of feature, added up, for every text."""
        return sum(_sums(w[codes], a, b) / np.maximum(b - a, 1) for w, (codes, a, b) in zip(self.weights, grams(t)))

    def probabilities(self, t: Measured) -> np.ndarray:
        return _sigmoid(self.slope * self.sums(t) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _adam(value: np.ndarray, slope_of, steps: int, rate: float) -> np.ndarray:
    """Minimise a smooth function, given its slope."""
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        slope = slope_of(value)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        value = value - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit_quality(texts: pa.Array, good: np.ndarray, share_good: float, *, least_texts: int = 3, steps: int = 150,
                rate: float = 0.5, penalty: float = 1e-5) -> QualityModel:
    """Fit on two thirds of the texts and calibrate on the rest.

    ``good`` marks texts of good quality, whose share in the corpus is ``share_good``; both
    classes are weighted to their true shares. Features in fewer than ``least_texts`` texts are ignored.
    """
    n = len(texts)
    importance = np.where(good, share_good / max(good.sum(), 1), (1 - share_good) / max((~good).sum(), 1))
    fitted = np.arange(n) % 3 != 0
    rows, columns, values = [], [], []
    for start in range(0, n, 200):  # few at a time: a text has many features before equal ones are counted
        for kind, (codes, a, b) in enumerate(grams(Measured.of(texts[start:start + 200]))):
            row = np.repeat(np.arange(len(a)), b - a)
            at = np.arange(len(row)) + np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a)
            keys, times = np.unique((row << BITS) | codes[at].astype(np.int64), return_counts=True)
            rows.append((keys >> BITS) + start)
            columns.append((keys & ((1 << BITS) - 1)) + (kind << BITS))
            values.append(times / np.maximum(b - a, 1)[keys >> BITS])
    row, column, value = map(np.concatenate, (rows, columns, values))
    known = np.bincount(column[fitted[row]], minlength=3 << BITS) >= least_texts
    row, column, value = row[known[column]], column[known[column]], value[known[column]]
    used, column = np.unique(column, return_inverse=True)

    def slope_of(w: np.ndarray) -> np.ndarray:
        off = (_sigmoid(w[-1] + np.bincount(row, w[column] * value, n)) - good) * importance * fitted
        return np.append(np.bincount(column, off[row] * value, len(used)) + penalty * w[:-1], off.sum())

    w = _adam(np.append(np.zeros(len(used)), np.log(share_good / (1 - share_good))), slope_of, steps, rate)
    weights = np.zeros(3 << BITS, np.float32)
    weights[used] = w[:-1]
    x = np.bincount(row, w[column] * value, n)[~fitted]
    y, weight = good[~fitted], importance[~fitted]

    def calibration(line: np.ndarray) -> np.ndarray:
        off = (_sigmoid(line[0] * x + line[1]) - y) * weight
        return np.array([(off * x).sum() + 1e-3 * (line[0] - 1), off.sum()])

    slope, shift = _adam(np.array([1.0, w[-1]]), calibration, 500, 0.05)
    return QualityModel(weights.reshape(3, 1 << BITS), float(slope), float(shift))


def train_quality(docs: DataFrame, labels: DataFrame, *, per_class: int = 3000, max_chars: int = 20_000) -> QualityModel:
    """Train on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality``) marks 1 (good) or 0.

    The sample is bounded: at most ``per_class`` labelled documents of each class, chosen by a hash
    of their id, with texts of up to ``max_chars`` characters. Null labels and ids are ignored; a
    document labelled both ways counts as good. With labels of one class only, or none, every text
    is taken to be good.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("labelled")).agg((F.max("quality") == 1).alias("good")))
    n, n_good = known.agg(F.count("*"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0))).first()
    order = F.xxhash64("labelled"), F.col("labelled")
    chosen = (known.where("good").orderBy(*order).limit(per_class)
              .unionAll(known.where("NOT good").orderBy(*order).limit(per_class)))
    sample = (docs.where(F.length("text") <= max_chars).select(F.col("doc_id").cast("long").alias("labelled"), "text")
              .join(F.broadcast(chosen), "labelled").orderBy(*order, "text").limit(2 * per_class).select("text", "good").toArrow())
    good = sample.column("good").to_numpy().astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros((3, 1 << BITS), np.float32), 1.0, 60.0)
    return fit_quality(sample.column("text").combine_chunks(), good, min(max(n_good / n, 0.001), 0.999))


def judge_quality(docs: DataFrame, model: QualityModel, *, min_words: int = 20, max_repeated_percent: int = 30,
                  keep_from: float = 0.5) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``probability``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in a run
    of eight that the text holds more than once. ``base_failed`` marks texts with fewer than
    ``min_words`` words or more than ``max_repeated_percent`` % of them repeated. The others are
    kept if their ``probability`` of good quality is at least ``keep_from``.

    Null and empty texts have no words and fail. Repeated rows are judged each on its own; other
    columns are ignored; an empty table gives no rows.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            t = Measured.of(batch.column("text"))
            found = counts(t)
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(found[c], pa.int64()) for c in names],
                                   pa.array(shared.value.probabilities(t))], ["doc_id", *names, "probability"])

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in names)}, probability double"
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, schema)
            .select("doc_id", *names, failed.alias("base_failed"),
                    (~failed & (F.col("probability") >= keep_from)).alias("kept"), "probability"))
