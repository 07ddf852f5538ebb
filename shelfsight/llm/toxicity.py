"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: a linear classifier over the distinct words of a text
and their beginnings is trained with numpy so that its risk on clean text is estimated as the risk on unlabelled text
minus the share that toxic text has in it (the class prior). That estimate can't be negative for
a real classifier; when it gets negative, the classifier has begun to memorise the examples, and
the step goes the other way.

Training reads a bounded sample; scoring reads every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textblocks import LOWER, slices, span_hashes, text_bytes, word_spans

BITS = 22
PREFIX = 5


class ToxicityModel(NamedTuple):
    """Weight of each hashed feature, and the score of a text without words, as log odds."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        docs, words = text_features(texts)
        return _sigmoid(self.bias + np.bincount(docs, self.weights[words], len(texts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed feature) of the distinct words and word beginnings of each text.

    The first ``PREFIX`` bytes of longer words catch inflected and altered forms of a word.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    docs = np.repeat(np.arange(len(texts)), np.diff(first))
    long = ends - starts > PREFIX
    prefixes = ~span_hashes(data, starts[long], starts[long] + PREFIX)
    codes = np.concatenate([span_hashes(data, starts, ends), prefixes]) >> np.uint64(64 - BITS)
    keys = np.unique((np.concatenate([docs, docs[long]]) << BITS) | codes.astype(np.int64))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def fit_nonnegative_pu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, *, steps: int = 600,
                       rate: float = 0.05, penalty: float = 5e-5, least_docs: int = 3,
                       deviations: float = 5.0) -> ToxicityModel:
    """Fit the classifier on word lists of toxic and unlabelled texts.

    ``penalty`` pulls every weight to zero (L1), so only words that tell toxic text apart keep one.
    Features in fewer than ``least_docs`` texts are ignored, and those whose share of toxic texts
    differs from their share of unlabelled ones by less than ``deviations`` standard errors.
    """
    lists = [*toxic, *unlabelled]
    flat = np.concatenate([*lists, np.empty(0, np.int64)])
    docs = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    n_toxic, n_rest = max(len(toxic), 1), max(len(unlabelled), 1)
    in_toxic = np.bincount(flat[:sum(map(len, toxic))], minlength=1 << BITS)
    in_all = np.bincount(flat, minlength=1 << BITS)
    share = in_all / (n_toxic + n_rest)
    apart = in_toxic / n_toxic - (in_all - in_toxic) / n_rest
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_rest))
    used = np.flatnonzero((in_all >= least_docs) & (np.abs(apart) >= deviations * error))
    column = np.full(1 << BITS, -1)
    column[used] = np.arange(len(used))
    docs, words = docs[column[flat] >= 0], column[flat[column[flat] >= 0]]
    is_toxic = np.arange(len(lists)) < len(toxic)
    # risk = prior * E_toxic[loss(f)] + max(0, E_unlabelled[loss(-f)] - prior * E_toxic[loss(-f)])
    w, bias = np.zeros(len(used)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        f = bias + np.bincount(docs, w[words], len(lists))
        loss_clean = np.logaddexp(0, f)
        clean_risk = loss_clean[~is_toxic].sum() / n_rest - prior * loss_clean[is_toxic].sum() / n_toxic
        p = _sigmoid(f)
        clean_slope = np.where(is_toxic, -prior * p / n_toxic, p / n_rest)
        slope = clean_slope + np.where(is_toxic, prior * (p - 1) / n_toxic, 0) if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(words, slope[docs], len(used)), slope.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        scale = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        moved = np.append(w, bias) - scale * mean / (1 - 0.9 ** step)
        w, bias = moved[:-1], moved[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - scale[:-1] * penalty, 0)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = w
    return ToxicityModel(weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, *, max_toxic: int = 4000,
                   max_unlabelled: int = 8000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on rows of ``docs`` (``doc_id, text``) and of ``labels`` (``doc_id, toxic``) where ``learn_from`` holds.

    The sample is bounded: at most ``max_toxic`` toxic texts and ``max_unlabelled`` of all texts, known
    toxic ones included, of up to ``max_chars`` characters, chosen by a hash of their id. The class
    prior is the toxic share of the labels. Null labels and ids are ignored; without any toxic example every text gets the
    prior 0.001 as its score.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn_from)
             .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic")))
    n, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(0.001 / 0.999)))
    prior = min(max(n_toxic / n, 0.001), 0.5)
    ids = docs.where(learn_from & F.col("text").isNotNull() & (F.length("text") <= max_chars))
    marked = (ids.select("doc_id").join(known.where("toxic = 1"), F.col("doc_id") == F.col("labelled_id"), "left")
              .select("doc_id", F.col("toxic").isNotNull().alias("is_toxic")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (marked.where("is_toxic").orderBy(*order).limit(max_toxic)
              .unionAll(marked.select("doc_id", F.lit(False)).orderBy(*order).limit(max_unlabelled)))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, words = text_features(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(words.astype(np.int32)))
            yield pa.record_batch([batch.column("is_toxic"), lists], ["is_toxic", "words"])

    sample = (ids.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "is_toxic")
              .mapInArrow(words_of, "is_toxic boolean, words array<int>").toArrow())
    lists = [np.asarray(x.values, np.int64) for x in sample.column("words").combine_chunks()]
    marks = sample.column("is_toxic").to_pylist()
    return fit_nonnegative_pu([x for x, t in zip(lists, marks) if t], [x for x, t in zip(lists, marks) if not t], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words. Other columns are ignored and
    repeated rows are scored each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.scores(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
