"""Nearest neighbours by inner product through a permutation index.

A vector is represented by its nearest pivots in order of distance. The index lists, for every
pivot, the vectors that have it among their nearest with its place in their order. A query
compares the places of its own nearest pivots (footrule distance), which needs only their lists,
and the best candidates are ranked again by their exact inner product.

Pivots are compared by angle, but the goal is the largest inner product. So every vector gets one
more component that brings it to the length of the longest one: then the order by inner product
with a query, whose own extra component is zero, is the order by angle.

The query set is fixed and goes to the tasks in blocks; the index stays where it lies, and each
task returns its own best rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes all of them as long as the ``longest`` one."""
    missing = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(missing)[:, None]])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest pivots of each vector by angle, nearest first."""
    near = vectors @ pivots.T
    part = np.argpartition(-near, n - 1, axis=1)[:, :n]
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(near, part, 1), axis=1, kind="stable"), 1)


class PivotLists:
    """Inverted lists of a block of vectors, ordered by id so that ties go to the smaller one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, orders: np.ndarray, n_pivots: int):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        flat = orders[by_id].ravel()
        self.depth = orders.shape[1]
        by_pivot = np.argsort(flat, kind="stable")
        self.rows, self.places = (by_pivot // self.depth).astype(np.int32), (by_pivot % self.depth).astype(np.int32)
        self.bounds = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))

    def candidates(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows with the smallest footrule distance to a query's pivot order."""
        gain = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            a, b = self.bounds[pivot], self.bounds[pivot + 1]
            gain[self.rows[a:b]] += self.depth - np.abs(self.places[a:b] - place)
        key = np.arange(len(gain)) - gain.astype(np.int64) * len(gain)
        return np.argpartition(key, n - 1)[:n] if n < len(key) else np.arange(len(key))


def search(vectors: DataFrame, is_query: Column, *, k: int = 20, n_pivots: int = 1024, depth: int = 128,
           query_depth: int = 64, candidates: float = 0.1, queries_per_pass: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; queries are its rows where ``is_query`` holds. ``score``
    is the inner product in double precision and ties go to the smaller id. A row is posted under its
    ``depth`` nearest pivots, and a query reads the lists of its ``query_depth`` nearest ones. Each
    block of the index gives ``10 * k`` rows and a share of ``candidates`` of its rows, the best by
    footrule distance, to the exact ranking. Null and zero vectors, vectors with null or non-finite components and
    those of another length than most take no part. A row never finds rows with its own id.
    """
    sound = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
             .where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
                    & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    usual = (sound.groupBy(F.size("embedding").alias("size"))
             .agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("embedding")).alias("different"),
                  F.sqrt(F.max(square)).alias("longest")).orderBy(F.desc("n"), "size").first())
    if usual is None:
        return none
    longest = usual["longest"]
    rows = sound.where(F.size("embedding") == usual["size"])
    # About twice as many as needed, chosen by hash, so that few vectors are compared and sent.
    share = min(1.0, (2 * n_pivots + 200) / usual["different"])
    chosen = (rows.select("embedding").where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 40)) <= int(share * (1 << 40)))
              .distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(n_pivots).toArrow())
    pivots = lifted(_matrix(chosen.column("embedding")), longest)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    depth, query_depth = min(depth, len(pivots)), min(query_depth, len(pivots))
    schema = "query_id long, vec_id long, score double"

    def one_pass(queries: pa.Table) -> DataFrame:
        query_ids, query_vectors = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
        shared = vectors.sparkSession.sparkContext.broadcast(
            (query_ids, query_vectors, nearest_pivots(query_vectors, pivots[:, :-1], query_depth), pivots))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, query_vectors, query_orders, pivots = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                block = _matrix(batch.column("embedding"))
                orders = nearest_pivots(lifted(block, longest), pivots, depth)
                lists = PivotLists(batch.column("vec_id").to_numpy(), block, orders, len(pivots))
                n = 10 * k + int(candidates * len(block))
                out = []
                for query_id, vector, order in zip(query_ids, query_vectors, query_orders):
                    near = lists.candidates(order, n)
                    near = near[lists.ids[near] != query_id]
                    scores = (lists.vectors[near] * vector).sum(axis=1)
                    best = np.lexsort((lists.ids[near], -scores))[:k]
                    out.append((np.full(len(best), query_id), lists.ids[near[best]], scores[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

        return rows.select("vec_id", "embedding").mapInArrow(found, schema)

    queries = rows.where("is_query").select("vec_id", "embedding")
    n_queries = queries.count()
    if not n_queries:
        return none
    passes = -(-n_queries // queries_per_pass)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    best = None
    for i in range(passes):
        block = queries.where(part == i).toArrow()
        if block.num_rows:
            best = one_pass(block) if best is None else best.unionAll(one_pass(block))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
