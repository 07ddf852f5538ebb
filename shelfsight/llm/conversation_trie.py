"""The trie of all conversation prefixes, with its sizes and the tokens that sharing prefixes saves.

Every conversation becomes rows of ``WIDTH`` turn columns. One SQL ``ROLLUP`` over these columns,
with ``grouping_id``, aggregates the prefixes of all lengths together. Longer conversations
continue in further rows, which are grouped with the node that the row before ended in, so the
same query covers conversations of any length.

A node is known by a 128-bit sum over the turns from the root, each hashed with its place. Sums over
a subtree need no walk along the tree: every conversation brings the bytes and the leaf that it is
the first to have, and a node adds up what its members bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir

WIDTH = 8


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: every conversation's turns numbered from 1.

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts become
    empty. Rows without a ``conv_id`` belong to no conversation and are left out. Repeated rows are
    turns of their own.

    The turns are range-sorted and stored, and each range starts from the number of turns that the
    ranges before it hold, so a very long conversation needn't fit one task.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    path = fresh_dir(turns.sparkSession, "sorted-turns")
    (turns.where("conv_id IS NOT NULL")
     .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
     .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path))
    stored = turns.sparkSession.read.parquet(path)
    within = F.row_number().over(Window.partitionBy("conv_id", "_range").orderBy(*order[1:]))
    before = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (stored.groupBy("conv_id", "_range").agg(F.count("*").alias("_n"))
               .select("conv_id", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (stored.withColumn("_place", within).join(earlier, ["conv_id", "_range"])
            .select("conv_id", (F.col("_place") + F.col("_before")).alias("place"), "role", "text"))


class Trie(NamedTuple):
    """``nodes`` has one row per distinct prefix, ``ends`` the node that each conversation ends in."""

    nodes: DataFrame
    ends: DataFrame


def _turn_rows(hashed: DataFrame) -> DataFrame:
    """Rows of up to ``WIDTH`` turns, with the node and the bytes before them.

    What lies before a row is summed over stretches of rows first, so a very long conversation is
    spread over tasks.
    """
    slot, sums = F.col("place") % WIDTH, {"a": F.bit_xor, "b": F.bit_xor, "bytes": F.sum}
    rows = (hashed.withColumns({"place": F.col("place") - 1, "_row": F.floor((F.col("place") - 1) / WIDTH)})
            .groupBy("conv_id", "_row")
            .agg(*[F.max(F.when(slot == i, F.struct("a", "b", "bytes"))).alias(f"t{i + 1}") for i in range(WIDTH)],
                 *[f(c).alias(f"_{c}") for c, f in sums.items()])
            .withColumn("_stretch", F.floor(F.col("_row") / 1000)))
    within = Window.partitionBy("conv_id", "_stretch").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    stretch = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "_stretch").agg(*[f(f"_{c}").alias(c) for c, f in sums.items()])
               .select("conv_id", "_stretch", *[F.coalesce(f(c).over(stretch), F.lit(0)).alias(f"_far_{c}") for c, f in sums.items()]))
    near = {f"_near_{c}": F.coalesce(f(f"_{c}").over(within), F.lit(0)) for c, f in sums.items()}
    return (rows.withColumns(near).join(earlier, ["conv_id", "_stretch"])
            .select("conv_id", (F.col("_row") * WIDTH).alias("before"), *[f"t{i + 1}" for i in range(WIDTH)],
                    *[F.col(f"_near_{c}").bitwiseXOR(F.col(f"_far_{c}")).alias(f"before_{c}") for c in "ab"],
                    (F.col("_near_bytes") + F.col("_far_bytes")).alias("before_bytes")))


def _prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """One row per distinct prefix of one turn or more, with ``measures`` over its conversations.

    ``a, b, depth`` identify the node, ``parent_a, parent_b`` the one above it; ``bytes`` are those
    of its last turn and ``bytes_above`` those of all turns before.
    """
    turns = ", ".join(f"t{i + 1}" for i in range(WIDTH))
    levels = rows.sparkSession.sql(f"""
        SELECT before, before_a, before_b, before_bytes, array({turns}) AS turns,
               {WIDTH} - bit_count(grouping_id()) AS level, {measures}
        FROM {{rows}} GROUP BY before, before_a, before_b, before_bytes, ROLLUP ({turns})""", rows=rows)
    above = F.slice("turns", 1, F.col("level") - 1)
    path = {f"parent_{c}": F.aggregate(F.transform(above, itemgetter(c)), F.col(f"before_{c}"), Column.bitwiseXOR) for c in "ab"}
    last = F.col("turns")[F.col("level") - 1]
    return (levels.where("level > 0").where(last.isNotNull())
            .withColumns({**path, "bytes_above": F.aggregate(above, F.col("before_bytes"), lambda x, t: x + t["bytes"]),
                          "bytes": last["bytes"], "depth": F.col("before") + F.col("level")})
            .withColumns({c: F.col(f"parent_{c}").bitwiseXOR(last[c]) for c in "ab"})
            .drop("before", "before_a", "before_b", "before_bytes", "turns", "level"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``nodes`` has for each distinct sequence of first turns: ``conv_id``, the smallest conversation
    that starts with it; ``depth``, its number of turns; ``parent_conv_id``; ``n_convs``, how many
    conversations start with it; ``n_children``; ``n_leaves``, the nodes without children in its
    subtree, itself included; ``saved_bytes``, the bytes of text in its subtree that needn't be
    processed again because conversations share them; and ``node``, its id. The root is the empty
    sequence and the parent of all others.

    ``ends`` has each ``conv_id`` with the ``node`` of its whole sequence. ``conversations`` may name
    further ids (``conv_id``), which have no turns. Order, nulls and repeated rows are treated as in
    :func:`number_turns`; other columns are ignored. Without any conversation both are empty.
    """
    spark = turns.sparkSession
    hashes_dir, nodes_dir, convs_dir = (fresh_dir(spark, f"trie-{kind}") for kind in ("turns", "nodes", "conversations"))
    (number_turns(turns).select("conv_id", "place", F.xxhash64("place", "role", "text").alias("a"),
                                F.xxhash64(F.lit("second"), "text", "role", "place").alias("b"),
                                F.octet_length("text").cast("long").alias("bytes")).write.parquet(hashes_dir))
    hashed = spark.read.parquet(hashes_dir)
    ids = hashed.select("conv_id") if conversations is None else hashed.select("conv_id").unionAll(
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    (hashed.select("conv_id", "a", "b", "bytes", F.lit(1).cast("long").alias("turns"))
     .unionAll(ids.distinct().select("conv_id", *[zero] * 4)).groupBy("conv_id")
     .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes"), F.sum("turns").alias("depth"))
     .write.parquet(convs_dir))
    convs, rows, key = spark.read.parquet(convs_dir), _turn_rows(hashed), ["a", "b", "depth"]
    _prefixes(rows, "min(conv_id) AS conv_id").select(
        "conv_id", *key, "parent_a", "parent_b", "bytes").write.parquet(nodes_dir)
    first = spark.read.parquet(nodes_dir)
    children = (first.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    # What each conversation is the first to have: the bytes of its own nodes and, if it ends in one, a leaf.
    own = (first.join(children, key, "left").groupBy("conv_id")
           .agg(F.sum("bytes").alias("own_bytes"), F.sum(F.col("n_children").isNull().cast("long")).alias("leaves")))
    brought = convs.join(own, "conv_id", "left").select(
        "conv_id", (F.col("bytes") - F.coalesce("own_bytes", zero)).alias("shared_bytes"), F.coalesce("leaves", zero).alias("leaves"))
    measures = {"conv_id": "min(conv_id)", "n_convs": "count(*)", "n_leaves": "sum(leaves)",
                "saved": "sum(shared_bytes) - min_by(shared_bytes, conv_id)"}
    measured = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    below = _prefixes(rows.join(brought, "conv_id"), measured)
    root = (brought.selectExpr(*[f"{sql} AS {name}" for name, sql in measures.items()]).where("n_convs > 0")
            .withColumns({**{c: zero for c in ("a", "b", "depth", "bytes", "bytes_above")},
                          **{c: F.lit(None).cast("long") for c in ("parent_a", "parent_b")}}))
    smallest = first.select("a", "b", "depth", "conv_id").unionByName(root.select("a", "b", "depth", "conv_id"))
    parents = smallest.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                              F.col("conv_id").alias("parent_conv_id"))
    nodes = (below.unionByName(root).join(children, key, "left").join(parents, ["parent_a", "parent_b", "depth"], "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                     # Only turnless conversations: the root itself is the one leaf.
                     F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                     (F.col("saved") - (F.col("n_convs") - 1) * F.col("bytes_above")).alias("saved_bytes"),
                     F.struct(*key).alias("node")))
    return Trie(nodes, convs.select("conv_id", F.struct(*key).alias("node")))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of the ids that end in each node, ascending and joined by commas.

    Ids are joined in pieces first and then hashed one piece after another, so a node in which very
    many conversations end needs little memory.
    """
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
              .select("node.*", "piece", "ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "depth", "ids"))):
                if node != current:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = node, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _digest_batch(done)
        if current:
            yield _digest_batch([(*current, digest.hexdigest())])

    return (pieces.repartition("a", "b", "depth").sortWithinPartitions("a", "b", "depth", "piece")
            .mapInArrow(hashed, "a long, b long, depth long, digest string").select(F.struct("a", "b", "depth").alias("node"), "digest"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 3 + [pa.string()])]
    return pa.record_batch(columns, ["a", "b", "depth", "digest"])
