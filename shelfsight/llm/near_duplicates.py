"""Groups of near-duplicate documents by b-bit MinHash.

Texts with the same word shingles form a class and go on as one. A class keeps the minima of its
shingles under many hash functions only as band keys, which find candidates, and as one bit of
each, packed into a few integers. Counting equal bits and correcting for chance gives an estimate
of the similarity that discards most candidates, and the parities of the sets' bins, which bound
their difference, discard most of the others. The rest are compared on their full sets.

Documents with the same key in a band are first compared with one of them only, which connects a
large group of copies by few pairs for each member; then, in bands that still hold different
groups, with a few at random. Only what is then still apart is compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .components import connected_components
from .tables import without
from .textblocks import mix, shingles, slices, word_hashes

BANDS, ROWS = 42, 6
N_BITS = BANDS * ROWS
WORDS_64 = -(-N_BITS // 64)
PARITY_64 = 16
#: Estimates fall below a similarity of 0.8 by more than this for a few pairs in a million only.
MARGIN = 0.19
#: Bands whose candidates are compared first.
FIRST_BANDS = 6
#: Members of each band that still holds different groups to compare with all its others.
HUBS = 4

_MULTIPLY = (mix(np.arange(1, N_BITS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ADD = (mix(np.arange(1001, N_BITS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_NUMBERS = np.arange(1, N_BITS + 1, dtype=np.uint64) << np.uint64(32)
_BAND_FACTORS = mix(np.arange(2001, N_BITS + 2001, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def minima(codes: np.ndarray) -> np.ndarray:
    """The smallest value of a set of shingles under each hash function."""
    low = np.full(N_BITS, 0xFFFFFFFF, np.uint32)
    values = (codes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(low, (_MULTIPLY[:, None] * values[None, i:i + 2048] + _ADD[:, None]).min(axis=1), out=low)
    return low


def pack_bits(low: np.ndarray) -> np.ndarray:
    """One bit of each minimum (one row per set) as 64-bit integers.

    The bit comes from a hash of the minimum and its function's number. A minimum's own lowest bit
    would be that of the winning shingle, up to a constant, and so repeat between the functions.
    """
    bits = np.zeros((len(low), WORDS_64 * 64), np.uint8)
    bits[:, :N_BITS] = mix(low + _NUMBERS) & np.uint64(1)
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from packed bits: two unequal minima still agree in their bit half the time."""
    unequal = sum((F.bit_count(F.col(f"{left}{i}").bitwiseXOR(F.col(f"{right}{i}"))) for i in range(WORDS_64)), F.lit(0))
    return 1 - 2 * unequal / N_BITS


def parity_bits(codes: np.ndarray) -> np.ndarray:
    """One bit per bin of shingles: whether the bin holds an odd number of them."""
    counts = np.bincount((codes & np.uint64(PARITY_64 * 64 - 1)).astype(np.int64), minlength=PARITY_64 * 64)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view("<i8")


def least_difference(left: str, right: str) -> Column:
    """A lower bound of how many shingles only one of two sets has: each changes one bit at most."""
    return sum((F.bit_count(F.col(f"{left}{i}").bitwiseXOR(F.col(f"{right}{i}"))) for i in range(PARITY_64)), F.lit(0))


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, s0.., p0.., bands`` of every document; null bands for texts without words."""
    names = [*[f"s{i}" for i in range(WORDS_64)], *[f"p{i}" for i in range(PARITY_64)]]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, bounds = shingles(*word_hashes(batch.column("text")), width)
            sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
            low = np.stack([minima(s) for s in sets])
            bands = mix((low.reshape(-1, BANDS, ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            sizes = np.array([len(s) for s in sets], np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.where(sizes, BANDS, 0))]).astype(np.int32)), pa.array(bands[sizes > 0].ravel()))
            keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            packed = np.hstack([pack_bits(low), np.stack([parity_bits(s) for s in sets])])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(keys),
                                   *[pa.array(np.ascontiguousarray(packed[:, i])) for i in range(len(names))], lists],
                                  ["doc_id", "n_shingles", "set_key", *names, "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key long, " + ", ".join(f"{n} long" for n in names) + ", bands array<long>")


def confirm(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of document ids whose full shingle sets are similar enough."""
    percent = round(similarity * 1_000_000)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 2 << 20):
            sets = []
            for column in ("text_a", "text_b"):
                codes, bounds = shingles(*word_hashes(batch.column(column)), width)
                sets.append([np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])])
            shared = np.array([len(x) + len(y) - len(np.unique(np.concatenate([x, y]))) for x, y in zip(*sets)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array(1_000_000 * shared >= percent * union))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"))


def group_near_duplicates(docs: DataFrame, *, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``similarity``. ``component_id`` is the smallest id a document reaches over links,
    and ``kept`` marks the documents that carry it. A text with fewer words is one shingle; null
    and empty texts and those without words are linked with nothing. Ids must be unique and not
    null; other columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, kind: str) -> DataFrame:
        path = fresh_dir(spark, kind)
        df.write.parquet(path)
        return spark.read.parquet(path)

    sketches = stored(sketch(docs, width), "sketches")
    same = ["set_key", "n_shingles", "s0", "s1"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class")), "classes")
    traits = ["n_shingles", *[f"s{i}" for i in range(WORDS_64)], *[f"p{i}" for i in range(PARITY_64)]]
    members = (sketches.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.posexplode("bands").alias("number", "band")))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(members.join(shared.select("band", "low"), "band"), "bands")

    def of(df: DataFrame, side: str, *columns: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{side}_{c}") for c in (*columns, "doc_id", *traits)])

    # Similar sets differ in at most this share of their summed sizes.
    most = (1 - similarity) / (1 + similarity) * (F.col("a_n_shingles") + F.col("b_n_shingles")) + 1e-6
    likely = ((F.abs(F.col("a_n_shingles") - F.col("b_n_shingles")) <= most)
              & (estimated_similarity("a_s", "b_s") >= similarity - MARGIN) & (least_difference("a_p", "b_p") <= most))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = (pairs.distinct().withColumnsRenamed({"a": "a_doc_id", "b": "b_doc_id"})
                 .join(of(sketches, "a"), "a_doc_id").join(of(sketches, "b"), "b_doc_id").where(likely)
                 .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")))
        return stored(confirm(pairs, docs, width, similarity), "links")

    def apart(groups: DataFrame) -> DataFrame:
        """Members of bands that hold different groups, with their group and a few members at random as hubs."""
        placed = members.drop("low").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        hubs = [F.min(F.struct(F.xxhash64("doc_id", "band", F.lit(i)).alias("order"), "component", "doc_id")) for i in range(HUBS)]
        open_bands = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                 F.array(*hubs).alias("hubs")).where("low < high"))
        return stored(placed.join(open_bands.select("band", "hubs"), "band"), "open-bands")

    first = members.where((F.col("number") < FIRST_BANDS) & (F.col("low") < F.col("doc_id")))
    groups = connected_components(linked(first.select(F.col("low").alias("a"), F.col("doc_id").alias("b"))))
    second = apart(groups).select("doc_id", "component", F.explode("hubs").alias("hub")).where("component != hub.component")
    links = linked(second.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")))
    groups = connected_components(links.unionAll(groups))
    rest = apart(groups).drop("hubs").join(sketches.select("doc_id", *traits), "doc_id")
    pairs = (of(rest, "a", "band", "component").join(of(rest, "b", "band", "component"), (F.col("a_band") == F.col("b_band"))
                                                     & (F.col("a_component") < F.col("b_component")) & likely)
             .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct())
    groups = connected_components(confirm(pairs, docs, width, similarity).unionAll(groups))

    by_class = classes.join(groups, classes["class"] == groups["node"], "left").select(
        *same, F.coalesce("component", "class").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", *same).join(by_class, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group, with all its columns; settings are those of :func:`group_near_duplicates`.

    Rows are told apart by a number stored with them, so ids may repeat or be null.
    """
    path = fresh_dir(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = group_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **settings)
    return without(rows, groups.where("NOT kept"), "_row").drop("_row")
