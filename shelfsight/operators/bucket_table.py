"""A stored table of the latest row per key, cut into buckets that deliveries rewrite one by one.

A key's hash decides its bucket. A merge into a table that holds rows first finds the buckets in
which delivered rows really replace or add something, and then rewrites only these; all other files
stay as they are. Every merge writes to a new version folder and ends by storing which version each
bucket is in, so readers never see half a merge, an interrupted one changes nothing, and the table
as it was before can still be read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.sources.sinks import SnapshotTable

BUCKET, VERSION = "bucket", "version"


class BucketTable:
    """The latest row per ``key``, that with the greatest ``order_by``.

    ``buckets`` is fixed when the table is first written; choose it so that a bucket at its full size
    is about what one task handles well. Columns are those of ``schema``. Those named ``derived``
    follow from the others of their row; ``derive`` adds them when the row is written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "LineID",
                 order_by: str = "RowSeq", buckets: int = 64, derived: Sequence[str] = (),
                 derive: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order_by, self.buckets = key, order_by, buckets
        self.given, self.derive = [c for c in schema.names if c not in derived], derive
        self.places = SnapshotTable(spark, f"{self.root}/places")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _folders(self, version: int | None) -> dict[int, str]:
        """The folder of every bucket that holds rows, in a version of the table."""
        if version is None:
            return {}
        rows = self.spark.read.parquet(f"{self.places.root}/v{version}").collect()  # one per bucket
        return {r[BUCKET]: f"{self.root}/data/{VERSION}={r[VERSION]}/{BUCKET}={r[BUCKET]}" for r in rows}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def version(self) -> int | None:
        return self.places.version()

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it is now, or as it was after an earlier merge."""
        return self._read(list(self._folders(self.version() if version is None else version).values()))

    def _changed(self, delivered: DataFrame, folders: dict[int, str]) -> list[int]:
        """The buckets for which there are delivered rows that the table lacks or has in an older version.

        Only keys and ``order_by`` are compared, so this moves a small part of the data. The delivered
        keys are kept meanwhile: they also tell which buckets to compare with.
        """
        newest = (delivered.groupBy(self.key).agg(F.max(self.order_by).alias("_newest"))
                  .withColumn(BUCKET, self._bucket()).persist())
        try:
            touched = sorted(r[0] for r in newest.select(BUCKET).distinct().collect())
            known = [folders[b] for b in touched if b in folders]
            if not known:
                return touched
            stored = self._read(known).select(self.key, F.col(self.order_by).alias("_stored"))
            newer = F.col("_stored").isNull() | (F.col("_newest") > F.col("_stored"))
            return sorted(r[0] for r in newest.join(stored, self.key, "left").where(newer).select(BUCKET).distinct().collect())
        finally:
            newest.unpersist()

    def _written(self, version: int) -> list[int]:
        """The buckets that a merge wrote rows to, by the names of their folders."""
        files = self._read([f"{self.root}/data/{VERSION}={version}"]).inputFiles()
        return sorted({int(f.rsplit(f"/{BUCKET}=", 1)[1].split("/")[0]) for f in files})

    def merge(self, delivery: DataFrame) -> list[int]:
        """Merge delivered rows and return the buckets that changed.

        A stored row is replaced only by one with a greater ``order_by``, so merging the same rows
        again changes nothing and writes no data. Rows without a key are left out. Whole rows are
        moved once, to the task that writes their bucket. The first merge into a table writes them
        without comparing keys before.
        """
        current = self.version()
        folders = self._folders(current)
        delivered = (delivery.where(F.col(self.key).isNotNull()).select(*self.given)
                     .withColumn(BUCKET, self._bucket()))
        rows = delivered.withColumn("_stored", F.lit(False))
        if folders:
            changed = self._changed(delivered, folders)
            if not changed:
                return []
            rows = rows.where(F.col(BUCKET).isin(changed))
            known = [folders[b] for b in changed if b in folders]
            if known:
                rows = rows.unionByName(self._read(known).select(*self.given, self._bucket().alias(BUCKET), F.lit(True).alias("_stored")))
        version = (current or 0) + 1
        latest = F.max_by(F.struct(*self.given), F.struct(self.order_by, "_stored")).alias("_row")
        latest_rows = rows.repartitionById(self.buckets, BUCKET).groupBy(BUCKET, self.key).agg(latest).select("_row.*", BUCKET)
        (self.derive(latest_rows).select(*self.schema.names, BUCKET).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(BUCKET).parquet(f"{self.root}/data/{VERSION}={version}"))
        written = self._written(version)
        if not written:
            return []
        places = {b: int(f.split(f"{VERSION}=")[1].split("/")[0]) for b, f in folders.items()} | dict.fromkeys(written, version)
        self.places.write(self.spark.createDataFrame(sorted(places.items()), f"{BUCKET} int, {VERSION} int").coalesce(1), version)
        return written

    def compare(self, before: int | None, after: int | None) -> DataFrame:
        """The rows of two versions, with ``_before`` and ``_after`` telling where each one is.

        Buckets that both versions share are read once.
        """
        old, new = set(self._folders(before).values()), set(self._folders(after).values())
        parts = [(old & new, True, True), (old - new, True, False), (new - old, False, True)]
        return reduce(DataFrame.unionByName, [self._read(sorted(folders)).withColumns({"_before": F.lit(a), "_after": F.lit(b)})
                                              for folders, a, b in parts if folders or a and b])
