"""Writing tables to the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# What Spark reports for a folder that isn't there, or that no write has finished in yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def if_written(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """``read(path)``, or None if nothing has been written there; any other failure is raised."""
    try:
        return read(path)
    except AnalysisException as e:
        if e.getCondition() in NOTHING_WRITTEN:
            return None
        raise


class SnapshotTable:
    """A table that is replaced as a whole, one numbered folder per version.

    A write goes to a new version folder first; only after it succeeds is a
    record with its number added, and the greatest number is the current one. No
    record is ever replaced, so readers never see a half-written table and an
    interrupted write leaves the version before it in place. Writing the same
    version again (a replayed micro-batch) overwrites that folder with the same
    content.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _records(self) -> str:
        return f"{self.root}/_versions"

    def state(self) -> tuple[int | None, int]:
        """(current version or None, the tag stored with it)."""
        records = if_written(self.spark.read.schema("version int, tag long").parquet, self._records)
        latest = records.orderBy("version", "tag", ascending=False).first() if records is not None else None
        return (latest["version"], latest["tag"]) if latest else (None, -1)

    def version(self) -> int | None:
        return self.state()[0]

    def write(self, df: DataFrame, version: int | None = None, tag: int = -1) -> int:
        """Write ``df`` as a new version and make it the current one; ``tag`` is kept with it."""
        if version is None:
            version = (self.version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v{version}")
        (self.spark.createDataFrame([(version, tag)], "version int, tag long").coalesce(1)
         .write.mode("append").parquet(self._records))
        return version

    def read(self) -> DataFrame | None:
        version = self.version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v{version}")
