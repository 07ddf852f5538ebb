"""Line hygiene: re-sent copies, amended versions and the current-state line table.

Re-sent copies share RowSeq and are equal in every column, so one row per
RowSeq is one row per distinct delivered row. An amended line is a later
delivery of the same LineID with a greater RowSeq; the current state keeps
the greatest RowSeq per LineID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.sources.sinks import SnapshotTable, if_written
from shelfsight.sources.tables import ORDER_LINE_COLUMNS


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per group of repeats: rows equal in every column, nulls equal to nulls.

    A hash aggregate on the whole row; it runs map-side first, so a row re-sent
    many times collapses before the shuffle. Rows sharing RowSeq are copies,
    so the result also has one row per RowSeq.
    """
    return lines.distinct()


def latest_versions(lines: DataFrame, key: str = "LineID", order_by: str = "RowSeq") -> DataFrame:
    """The row with the greatest ``order_by`` for every ``key``, all columns as stored.

    A single grouped ``max_by`` over the whole row: partial aggregation keeps
    one candidate per key per task, so a key with very many versions never
    gathers them in one place.
    """
    cols = lines.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_row")
    return lines.groupBy(key).agg(latest).select("_row.*")


class LatestByKeyTable:
    """A current-state table keeping, per key, the row with the greatest order value.

    Storage is a base snapshot plus an append-only change log:

    * ``append(batch, batch_id)`` writes the batch's latest row per key as log
      partition ``batch_id`` (overwritten if the same batch comes again, so a
      replayed micro-batch is harmless). Its cost grows with the batch, not
      with the table.
    * ``current()`` merges the base with the log entries written after it.
    * ``compact()`` folds the log into a new base snapshot; ``merge(batch)``
      folds a batch straight into a new base.

    A stored row is only ever replaced by one with a greater order value, so
    the current state does not depend on batch boundaries, arrival order or
    repeated deliveries.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order_by: str, columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = SnapshotTable(spark, f"{self.root}/base")
        self.log = f"{self.root}/log"
        self.key = key
        self.order_by = order_by
        self.columns = list(columns)

    def _log_after(self, folded: int, last: int | None = None) -> DataFrame | None:
        entries = if_written(self.spark.read.parquet, self.log)
        if entries is None:
            return None
        # the log is partitioned by batch id, so these filters prune whole folders
        entries = entries.where(F.col("batch") > folded)
        return (entries if last is None else entries.where(F.col("batch") <= last)).select(*self.columns)

    def current_version(self) -> int | None:
        return self.base.version()

    def current(self, last: int | None = None) -> DataFrame | None:
        """The current state; with ``last``, without the batches logged after that one."""
        version, folded = self.base.state()
        parts = []
        if version is not None:
            parts.append(self.base.read().select(*self.columns))
        recent = self._log_after(folded, last)
        if recent is not None:
            parts.append(recent)
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_versions(rows, self.key, self.order_by) if recent is not None else rows

    def append(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(batch.select(*self.columns), self.key, self.order_by)
        latest.write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")

    def _last_logged(self) -> int:
        entries = if_written(self.spark.read.parquet, self.log)
        top = entries.agg(F.max("batch")).first()[0] if entries is not None else None
        return -1 if top is None else int(top)

    def compact(self) -> DataFrame | None:
        """Fold every logged batch into a new base snapshot and return the current state.

        A batch that lands meanwhile stays in the log for the next time.
        """
        last = self._last_logged()
        state = self.current(last)
        if state is not None:
            self.base.write(state, tag=last)
        return self.current()

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` (and any logged batches) into a new base snapshot; return the current state."""
        rows = batch.select(*self.columns)
        last = self._last_logged()
        stored = self.current(last)
        if stored is not None:
            rows = stored.unionByName(rows)
        self.base.write(latest_versions(rows, self.key, self.order_by), tag=last)
        return self.current()


class LineVersionTable(LatestByKeyTable):
    """The current-state line table: the latest delivered version of every LineID."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "LineID", "RowSeq", ORDER_LINE_COLUMNS)
