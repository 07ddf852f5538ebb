"""Streaming jobs over arriving order lines.

Every job reads order-line files as a stream, counts each RowSeq once (re-sent
copies are dropped with streaming state), and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off without losing
or repeating rows. ``trigger`` defaults to processing everything available
and stopping; pass ``{"processingTime": "1 minute"}`` to run continuously.
Stateful jobs keep their state in RocksDB, split over ``state_partitions``
partitions (``STATE_PARTITIONS`` unless given).

Aggregated figures are small (a few rows per group), so their streaming
state is written out whole after every micro-batch as a versioned snapshot;
the reports are then computed from that snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsight.functions.dates import month_close
from shelfsight.functions.ratios import growth
from shelfsight.operators.ingest import PARSED, enrich, with_parsed_order_date
from shelfsight.operators.lines import LatestByKeyTable, LineVersionTable
from shelfsight.operators.load import STATUS, LoadResult, stored_rows
from shelfsight.operators.periods import RANGES, any_window, comparisons
from shelfsight.operators.turnover import roll_up_months, with_stock_status
from shelfsight.sources.sinks import SnapshotTable, if_written
from shelfsight.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA, stream_path

AVAILABLE_NOW = {"availableNow": True}


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``source`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source)).select(*ORDER_LINE_COLUMNS)


def once_per_row(stream: DataFrame) -> DataFrame:
    """Drop re-sent copies: each RowSeq passes once.

    The state remembers every RowSeq seen, so a line is kept however late it arrives.
    """
    return stream.dropDuplicates(["RowSeq"])


def _dated(stream: DataFrame) -> DataFrame:
    tagged = with_parsed_order_date(stream)
    return enrich(tagged.where(F.col(PARSED).isNotNull()).withColumn("OrderDate", F.col(PARSED)).drop(PARSED))


# State store kept on local disk by RocksDB and checkpointed incrementally, so state far
# larger than executor memory (every RowSeq ever seen, for instance) stays workable.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# State partitions of a new stream unless the caller names another number.
STATE_PARTITIONS = 16


def _stream_settings(spark: SparkSession, state_partitions: int | None) -> dict[str, str]:
    """Settings a stateful stream is started with.

    The number of state partitions is fixed when a checkpoint is first created,
    so it must suit the stream's later size, not the cores that happen to be
    there at its first start.
    """
    return {
        "spark.sql.shuffle.partitions": str(state_partitions or STATE_PARTITIONS),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def _run(writer, checkpoint: str, trigger: dict | None, spark: SparkSession | None = None,
         state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; with ``spark`` given, start it with the stateful-stream settings.

    A streaming query copies the session's settings when it starts, so the
    caller's session is restored right after.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    settings = _stream_settings(spark, state_partitions) if spark is not None else {}
    saved = {k: spark.conf.get(k, None) for k in settings} if spark is not None else {}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if not trigger or "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
    return query


def _snapshot_writer(table: SnapshotTable, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(finish(batch) if finish else batch, version=batch_id + 1)
    return write


@dataclass(frozen=True)
class StreamOutputs:
    """Where a streaming job keeps its results and its progress."""
    root: str

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


# The ingested table is stored in blocks of so many days by LoadedAt, which copies of a line share.
DAYS_PER_BLOCK = 30


def _block() -> Column:
    return F.coalesce(F.floor(F.unix_timestamp("LoadedAt") / (86400 * DAYS_PER_BLOCK)), F.lit(-1)).alias("block")


def ingest_stream(spark: SparkSession, source: str, out: StreamOutputs, trigger: dict | None = None) -> LoadResult:
    """Append arriving lines, once per RowSeq, to the typed line table and the quarantine.

    The stream keeps no state. Lines that came before are found by their RowSeq in the stored table,
    of which only the blocks that a micro-batch touches are read: the newest ones as a rule, and an
    old one when a copy comes months late. Every micro-batch writes its own folder, so a replayed one
    replaces what it had written.
    """
    result = LoadResult(out.table("lines"))
    # Creates the folder, so that the table can be read before the first line arrives.
    (stored_rows(spark.createDataFrame([], ORDER_LINES_SCHEMA)).write.mode("append").partitionBy(STATUS).parquet(result.root))
    known_columns = f"RowSeq long, {STATUS} string, batch long, block long"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["RowSeq"]).persist()
        try:
            touched = [r[0] for r in rows.select(_block()).distinct().collect()]
            known = (batch.sparkSession.read.schema(known_columns).parquet(result.root)
                     .where(F.col("block").isin(touched) & (F.col("batch") != batch_id)).select("RowSeq"))
            new = rows.join(known, "RowSeq", "left_anti")
            (stored_rows(new).withColumn("block", _block())
             .write.mode("overwrite").partitionBy("block", STATUS).parquet(f"{result.root}/batch={batch_id}"))
        finally:
            rows.unpersist()

    _run(order_line_stream(spark, source).writeStream.foreachBatch(append), f"{out.checkpoints}/lines", trigger)
    return result


def upsert_stream(spark: SparkSession, source: str, out: StreamOutputs,
                  trigger: dict | None = None) -> LineVersionTable:
    """Log every micro-batch into the current-state line table keyed by LineID.

    Each micro-batch adds its latest version per line to the table's change
    log under its batch id, so the work per batch grows with the batch and a
    replayed batch rewrites the same entry. Reads keep the greatest RowSeq per
    line; ``table.compact()`` folds the log into a new base when convenient.
    """
    table = LineVersionTable(spark, out.table("line_versions"))
    stream = order_line_stream(spark, source)
    _run(stream.writeStream.foreachBatch(table.append), f"{out.checkpoints}/upsert", trigger)
    return table


def latest_stock_stream(spark: SparkSession, source: str, out: StreamOutputs,
                        trigger: dict | None = None) -> LatestByKeyTable:
    """Keep the latest stock reading (greatest RowSeq) per SKU, even when that reading is null."""
    table = LatestByKeyTable(spark, out.table("latest_stock"), "SKU", "RowSeq", ["SKU", "Stock", "RowSeq", "LoadedAt"])
    stream = order_line_stream(spark, source).select("SKU", "Stock", "RowSeq", "LoadedAt")
    _run(stream.writeStream.foreachBatch(table.append), f"{out.checkpoints}/stock", trigger)
    return table


def period_kpis_stream(spark: SparkSession, source: str, out: StreamOutputs, as_of: dt.date | str = "2024-09-30",
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> SnapshotTable:
    """Keep YTD, QTD and MTD sales against last year's windows current.

    The streaming state is six running sums; after every micro-batch the three
    KPI rows are written as a new snapshot. Late lines count whenever they arrive.
    """
    comps = comparisons(as_of)
    lines = _dated(once_per_row(order_line_stream(spark, source)))
    d, m = F.col("OrderDate"), F.col("Sales")
    sums = []
    for c in comps:
        sums.append(F.sum(F.when(c.current.contains(d), m)).alias(f"cur_{c.range}"))
        sums.append(F.sum(F.when(c.prior.contains(d), m)).alias(f"prior_{c.range}"))
    windows = [c.current for c in comps] + [c.prior for c in comps]
    totals = lines.where(any_window(d, windows)).agg(*sums)

    def finish(batch: DataFrame) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(r).alias("Range"),
                                  F.coalesce(F.col(f"cur_{r}"), F.lit(0)).cast("double").alias("CurrentPeriod"),
                                  F.coalesce(F.col(f"prior_{r}"), F.lit(0)).cast("double").alias("LastPeriod"))
                         for r in RANGES])
        return (batch.select(F.inline(rows))
                .withColumn("Growth", growth(F.col("CurrentPeriod"), F.col("LastPeriod"))))

    table = SnapshotTable(spark, out.table("period_kpis"))
    _run(totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table, finish)),
         f"{out.checkpoints}/kpis", trigger, spark, state_partitions)
    return table


@dataclass(frozen=True)
class CutoffTables:
    """Outputs of the monthly cut-off stream.

    ``figures`` holds the latest figures of every month (a snapshot);
    ``closed`` receives each month's on-time figures in the micro-batch in which
    the month closes. An on-time line delivered in a later micro-batch adds its
    difference, so both tables always agree.
    """
    figures: SnapshotTable
    closed: str

    def read_closed(self, before_batch: int | None = None) -> DataFrame | None:
        """On-time figures of the closed months, as far as they were written before a micro-batch."""
        entries = if_written(self.figures.spark.read.parquet, self.closed)
        if entries is None:
            return None
        if before_batch is not None:
            entries = entries.where(F.col("batch") < before_batch)
        return entries.groupBy("Year", "Month", "CategoryName").agg(
            F.sum("Sales").alias("Sales"), F.sum("Lines").alias("Lines"))


def monthly_sales_cutoff_stream(spark: SparkSession, source: str, out: StreamOutputs, grace_days: int = 7,
                                trigger: dict | None = None,
                                state_partitions: int | None = None) -> CutoffTables:
    """Month sales per category, split into lines loaded before the month closed and after.

    A line is on time when it was loaded before its month closed (``grace_days``
    after the month's end). The stream's clock is the latest LoadedAt seen: when
    it passes a month's close, that month's on-time figures are appended once to
    the closed table. Lines loaded later only add to the late figures.
    """
    lines = _dated(once_per_row(order_line_stream(spark, source)))
    d = F.col("OrderDate")
    on_time = F.col("LoadedAt") < month_close(d, grace_days)
    sales = F.coalesce(F.col("Sales"), F.lit(0))
    figures = lines.groupBy(F.year(d).alias("Year"), F.month(d).alias("Month"), "CategoryName").agg(
        F.sum(F.when(on_time, sales).otherwise(F.lit(0))).alias("_sales"),
        F.count_if(on_time).alias("Lines"),
        F.sum(F.when(~on_time, sales).otherwise(F.lit(0))).alias("_late_sales"),
        F.count_if(~on_time).alias("LateLines"),
        F.max("LoadedAt").alias("_last_loaded"))
    tables = CutoffTables(SnapshotTable(spark, out.table("monthly_sales_cutoff")), out.table("closed_months"))
    keys = ["Year", "Month", "CategoryName"]

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.select(*keys, F.col("_sales").cast("double").alias("Sales"), "Lines",
                               F.col("_late_sales").cast("double").alias("LateSales"), "LateLines")
        tables.figures.write(current, version=batch_id + 1)
        # the state holds one row per month and category, so its latest LoadedAt is one small aggregate
        clock = batch.agg(F.unix_micros(F.max("_last_loaded"))).first()[0]
        if clock is None:
            return
        closes = F.unix_micros(month_close(F.make_date("Year", "Month", F.lit(1)), grace_days))
        closed = current.where(closes <= F.lit(clock)).select(*keys, "Sales", "Lines")
        # a replayed micro-batch overwrites its own entry, so it must not read it
        done = tables.read_closed(before_batch=batch_id)
        if done is not None:
            same = [closed[k].eqNullSafe(done[k]) for k in keys]
            closed = closed.join(done, same, "left").select(
                *[closed[k] for k in keys], (closed["Sales"] - F.coalesce(done["Sales"], F.lit(0.0))).alias("Sales"),
                (closed["Lines"] - F.coalesce(done["Lines"], F.lit(0))).alias("Lines")).where("Lines != 0")
        closed.write.mode("overwrite").parquet(f"{tables.closed}/batch={batch_id}")

    _run(figures.writeStream.outputMode("complete").foreachBatch(write),
         f"{out.checkpoints}/cutoff", trigger, spark, state_partitions)
    return tables


def turnover_stream(spark: SparkSession, source: str, out: StreamOutputs, dim: str = "BrandName",
                    trigger: dict | None = None,
                    state_partitions: int | None = None) -> SnapshotTable:
    """Keep per group and month number the sums and latest stock reading turnover is built from.

    The state has at most twelve rows per group; :func:`turnover_status_from`
    turns the latest snapshot into days of supply and the rating.
    """
    lines = _dated(once_per_row(order_line_stream(spark, source)))
    monthly = lines.groupBy(F.col(dim), F.month("OrderDate").alias("_month")).agg(
        F.coalesce(F.sum("Sales"), F.lit(0)).alias("Sales"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
        F.max_by("StockValue", "RowSeq").alias("StockValue"),
        F.max_by("Stock", "RowSeq").alias("Stock"))
    table = SnapshotTable(spark, out.table("turnover_months"))
    _run(monthly.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table)),
         f"{out.checkpoints}/turnover", trigger, spark, state_partitions)
    return table


def turnover_status_from(monthly: DataFrame, dim: str = "BrandName", measure: str = "Turnover") -> DataFrame:
    """Days of supply and rating per group from the monthly snapshot of :func:`turnover_stream`."""
    return with_stock_status(roll_up_months(monthly, [dim], "12M"), measure)
