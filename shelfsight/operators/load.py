"""Load jobs: raw order lines to the typed (and enriched) line table, in one pass.

Every input row is written exactly once, to one dataset partitioned by
``status``: ``valid`` rows carry the parsed order date next to the raw text,
``quarantine`` rows are lines whose order date does not parse, kept with their
raw values. One scan of the raw input and one write produce both outputs; the
typed table and the quarantine are read back as views of the two partitions.
The typed table is written once and read by every report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.operators.ingest import PARSED, enrich, with_parsed_order_date
from shelfsight.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

ENRICHED_COLUMNS = ORDER_LINE_COLUMNS + ["Sales", "StockValue", "Profit", "BuyerName"]
MEASURE_FIELDS = [T.StructField("Sales", T.DecimalType(38, 4)), T.StructField("StockValue", T.DecimalType(38, 4)),
                  T.StructField("Profit", T.DecimalType(38, 4)), T.StructField("BuyerName", T.StringType())]
# Partition column telling valid lines from quarantined ones, and the stored typed date.
STATUS = "status"
VALID, QUARANTINE = "valid", "quarantine"
ORDER_DAY = "OrderDay"


@dataclass(frozen=True)
class LoadResult:
    """Where a load wrote its lines; ``lines`` and ``quarantine`` read the two outputs."""
    root: str
    with_measures: bool = False
    extra: tuple[T.StructField, ...] = ()

    def lines(self, spark: SparkSession) -> DataFrame:
        """The typed line table: valid lines with OrderDate a date (and the measures, if loaded with them)."""
        return read_loaded(spark, self.root, self.with_measures, self.extra)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines whose order date did not parse, with their raw values."""
        stored = spark.read.schema(stored_schema(self.with_measures, self.extra)).parquet(self.root)
        return stored.where(F.col(STATUS) == QUARANTINE).select(*ORDER_LINE_COLUMNS, *[f"`{f.name}`" for f in self.extra])


def stored_schema(with_measures: bool = False, extra: tuple[T.StructField, ...] = ()) -> T.StructType:
    """Columns as written: the raw ones, the typed order date, the measures, the source's extra ones, the status partition."""
    fields = list(ORDER_LINES_SCHEMA.fields) + [T.StructField(ORDER_DAY, T.DateType())]
    if with_measures:
        fields += MEASURE_FIELDS
    return T.StructType([*fields, *extra, T.StructField(STATUS, T.StringType())])


def stored_rows(raw: DataFrame, with_measures: bool = False, extra: tuple[T.StructField, ...] = ()) -> DataFrame:
    """Raw lines (a table or a stream) with the columns of :func:`stored_schema`."""
    tagged = with_parsed_order_date(raw.select(*ORDER_LINE_COLUMNS, *[f"`{f.name}`" for f in extra]))
    rows = (tagged.withColumn(STATUS, F.when(F.col(PARSED).isNull(), F.lit(QUARANTINE)).otherwise(F.lit(VALID)))
            .withColumnRenamed(PARSED, ORDER_DAY))
    if with_measures:
        rows = enrich(rows)
    return rows.select(*[f"`{f.name}`" for f in stored_schema(with_measures, extra).fields])


def load_lines(spark: SparkSession, raw: DataFrame, out_dir: str, with_measures: bool = False) -> LoadResult:
    """Write the typed (optionally enriched) lines and the quarantine to ``out_dir``/lines in one job.

    Within each file rows are sorted by order date. Lines arrive roughly in
    load order, which follows the order date, so each task already covers a
    narrow range of dates; the sort tightens the min/max statistics of every
    row group and the Parquet reader then skips row groups outside a report's
    date range, without any shuffle. Columns that only the source knows are kept
    after the others.
    """
    taken = {f.name for f in stored_schema(True).fields}
    extra = tuple(f for f in raw.schema.fields if f.name not in taken)
    root = f"{out_dir.rstrip('/')}/lines"
    (stored_rows(raw, with_measures, extra).sortWithinPartitions(STATUS, ORDER_DAY, "RowSeq")
     .write.mode("errorifexists").partitionBy(STATUS).parquet(root))
    return LoadResult(root, with_measures, extra)


def read_loaded(spark: SparkSession, path: str, with_measures: bool = False,
                extra: tuple[T.StructField, ...] = ()) -> DataFrame:
    """The typed line table written by :func:`load_lines`: OrderDate a date, optionally with its measures.

    Only the ``valid`` partition is read, and date filters on OrderDate reach
    the Parquet reader as filters on the stored typed date.
    """
    stored = spark.read.schema(stored_schema(with_measures, extra)).parquet(path).where(F.col(STATUS) == VALID)
    cols = ENRICHED_COLUMNS if with_measures else ORDER_LINE_COLUMNS
    return stored.select(*[F.col(ORDER_DAY).alias("OrderDate") if c == "OrderDate" else F.col(c) for c in cols],
                         *[F.col(f"`{f.name}`") for f in extra])
