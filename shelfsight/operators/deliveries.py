"""Nightly deliveries: the stored sales table, the months they change, and the daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.operators.bucket_table import BucketTable
from shelfsight.operators.ingest import enrich, split_on_order_date
from shelfsight.operators.load import MEASURE_FIELDS
from shelfsight.sources.sinks import SnapshotTable, if_written
from shelfsight.sources.tables import ORDER_LINES_SCHEMA

SALES_SCHEMA = T.StructType([T.StructField(f.name, T.DateType()) if f.name == "OrderDate" else f
                             for f in ORDER_LINES_SCHEMA.fields] + MEASURE_FIELDS)


class SalesTable:
    """The typed, enriched sales table with the latest version of every line.

    Lines without a valid order date replace nothing; they go to a quarantine with their raw values.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = BucketTable(spark, f"{self.root}/sales", SALES_SCHEMA, buckets=buckets,
                                 derived=[f.name for f in MEASURE_FIELDS], derive=enrich)

    def merge(self, delivery: DataFrame, delivery_id: str) -> DataFrame:
        """Merge a delivery and return the months whose figures it changed (see :func:`changed_months`).

        Merging the same delivery again changes nothing; its quarantined lines are kept once.
        """
        typed, bad = split_on_order_date(delivery)
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/delivery={delivery_id}")
        before = self.table.version()
        self.table.merge(typed)
        return changed_months(self.table.compare(before, self.table.version()))

    def lines(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame | None:
        return if_written(self.spark.read.parquet, f"{self.root}/quarantine")


def changed_months(lines: DataFrame) -> DataFrame:
    """Months whose number of lines, sales or profit differ before and after a merge.

    ``lines`` has typed sales lines with the flags ``_before`` and ``_after``. Figures are compared
    as exact decimals; a month without lines has 0. Columns: Year, Month, and Lines, Sales and
    Profit, each also as ``<name>Before``.
    """
    figures = {"Lines": F.lit(1), "Sales": F.col("Sales"), "Profit": F.col("Profit")}
    sums = [F.coalesce(F.sum(F.when(F.col(flag), value)), F.lit(0)).alias(f"{name}{suffix}")
            for name, value in figures.items() for suffix, flag in (("Before", "_before"), ("", "_after"))]
    months = lines.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month")).agg(*sums)
    differs = F.lit(False)
    for name in figures:
        differs = differs | (F.col(name) != F.col(f"{name}Before"))
    return months.where(differs).select(
        "Year", "Month", *[F.col(f"{name}{suffix}").cast("bigint" if name == "Lines" else "double").alias(f"{name}{suffix}")
                           for name in figures for suffix in ("Before", "")])


SUMMARY_KEYS = ["OrderDate", "CategoryName", "TeamID", "BrandName"]


def summarise_days(lines: DataFrame, *more_keys: str) -> DataFrame:
    """One row per day, category, team and brand: sums, and the stock of the line delivered last.

    ``lines`` are typed sales lines or rows of such a summary, so summaries can be added up.
    """
    counted = F.col("Lines") if "Lines" in lines.columns else F.lit(1)
    seq = "LastSeq" if "LastSeq" in lines.columns else "RowSeq"
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in
            (("Quantity", "bigint"), ("Sales", "decimal(38,4)"), ("Profit", "decimal(38,4)"))]
    last = F.max_by(F.struct("Stock", F.col("StockValue").cast("decimal(38,4)").alias("StockValue")), seq).alias("_last")
    return (lines.groupBy(*more_keys, *SUMMARY_KEYS).agg(F.sum(counted).alias("Lines"), *sums, F.max(seq).alias("LastSeq"), last)
            .select(*more_keys, *SUMMARY_KEYS, "Lines", "Quantity", "Sales", "Profit", "LastSeq", "_last.*"))


class DailySummary:
    """A stored summary of all order lines by day, category, team and brand.

    Each delivery is summed up on its own and stored under its name, without reading earlier lines.
    Storing it again replaces what it brought, so a delivery counts once, also after a restart.
    ``fold`` adds the stored deliveries up into one table; those stay known by name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.base = SnapshotTable(spark, f"{self.root}/base")

    def _folded(self) -> list[str]:
        """Names of the deliveries that the base table holds."""
        version = self.base.version()
        return [] if version is None else [r[0] for r in self.spark.read.parquet(f"{self.root}/folded/v{version}").collect()]

    def _stored(self) -> DataFrame | None:
        """Stored deliveries that aren't folded yet; the others' files are not read."""
        rows = if_written(self.spark.read.schema(self._schema()).parquet, f"{self.root}/deliveries")
        return None if rows is None else rows.where(~F.col("Delivery").isin(self._folded()))

    def _schema(self) -> T.StructType:
        lines = enrich(self.spark.createDataFrame([], ORDER_LINES_SCHEMA).withColumn("OrderDate", F.lit(None).cast("date")))
        return summarise_days(lines).schema.add("Delivery", "string")

    def apply(self, lines: DataFrame, delivery: Column) -> None:
        """Add raw order lines; ``delivery`` names the delivery that each line belongs to.

        Any number of deliveries may come at once. A delivery must come as a whole: its lines replace
        those stored under its name. Deliveries that have been folded are not counted again.
        """
        new = lines.withColumn("Delivery", delivery).where(~F.col("Delivery").isin(self._folded()))
        typed, bad = split_on_order_date(new)
        for rows, kind in ((summarise_days(enrich(typed), "Delivery"), "deliveries"), (bad, "quarantine")):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("Delivery").parquet(f"{self.root}/{kind}"))

    def read(self) -> DataFrame | None:
        """The summary after all deliveries; None before the first."""
        parts = [p for p in (self.base.read(), self._stored()) if p is not None]
        if not parts:
            return None
        rows = [p.select(*[c for c in self._schema().names if c != "Delivery"]) for p in parts]
        return summarise_days(rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1]))

    def fold(self) -> None:
        """Add all stored deliveries up into a new base table, so that reading stays fast."""
        stored = self._stored()
        names = [r[0] for r in stored.select("Delivery").distinct().collect()] if stored is not None else []
        if not names:
            return
        version, base = (self.base.version() or 0) + 1, self.base.read()
        folded = self.spark.createDataFrame([(n,) for n in [*self._folded(), *names]], "Delivery string")
        folded.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/folded/v{version}")
        taken = stored.where(F.col("Delivery").isin(names)).drop("Delivery")
        self.base.write(summarise_days(taken if base is None else taken.unionByName(base)), version)

    def quarantine(self) -> DataFrame | None:
        return if_written(self.spark.read.parquet, f"{self.root}/quarantine")


def summary_as_lines(summary: DataFrame) -> DataFrame:
    """The summary in the form that the reports take for order lines.

    Reports on sales, profit, units and stock per category, team or brand give the same from it as
    from the lines themselves.
    """
    return summary.withColumnRenamed("LastSeq", "RowSeq")
