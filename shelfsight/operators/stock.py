"""Stock on hand over time, and the spells in which a product was out of stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfsight.functions.dates import month_index
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales


def stock_on_hand_history(lines: DataFrame, first: dt.date, last: dt.date, dim: str = "Category") -> DataFrame:
    """Products, units and value on hand per group at every month end from ``first``'s month to ``last``'s.

    A product's reading is that of its greatest RowSeq in the latest month it has a line in, so a
    quiet month keeps the earlier reading. It counts in the group of that line. Columns: as_of,
    <group>, Products, Stock, StockValue.

    A reading enters its group's totals in its month and leaves them when the product's next one
    comes, so each costs two rows, however many month ends it lasts for.
    """
    col = dimension_column(dim)
    start, end = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    month = month_index(F.col("OrderDate"))
    readings = (dated_sales(lines).where(month <= end).groupBy("SKU", month.alias("_month"))
                .agg(*[F.max_by(c, "RowSeq").alias(c) for c in (col, "Stock", "StockValue")]))
    following = F.lead("_month").over(W.partitionBy("SKU").orderBy("_month"))
    changes = readings.withColumn("_next", following).select(
        col, "Stock", "StockValue", F.inline(F.array(
            F.struct(F.col("_month").alias("_at"), F.lit(True).alias("_enters")),
            F.struct(F.col("_next").alias("_at"), F.lit(False).alias("_enters"))))).where("_at IS NOT NULL")
    signed = lambda c: F.coalesce(F.sum(F.when(F.col("_enters"), c).otherwise(-c)), F.lit(0))
    per_month = changes.groupBy(col, F.greatest("_at", F.lit(start)).alias("_at")).agg(
        signed(F.lit(1)).alias("Products"), signed(F.col("Stock")).alias("Stock"),
        signed(F.col("StockValue")).alias("StockValue"))
    totals = (per_month.withColumn("_month", F.explode(F.sequence(F.col("_at"), F.lit(end)))).groupBy("_month", col)
              .agg(*[F.sum(c).alias(c) for c in ("Products", "Stock", "StockValue")]).where("Products > 0"))
    as_of = F.last_day(F.make_date((F.col("_month") / 12).cast("int"), (F.col("_month") % 12 + 1).cast("int"), F.lit(1)))
    return totals.select(as_of.alias("as_of"), col, F.col("Products").cast("bigint"), F.col("Stock").cast("bigint"),
                         F.col("StockValue").cast("double"))


def stockout_spells(lines: DataFrame) -> DataFrame:
    """Every unbroken run of a product's lines without stock, in order of date and RowSeq.

    ``OutFrom`` is the date of the run's first line, ``BackOn`` that of the next line with stock
    (null while there is none). Lines without a stock reading are left out. Columns: SKU, StartSeq,
    OutFrom, BackOn, Days.

    Only lines at which a product's state changes matter. They are found per product and day
    first, so a best seller's lines are spread over many tasks and few of them go on. Copies of a
    line follow it directly and change nothing.
    """
    seen = dated_sales(lines).where("Stock IS NOT NULL").select(
        "SKU", "OrderDate", "RowSeq", (F.col("Stock") <= 0).alias("_out"))

    def changes(df: DataFrame, window) -> DataFrame:
        return (df.withColumn("_before", F.lag("_out").over(window)).where("_before IS NULL OR _before != _out")
                .drop("_before"))

    of_product = W.partitionBy("SKU").orderBy("OrderDate", "RowSeq")
    changed = changes(changes(seen, W.partitionBy("SKU", "OrderDate").orderBy("RowSeq")), of_product)
    return changed.withColumn("BackOn", F.lead("OrderDate").over(of_product)).where("_out").select(
        "SKU", F.col("RowSeq").alias("StartSeq"), F.col("OrderDate").alias("OutFrom"), "BackOn",
        F.datediff("BackOn", "OrderDate").alias("Days"))
