"""Reviews with windows the caller chooses, and product classes by share of sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfsight.functions.ratios import growth
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales
from shelfsight.operators.periods import Window, any_window
from shelfsight.session import fresh_dir


def compare_windows(lines: DataFrame, dim: str, current: Window, others: dict[str, Window],
                    metric: str = "Sales") -> DataFrame:
    """A group's total in one date window, and its growth against any number of other windows.

    ``others`` maps the name of a growth column to the window it compares with; windows may
    overlap. A group appears when it has a line in the current window; growth is null when it has
    none in the other window or the total there is 0. Columns: <group>, <metric>, and one per name.
    """
    col = dimension_column(dim)
    d, m = F.col("OrderDate"), F.col(metric)
    sums = [F.sum(F.when(w.contains(d), m)).alias(f"_{name}") for name, w in others.items()]
    totals = (dated_sales(lines).where(any_window(d, [current, *others.values()])).groupBy(col)
              .agg(F.sum(F.when(current.contains(d), F.coalesce(m, F.lit(0)))).alias("_now"), *sums))
    return totals.where(F.col("_now").isNotNull()).select(
        col, F.col("_now").cast("double").alias(metric),
        *[growth(F.col("_now"), F.col(f"_{name}")).alias(name) for name in others])


def growth_bridge(lines: DataFrame, current: Window, prior: Window, dim: str = "Category") -> DataFrame:
    """What a group's growth from one date window to another is made of, product by product.

    Products sold in one window only are new or dropped. For the others, ``Volume`` is the change
    in units at last year's average price, and ``Price`` the rest; where units aren't positive in
    both windows there is no such price, and all of the change counts as volume. One row per group
    with a line in either window: <group>, LastPeriod, CurrentPeriod, NewProducts, DroppedProducts,
    Volume, Price. LastPeriod plus the four effects equals CurrentPeriod. Lines without sales are left out.
    """
    col, day = dimension_column(dim), F.col("OrderDate")
    sums = {f"{name}{i}": F.sum(F.when(w.contains(day), F.coalesce(c, F.lit(0))))
            for i, w in enumerate((prior, current)) for name, c in (("_s", F.col("Sales")), ("_q", F.col("Quantity")))}
    products = (dated_sales(lines).where(any_window(day, [current, prior]) & F.col("Sales").isNotNull())
                .groupBy(col, F.col("SKU").alias("_sku")).agg(*[c.alias(name) for name, c in sums.items()]))
    s0, s1, q0, q1 = (F.col(c).cast("double") for c in ("_s0", "_s1", "_q0", "_q1"))
    both, priced = s0.isNotNull() & s1.isNotNull(), (q0 > 0) & (q1 > 0)
    effects = {"LastPeriod": s0, "CurrentPeriod": s1, "NewProducts": F.when(s0.isNull(), s1), "DroppedProducts": F.when(s1.isNull(), -s0),
               "Volume": F.when(both & priced, (q1 - q0) * F.try_divide(s0, q0)).when(both, s1 - s0),
               "Price": F.when(both & priced, s1 - q1 * F.try_divide(s0, q0))}
    return products.groupBy(col).agg(*[F.coalesce(F.sum(e), F.lit(0.0)).alias(name) for name, e in effects.items()])


def abc_classes(lines: DataFrame, year: int, dim: str = "SKU", a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class A, B or C for every group with a line in ``year``, by its share of the year's sales.

    Groups are ranked by sales, ties to the smaller value. A group is in class A while those before
    it hold less than ``a_percent`` of all sales, then in B up to ``b_percent``. Groups without
    positive sales are in C and have no share. Columns: <group>, Sales, CumulativeShare, Class.

    The running total is built from ranges of the ranking: each range is summed on its own and
    starts from the total of the ranges before it, so no task sees all groups. The ranges are
    stored first, because a repeated range shuffle could cut them elsewhere.
    """
    col = dimension_column(dim)
    sales = (dated_sales(lines).where(Window(dt.date(year, 1, 1), dt.date(year, 12, 31)).contains(F.col("OrderDate"))).groupBy(F.col(col).alias("_group"))
             .agg(F.coalesce(F.sum("Sales"), F.lit(0)).alias("_sales")))
    rank = [F.col("_sales").desc(), F.col("_group")]
    path = fresh_dir(lines.sparkSession, "ranked-sales")
    sales.repartitionByRange(*rank).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = lines.sparkSession.read.parquet(path)
    ranked = stored.where("_sales > 0")
    ranges = ranked.groupBy("_range").agg(F.sum("_sales").alias("_in_range"))
    # One row per range: the windows over all of them are small whatever the number of groups.
    ranges = ranges.select(
        "_range", F.sum("_in_range").over(W.partitionBy()).alias("_total"),
        (F.sum("_in_range").over(W.orderBy("_range")) - F.col("_in_range")).alias("_earlier"))
    running = F.sum("_sales").over(W.partitionBy("_range").orderBy(*rank).rowsBetween(W.unboundedPreceding, 0))
    shares = ranked.withColumn("_running", running).join(ranges, "_range").withColumn(
        "_upto", F.col("_earlier") + F.col("_running"))
    before = (F.col("_upto") - F.col("_sales")) * 100
    classed = shares.select(
        F.col("_group").alias(col), F.col("_sales").cast("double").alias("Sales"),
        (F.col("_upto").cast("double") / F.col("_total").cast("double")).alias("CumulativeShare"),
        F.when(before < F.col("_total") * a_percent, "A").when(before < F.col("_total") * b_percent, "B")
        .otherwise("C").alias("Class"))
    return classed.unionByName(stored.where("_sales <= 0").select(
        F.col("_group").alias(col), F.col("_sales").cast("double").alias("Sales"),
        F.lit(None).cast("double").alias("CumulativeShare"), F.lit("C").alias("Class")))
