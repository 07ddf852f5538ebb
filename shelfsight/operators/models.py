"""Learned views of the sales history, trained with Spark MLlib.

Both models work on small per-group monthly summaries built by Spark
aggregations (at most one row per group and month), so training data grows
with the number of products and months, not with the number of lines, and
MLlib's distributed optimisers handle it on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfsight.functions.dates import month_index
from shelfsight.operators.demand import monthly_units
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

# Number of sales-curve patterns the brand clustering looks for.
CLUSTERS = 4
SEED = 42


def _cached(df: DataFrame) -> DataFrame:
    """Keep small training rows in memory, in as few partitions as their measured size needs."""
    conf, key = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return df.persist()
    finally:
        conf.set(key, before)


def sales_curve_clusters(lines: DataFrame, dim: str = "Brand", start: str = "2023-01", end: str = "2024-12",
                         k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Group brands by the shape of their monthly sales curve.

    Each group's monthly sales over the span are divided by their total, so
    the curve describes when a group sells, not how much; k-means then groups
    similar curves. Groups whose total is not positive have no shape: their
    Cluster and PeakMonth are null. Columns: <group>, Cluster, Sales (total over the span),
    PeakMonth (first day of the month with the largest share).
    """
    col = dimension_column(dim)
    curves = monthly_units(lines, dim, start, end, value="Sales")
    total = F.aggregate(F.col("Units"), F.lit(0).cast("decimal(38,4)"), lambda acc, x: acc + x)
    totals = curves.withColumn("Sales", total.cast("double"))
    shaped = (totals.where(F.col("Sales") > 0)
              .withColumn("shape", F.transform("Units", lambda x: x.cast("double") / F.col("Sales"))))
    features = _cached(shaped.withColumn("features", array_to_vector("shape")))
    unshaped = totals.where(~F.coalesce(F.col("Sales") > 0, F.lit(False))).select(
        col, F.lit(None).cast("int").alias("Cluster"), "Sales", F.lit(None).cast("date").alias("PeakMonth"))
    try:
        if features.isEmpty():
            return unshaped
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster").fit(features)
    finally:
        features.unpersist()
    first = dt.date.fromisoformat(start + "-01")
    peak = F.array_position(F.col("shape"), F.array_max("shape")) - 1
    clustered = model.transform(features).select(
        col, F.col("Cluster").cast("int").alias("Cluster"), "Sales",
        F.add_months(F.lit(first), peak.cast("int")).alias("PeakMonth"))
    return clustered.unionAll(unshaped)


def stock_panel(lines: DataFrame, key: str = "SKU", order_by: str = "RowSeq") -> DataFrame:
    """One row per product and calendar month with lines, with features and next month's outcome.

    Features: the month's last stock reading, its units, the mean units over the
    month and the two before it, days of supply from that mean, and whether a
    zero reading occurred. StockOut is whether next month has a zero reading
    (null when next month has no lines, or for the latest month).
    """
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    monthly = dated.groupBy(key, month_index(d).alias("_m")).agg(
        F.max_by("Stock", order_by).alias("Stock"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Units"),
        F.count_if(F.col("Stock") == 0).alias("_zeros"))
    # one window partition per product: at most one row per calendar month
    by_month = W.partitionBy(key).orderBy("_m")
    trailing = by_month.rangeBetween(-2, 0)
    avg3 = F.avg("Units").over(trailing)
    nxt_m, nxt_zero = F.lead("_m").over(by_month), F.lead("_zeros").over(by_month)
    panel = monthly.select(
        key, "_m", "Stock", "Units", avg3.alias("AvgQuantity_3M"),
        (F.col("_zeros") > 0).cast("double").alias("HadZero"),
        F.when(nxt_m == F.col("_m") + 1, (nxt_zero > 0).cast("double")).alias("StockOut"))
    supply = F.when(F.col("AvgQuantity_3M") > 0, F.col("Stock") / F.col("AvgQuantity_3M") * 30)
    month_start = F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return panel.select(
        key, month_start.alias("Month"), "_m", "Stock", "Units", "AvgQuantity_3M", "HadZero", "StockOut",
        F.log1p(F.greatest(F.coalesce(F.col("Stock"), F.lit(0)), F.lit(0)).cast("double")).alias("_log_stock"),
        # without demand there are no days of supply: a flag says so, instead of a made-up number
        F.log1p(F.greatest(F.coalesce(supply, F.lit(0.0)), F.lit(0.0))).alias("_log_days"),
        supply.isNull().cast("double").alias("_no_demand"),
        F.col("Stock").isNull().cast("double").alias("_stock_missing"),
        F.log1p(F.greatest(F.col("Units"), F.lit(0)).cast("double")).alias("_log_units"),
        F.log1p(F.greatest(F.col("AvgQuantity_3M"), F.lit(0.0))).alias("_log_avg"))


FEATURES = ["_log_stock", "_log_days", "_log_avg", "_log_units", "HadZero", "_stock_missing", "_no_demand"]


def fit_stockout_model(panel: DataFrame, max_iter: int = 25):
    """Logistic regression of next month's stock-out on this month's features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    train = assembler.transform(panel.where(F.col("StockOut").isNotNull()).fillna(0.0, subset=FEATURES))
    model = LogisticRegression(featuresCol="features", labelCol="StockOut", maxIter=max_iter,
                               regParam=0.01).fit(train)
    return assembler, model


def score_stockout(assembler, model, panel: DataFrame) -> DataFrame:
    """Add RiskScore, the predicted probability of a stock-out next month."""
    scored = model.transform(assembler.transform(panel.fillna(0.0, subset=FEATURES)))
    return scored.withColumn("RiskScore", vector_to_array("probability")[1])


def stockout_risk(lines: DataFrame, key: str = "SKU") -> DataFrame:
    """Risk that each product's stock runs out in the month after the latest one with lines.

    Trains on every product-month whose next month is known, then scores every
    product for the same reporting month: a product without lines in it keeps its
    latest stock reading and has had no demand since. Columns: <key>, Month (the
    reporting month), Stock, AvgQuantity_3M, RiskScore. Without any product-month
    to train on, RiskScore is null.
    """
    panel = _cached(stock_panel(lines, key))
    try:
        reporting, known = panel.agg(F.max("_m"), F.count("StockOut")).first()
        if not known:
            return carried_panel(lines, key, reporting or 0).select(
                key, "Month", "Stock", "AvgQuantity_3M", F.lit(None).cast("double").alias("RiskScore"))
        assembler, model = fit_stockout_model(panel)
    finally:
        panel.unpersist()
    return score_stockout(assembler, model, carried_panel(lines, key, reporting)).select(
        key, "Month", "Stock", "AvgQuantity_3M", "RiskScore")


def carried_panel(lines: DataFrame, key: str, month: int) -> DataFrame:
    """Each product's features in one month; its latest reading stands where the month has none."""
    panel = stock_panel(lines, key)
    last = panel.groupBy(key).agg(F.max_by(F.struct(*[c for c in panel.columns if c != key]), "_m").alias("last"))
    rows = last.select(key, "last.*")
    gap = F.lit(month) - F.col("_m")
    average = F.when(gap == 0, F.col("AvgQuantity_3M")).when(gap < 3, F.col("AvgQuantity_3M") * (3 - gap) / 3).otherwise(0.0)
    supply = F.when(F.col("AvgQuantity_3M") > 0, F.col("Stock") / F.col("AvgQuantity_3M") * 30)
    start = F.make_date((F.lit(month) / 12).cast("int"), (F.lit(month) % 12 + 1).cast("int"), F.lit(1))
    return rows.withColumn("AvgQuantity_3M", average).withColumns({
        "Month": start, "Units": F.when(gap == 0, F.col("Units")).otherwise(0),
        "_log_units": F.when(gap == 0, F.col("_log_units")).otherwise(0.0),
        "_log_avg": F.log1p(F.greatest(F.col("AvgQuantity_3M"), F.lit(0.0))),
        "_log_days": F.log1p(F.greatest(F.coalesce(supply, F.lit(0.0)), F.lit(0.0))),
        "_no_demand": supply.isNull().cast("double")})
