"""Groups that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.growth import dimension_column
from shelfsight.session import fresh_dir


def order_id() -> Column:
    """The order that a line belongs to: its LineID up to the last hyphen, or all of it."""
    return F.regexp_replace("LineID", r"(?s)-[^-]*\z", "")


def bought_together(lines: DataFrame, dim: str = "Brand") -> DataFrame:
    """How many orders hold each pair of groups, and how much more often than chance.

    Only lines that sell something count, and a group counts once per order. One row per pair that
    shares an order, the smaller value first: <group>A, <group>B, Orders and Lift, which is the
    number of shared orders divided by the number to expect if both were bought independently.

    Orders with the same groups are counted together and stored before pairs are formed, so the pairs of a
    common basket are formed once, and an order brings no more pairs than its groups have, however
    many lines it has.
    """
    col = dimension_column(dim)
    sold = lines.where(F.col(col).isNotNull() & (F.col("Quantity") > 0))
    path = fresh_dir(lines.sparkSession, "baskets")
    (sold.groupBy(order_id().alias("_order")).agg(F.array_sort(F.collect_set(col)).alias("_basket"))
     .groupBy("_basket").agg(F.count("*").alias("_n")).write.parquet(path))
    baskets = lines.sparkSession.read.parquet(path)
    singles = baskets.select(F.explode("_basket").alias("_one"), "_n").groupBy("_one").agg(F.sum("_n").alias("_orders"))
    name = col.removesuffix("Name")
    later = F.slice("_basket", F.col("_at") + 2, F.size("_basket"))
    pairs = (baskets.where(F.size("_basket") > 1).select("_basket", "_n", F.posexplode("_basket").alias("_at", f"{name}A"))
             .select(f"{name}A", F.explode(later).alias(f"{name}B"), "_n")
             .groupBy(f"{name}A", f"{name}B").agg(F.sum("_n").alias("Orders")))
    total = baskets.agg(F.sum("_n").alias("_total"))
    return (pairs.join(singles.toDF(f"{name}A", "_a"), f"{name}A").join(singles.toDF(f"{name}B", "_b"), f"{name}B")
            .join(F.broadcast(total))  # one row
            .select(f"{name}A", f"{name}B", "Orders",
                    (F.col("Orders").cast("double") * F.col("_total") / (F.col("_a").cast("double") * F.col("_b"))).alias("Lift")))
