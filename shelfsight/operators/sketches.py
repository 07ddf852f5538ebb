"""Approximate summaries with mergeable sketches.

Each sketch is built per task and merged in the shuffle, so a group of any
size costs a fixed amount of memory: HyperLogLog for distinct counts and
percentile sketches for quantiles. Sketches can also be stored (for example
one per day) and merged later into any coarser period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

# log2 of the number of HyperLogLog buckets: 2^14 buckets give about 0.8% relative
# standard error; small sets are held exactly before the sketch switches to buckets.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_count_sketches(lines: DataFrame, keys: list[str | Column], value: str = "SKU",
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """(keys..., Lines, Sketch): the exact line count and a HyperLogLog sketch of ``value`` per group."""
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("Lines"),
                                    F.hll_sketch_agg(value, lg_k).alias("Sketch"))


def merge_distinct_sketches(sketches: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Merge stored sketches into coarser groups: (keys..., Lines, Sketch)."""
    return sketches.groupBy(*keys).agg(F.sum("Lines").alias("Lines"), F.hll_union_agg("Sketch").alias("Sketch"))


def approx_distinct_per_month(lines: DataFrame, dim: str = "Brand", value: str = "SKU") -> DataFrame:
    """Estimated distinct ``value`` per group and calendar month: (<group>, Year, Month, Lines, Distinct<value>s)."""
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    sketches = distinct_count_sketches(dated, [F.col(col), F.year(d).alias("Year"), F.month(d).alias("Month")],
                                       value)
    return sketches.select(col, "Year", "Month", "Lines",
                           F.hll_sketch_estimate("Sketch").alias(f"Distinct{value.capitalize()}s"))


def approx_quantiles(lines: DataFrame, dim: str = "Category", value: str = "UnitPrice",
                     probabilities: tuple[float, ...] = (0.5, 0.9), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: the number of non-null values and their approximate quantiles.

    Every returned quantile is one of the group's own values. Columns:
    <group>, Lines, P50, P90 (one P column per probability).
    """
    col = dimension_column(dim)
    qs = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    per = (lines.where(F.col(value).isNotNull())
           .groupBy(col).agg(F.count(F.lit(1)).alias("Lines"), qs.alias("_q")))
    return per.select(col, "Lines", *[F.col("_q")[i].cast("double").alias(f"P{round(p * 100)}")
                                      for i, p in enumerate(probabilities)])


def heavy_hitters(lines: DataFrame, key: str = "SKU", weight: str = "Quantity", share: float = 0.002) -> DataFrame:
    """Keys whose summed weight is at least ``share`` of the total: (key, Units).

    The per-key sums are aggregated map-side, so the shuffle carries one row
    per key per task. The total is a scalar subquery over those sums, which
    Spark evaluates once and reuses; no row is broadcast or cross-joined.
    """
    totals = lines.where(F.col(weight).isNotNull()).groupBy(key).agg(F.sum(weight).alias("Units"))
    grand = totals.select(F.sum("Units")).scalar()
    return totals.where(F.col("Units") >= F.lit(share) * grand).select(key, F.col("Units").cast("bigint"))
