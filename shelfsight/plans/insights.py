"""Sketch, forecast and model jobs: approximate summaries, demand projections and learned views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import demand, models, sketches
from shelfsight.operators.ingest import dated_sales
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.sources.tables import read_order_lines

SPAN = ("2023-01", "2024-12")


def approx_distinct_skus_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct products each brand sold in each month (HyperLogLog sketches)."""
    return sketches.approx_distinct_per_month(read_order_lines(spark, tables_dir), "Brand", "SKU")


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per category, over every line with a price."""
    return sketches.approx_quantiles(read_order_lines(spark, tables_dir), "Category", "UnitPrice", (0.5, 0.9))


def approx_top_skus_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose units are at least 0.2% of all units sold on dated lines."""
    return sketches.heavy_hitters(dated_sales(read_order_lines(spark, tables_dir)), "SKU", "Quantity", 0.002)


def smoothed_demand_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed monthly units per brand over January 2023 to December 2024."""
    return demand.smoothed_demand(read_order_lines(spark, tables_dir), "Brand", *SPAN)


def demand_forecast_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's units per brand, with the season where it helped before, and the days of supply they project."""
    return demand.seasonal_forecast(read_order_lines(spark, tables_dir), "Brand", *SPAN, with_stock=True)


def brand_sales_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands grouped by the shape of their monthly sales curve (k-means)."""
    lines = read_order_lines(spark, tables_dir)
    return models.sales_curve_clusters(lines, "Brand", *demand.month_span(lines))


def stockout_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's risk of a stock-out next month, from a model trained on past months."""
    return models.stockout_risk(read_order_lines(spark, tables_dir), "SKU")


SMOOTHED_DEMAND_BRAND_SQL = DATED_LINES_SQL + """
, months AS (
  SELECT i FROM range(0, 24) t(i)
), brands AS (
  SELECT DISTINCT BrandName FROM lines WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), monthly AS (
  SELECT BrandName, (year(OrderDate) - 2023) * 12 + month(OrderDate) - 1 AS i, COALESCE(SUM(Quantity), 0) AS q
  FROM lines WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY BrandName, (year(OrderDate) - 2023) * 12 + month(OrderDate) - 1
), grid AS (
  SELECT b.BrandName, m.i, COALESCE(x.q, 0) AS q
  FROM brands b CROSS JOIN months m
  LEFT JOIN monthly x ON x.BrandName IS NOT DISTINCT FROM b.BrandName AND x.i = m.i
), series AS (
  SELECT BrandName, list(CAST(q AS DOUBLE) ORDER BY i) AS qs, CAST(arg_max(q, i) AS BIGINT) AS LastQuantity
  FROM grid GROUP BY BrandName
)
SELECT BrandName, list_reduce(qs, lambda s, x: 0.3::DOUBLE * x + 0.7::DOUBLE * s) AS SmoothedQuantity,
       LastQuantity
FROM series
"""
