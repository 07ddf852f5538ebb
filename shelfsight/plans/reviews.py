"""Buyers' reviews: promotions, product classes, stock on hand and stock-outs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import reviews as review_ops
from shelfsight.operators import stock as stock_ops
from shelfsight.operators.baskets import bought_together
from shelfsight.operators.periods import Window
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.sources.tables import read_order_lines

PROMOTION = Window(dt.date(2024, 11, 8), dt.date(2024, 11, 14))
LAST_PROMOTION = Window(dt.date(2023, 11, 8), dt.date(2023, 11, 14))
THIRD_QUARTER = Window(dt.date(2024, 7, 1), dt.date(2024, 9, 30))
LAST_THIRD_QUARTER = Window(dt.date(2023, 7, 1), dt.date(2023, 9, 30))
WEEK_BEFORE = Window(dt.date(2024, 11, 1), dt.date(2024, 11, 7))


def sales_growth_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales growth of the third quarter of 2024 by category: new and dropped products, volume and price."""
    return review_ops.growth_bridge(read_order_lines(spark, tables_dir), THIRD_QUARTER, LAST_THIRD_QUARTER)


def brands_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of brands in the same order, with how much more often than chance."""
    return bought_together(read_order_lines(spark, tables_dir))


def promotion_week_review(spark: SparkSession, tables_dir: str, promotion: Window = PROMOTION,
                          last_year: Window = LAST_PROMOTION, week_before: Window = WEEK_BEFORE) -> DataFrame:
    """Each brand's sales in a promotion week against last year's promotion and the week before."""
    return review_ops.compare_windows(read_order_lines(spark, tables_dir), "Brand", promotion,
                                      {"GrowthOnYear": last_year, "GrowthOnWeek": week_before})


def abc_classes_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's class by its share of the sales of 2024: A up to 80 %, B up to 95 %, C the rest."""
    return review_ops.abc_classes(read_order_lines(spark, tables_dir), 2024)


def stock_on_hand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand per category at every month end of 2023 and 2024, over all products."""
    return stock_ops.stock_on_hand_history(read_order_lines(spark, tables_dir), dt.date(2023, 1, 1), dt.date(2024, 12, 1))


def stockout_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell in which a product was out of stock, to find late reorders."""
    return stock_ops.stockout_spells(read_order_lines(spark, tables_dir))


PROMOTION_WEEK_REVIEW_SQL = DATED_LINES_SQL + """
SELECT BrandName, CAST(now AS DOUBLE) AS Sales,
       CAST(now AS DOUBLE) / NULLIF(CAST(last_year AS DOUBLE), 0) - 1 AS GrowthOnYear,
       CAST(now AS DOUBLE) / NULLIF(CAST(week_before AS DOUBLE), 0) - 1 AS GrowthOnWeek
FROM (
  SELECT BrandName,
         COUNT(*) FILTER (WHERE OrderDate BETWEEN DATE '2024-11-08' AND DATE '2024-11-14') AS n,
         COALESCE(SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '2024-11-08' AND DATE '2024-11-14'), 0) AS now,
         SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '2023-11-08' AND DATE '2023-11-14') AS last_year,
         SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '2024-11-01' AND DATE '2024-11-07') AS week_before
  FROM lines GROUP BY BrandName
) WHERE n > 0
"""

ABC_CLASSES_SKU_SQL = DATED_LINES_SQL + """
, per AS (
  SELECT SKU, COALESCE(SUM(Sales), 0) AS s FROM lines WHERE year(OrderDate) = 2024 GROUP BY SKU
), ranked AS (
  SELECT *, SUM(s) OVER (ORDER BY s DESC, SKU ROWS UNBOUNDED PRECEDING) AS upto, SUM(s) OVER () AS total
  FROM per WHERE s > 0
)
SELECT SKU, CAST(s AS DOUBLE) AS Sales, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS CumulativeShare,
       CASE WHEN (upto - s) * 100 < total * 80 THEN 'A' WHEN (upto - s) * 100 < total * 95 THEN 'B' ELSE 'C' END AS Class
FROM ranked
UNION ALL SELECT SKU, CAST(s AS DOUBLE), NULL, 'C' FROM per WHERE s <= 0
"""

STOCK_ON_HAND_HISTORY_SQL = DATED_LINES_SQL + """
, ends AS (
  SELECT last_day(make_date(y, m, 1)) AS as_of FROM range(2023, 2025) a(y), range(1, 13) b(m)
), readings AS (
  SELECT e.as_of, l.SKU, l.CategoryName, l.Stock, l.StockValue
  FROM ends e JOIN lines l ON l.OrderDate <= e.as_of
  QUALIFY row_number() OVER (PARTITION BY e.as_of, l.SKU
                             ORDER BY date_trunc('month', l.OrderDate) DESC, l.RowSeq DESC) = 1
)
SELECT as_of, CategoryName, COUNT(*) AS Products, CAST(COALESCE(SUM(Stock), 0) AS BIGINT) AS Stock,
       CAST(COALESCE(SUM(StockValue), 0) AS DOUBLE) AS StockValue
FROM readings GROUP BY as_of, CategoryName
"""

STOCKOUT_SPELLS_SQL = DATED_LINES_SQL + """
, seen AS (
  SELECT DISTINCT SKU, RowSeq, OrderDate, Stock <= 0 AS is_out FROM lines WHERE Stock IS NOT NULL
), runs AS (
  SELECT *, COUNT(*) FILTER (WHERE NOT is_out) OVER (PARTITION BY SKU ORDER BY OrderDate, RowSeq) AS run FROM seen
), starts AS (
  SELECT * FROM runs WHERE is_out QUALIFY row_number() OVER (PARTITION BY SKU, run ORDER BY OrderDate, RowSeq) = 1
)
SELECT s.SKU, s.RowSeq AS StartSeq, s.OrderDate AS OutFrom, b.OrderDate AS BackOn,
       CAST(b.OrderDate - s.OrderDate AS INTEGER) AS Days
FROM starts s LEFT JOIN runs b ON b.SKU = s.SKU AND NOT b.is_out AND b.run = s.run + 1
"""

SALES_GROWTH_BRIDGE_SQL = DATED_LINES_SQL + """
, products AS (
  SELECT CategoryName, SKU, COUNT(*) FILTER (WHERE year(OrderDate) = 2024) AS n1, COUNT(*) FILTER (WHERE year(OrderDate) = 2023) AS n0,
    CAST(SUM(Sales) FILTER (WHERE year(OrderDate) = 2024) AS DOUBLE) AS s1, CAST(SUM(Sales) FILTER (WHERE year(OrderDate) = 2023) AS DOUBLE) AS s0,
    CAST(SUM(Quantity) FILTER (WHERE year(OrderDate) = 2024) AS DOUBLE) AS q1, CAST(SUM(Quantity) FILTER (WHERE year(OrderDate) = 2023) AS DOUBLE) AS q0
  FROM lines WHERE quarter(OrderDate) = 3 AND year(OrderDate) IN (2023, 2024) AND Sales IS NOT NULL GROUP BY ALL
)
SELECT CategoryName, coalesce(SUM(s0), 0) AS LastPeriod, coalesce(SUM(s1), 0) AS CurrentPeriod,
  coalesce(SUM(s1) FILTER (WHERE n0 = 0), 0) AS NewProducts, coalesce(-SUM(s0) FILTER (WHERE n1 = 0), 0) AS DroppedProducts,
  coalesce(SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * s0 / q0 ELSE s1 - s0 END) FILTER (WHERE n0 > 0 AND n1 > 0), 0) AS Volume,
  coalesce(SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN s1 - q1 * s0 / q0 ELSE 0 END) FILTER (WHERE n0 > 0 AND n1 > 0), 0) AS Price
FROM products GROUP BY CategoryName
"""

BRANDS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT CASE WHEN contains(LineID, '-') THEN left(LineID, length(LineID) - position('-' IN reverse(LineID))) ELSE LineID END AS o,
         BrandName AS b
  FROM order_lines WHERE BrandName IS NOT NULL AND Quantity > 0
), totals AS (SELECT b, COUNT(*) AS n FROM baskets GROUP BY b)
SELECT x.b AS BrandA, y.b AS BrandB, COUNT(*) AS Orders,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM baskets) / (CAST(any_value(s.n) AS DOUBLE) * any_value(t.n)) AS Lift
FROM baskets x JOIN baskets y ON x.o = y.o AND x.b < y.b JOIN totals s ON s.b = x.b JOIN totals t ON t.b = y.b
GROUP BY x.b, y.b
"""
