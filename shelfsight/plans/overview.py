"""Overview page jobs: monthly sales matrices with drill-down and profit-and-loss series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import matrix as matrix_ops
from shelfsight.operators import pnl as pnl_ops
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.sources.tables import read_brands, read_order_lines

YEAR = 2024


def monthly_matrix_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category and month of 2024."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Category")


def monthly_matrix_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per buying team and month of 2024."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Team")


def monthly_matrix_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per brand (exact text) and month of 2024."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Brand")


def drilldown_brand_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand 'Orvanel' split into its subcategories, per month of 2024."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Brand", member="Orvanel")


def drilldown_category_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category 'Apparel' split into brands, per month of 2024."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Category", member="Apparel")


def drilldown_team_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying team 0 split into brands, per month of 2024 (team 0 filters like any other team)."""
    return matrix_ops.monthly_matrix(read_order_lines(spark, tables_dir), YEAR, "Team", member=0)


def matrix_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category by month sales matrices for every year present."""
    return matrix_ops.matrix_all_years(read_order_lines(spark, tables_dir), "Category")


def monthly_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, profit and cost over all dated lines."""
    return pnl_ops.monthly_pnl(read_order_lines(spark, tables_dir))


def pnl_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, profit and cost per category."""
    return pnl_ops.monthly_pnl(read_order_lines(spark, tables_dir), by="CategoryName")


def returns_rate_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per brand and month, with the return rate."""
    return pnl_ops.returns_by_month(read_order_lines(spark, tables_dir), "Brand")


def price_realisation_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average net selling price per brand and month against the brand's list price."""
    return pnl_ops.price_realisation(read_order_lines(spark, tables_dir), read_brands(spark, tables_dir))


def pnl_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, profit and cost as two lists: the first 13 months and the next 8."""
    return pnl_ops.pnl_series(read_order_lines(spark, tables_dir))


def pnl_series_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, profit and cost as lists for 2024 and 2023."""
    return pnl_ops.pnl_series_calendar(read_order_lines(spark, tables_dir), YEAR)


_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _matrix_sql(group: str, where: str = "TRUE", year_col: bool = False) -> str:
    cells = ",\n       ".join(
        f"CAST(SUM(COALESCE(Sales, 0)) FILTER (WHERE month(OrderDate) = {i}) AS DOUBLE) AS {name}"
        for i, name in enumerate(_MONTHS, start=1))
    if year_col:
        return DATED_LINES_SQL + f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, {group},
       {cells}
FROM lines GROUP BY year(OrderDate), {group}
"""
    return DATED_LINES_SQL + f"""
SELECT {group},
       {cells}
FROM lines
WHERE OrderDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND {where}
GROUP BY {group}
"""


MONTHLY_MATRIX_CATEGORY_SQL = _matrix_sql("CategoryName")
MONTHLY_MATRIX_TEAM_SQL = _matrix_sql("TeamID")
MONTHLY_MATRIX_BRAND_SQL = _matrix_sql("BrandName")
DRILLDOWN_BRAND_SUBCATEGORY_SQL = _matrix_sql("SubcategoryName", "BrandName = 'Orvanel'")
DRILLDOWN_CATEGORY_BRAND_SQL = _matrix_sql("BrandName", "CategoryName = 'Apparel'")
DRILLDOWN_TEAM_BRAND_SQL = _matrix_sql("BrandName", "TeamID = 0")
MATRIX_ALL_YEARS_SQL = _matrix_sql("CategoryName", year_col=True)

MONTHLY_PNL_SQL = DATED_LINES_SQL + """
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
       CAST(COALESCE(SUM(Sales), 0) AS DOUBLE) AS Sales, CAST(COALESCE(SUM(Profit), 0) AS DOUBLE) AS Profit,
       CAST(COALESCE(SUM(Sales), 0) - COALESCE(SUM(Profit), 0) AS DOUBLE) AS Cost
FROM lines GROUP BY year(OrderDate), month(OrderDate)
"""

PNL_BY_CATEGORY_SQL = DATED_LINES_SQL + """
SELECT CategoryName, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
       CAST(COALESCE(SUM(Sales), 0) AS DOUBLE) AS Sales, CAST(COALESCE(SUM(Profit), 0) AS DOUBLE) AS Profit,
       CAST(COALESCE(SUM(Sales), 0) - COALESCE(SUM(Profit), 0) AS DOUBLE) AS Cost
FROM lines GROUP BY CategoryName, year(OrderDate), month(OrderDate)
"""

_PNL_ITEMS_SQL = """
, monthly AS (
  SELECT year(OrderDate) AS y, month(OrderDate) AS m,
         CAST(COALESCE(SUM(Sales), 0) AS DOUBLE) AS Sales, CAST(COALESCE(SUM(Profit), 0) AS DOUBLE) AS Profit,
         CAST(COALESCE(SUM(Sales), 0) - COALESCE(SUM(Profit), 0) AS DOUBLE) AS Cost
  FROM lines GROUP BY year(OrderDate), month(OrderDate)
), items AS (
  SELECT 'Sales' AS Item, y, m, Sales AS v FROM monthly
  UNION ALL SELECT 'Profit', y, m, Profit FROM monthly
  UNION ALL SELECT 'Cost', y, m, Cost FROM monthly
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Item ORDER BY y, m) AS pos FROM items
)
"""

PNL_SERIES_SQL = DATED_LINES_SQL + _PNL_ITEMS_SQL + """
SELECT Item,
       COALESCE(list(v ORDER BY pos) FILTER (WHERE pos BETWEEN 14 AND 21), []) AS CurrentYear,
       COALESCE(list(v ORDER BY pos) FILTER (WHERE pos <= 13), []) AS LastYear
FROM ranked GROUP BY Item
"""

PNL_SERIES_CALENDAR_SQL = DATED_LINES_SQL + _PNL_ITEMS_SQL + """
SELECT Item,
       COALESCE(list(v ORDER BY pos) FILTER (WHERE y = 2024), []) AS CurrentYear,
       COALESCE(list(v ORDER BY pos) FILTER (WHERE y = 2023), []) AS LastYear
FROM ranked WHERE y IN (2023, 2024) GROUP BY Item
"""

RETURNS_RATE_BY_BRAND_SQL = DATED_LINES_SQL + """
SELECT BrandName, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
       CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS UnitsSold,
       CAST(COALESCE(-SUM(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS UnitsReturned,
       CAST(COALESCE(-SUM(Quantity) FILTER (WHERE Quantity < 0), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS DOUBLE), 0) AS ReturnRate
FROM lines GROUP BY BrandName, year(OrderDate), month(OrderDate)
"""

PRICE_REALISATION_BY_BRAND_SQL = DATED_LINES_SQL + """
, per_month AS (
  SELECT BrandName, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
         CAST(SUM(UnitPrice - Discount) AS DOUBLE) / COUNT(UnitPrice - Discount) AS AvgNetPrice
  FROM lines GROUP BY BrandName, year(OrderDate), month(OrderDate)
)
SELECT p.BrandName, p.Year, p.Month, p.AvgNetPrice, CAST(b.ListPrice AS DOUBLE) AS ListPrice,
       p.AvgNetPrice / NULLIF(CAST(b.ListPrice AS DOUBLE), 0) AS Realisation
FROM per_month p LEFT JOIN brands b ON p.BrandName = b.BrandName
"""
