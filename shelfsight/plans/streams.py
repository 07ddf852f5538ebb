"""Streaming jobs run over the order-line table until everything available is processed.

Each job keeps its outputs and checkpoints in a new folder under the shared
working folder and returns the resulting table. Running a streaming job again
on the same folder continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.plans.inventory import STOCK_STATUS_UNITS_SQL
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.plans.sales import PERIOD_KPIS_SALES_SQL
from shelfsight.session import fresh_dir
from shelfsight.sources.tables import table_path
from shelfsight.streaming import jobs


def _outputs(spark: SparkSession, kind: str) -> jobs.StreamOutputs:
    return jobs.StreamOutputs(fresh_dir(spark, kind))


def stream_ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the lines as a stream into the typed line table, once per RowSeq; return the table."""
    result = jobs.ingest_stream(spark, table_path(tables_dir, "order_lines"), _outputs(spark, "stream-ingest"))
    return result.lines(spark)


def stream_upsert_line_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the lines as a stream into the current-state table keyed by LineID; return the table."""
    table = jobs.upsert_stream(spark, table_path(tables_dir, "order_lines"), _outputs(spark, "stream-upsert"))
    return table.current()


def stream_latest_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stock reading per SKU, kept current from the line stream."""
    table = jobs.latest_stock_stream(spark, table_path(tables_dir, "order_lines"), _outputs(spark, "stream-stock"))
    return table.current()


def stream_period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales KPIs for 2024-09-30, kept current from the line stream."""
    table = jobs.period_kpis_stream(spark, table_path(tables_dir, "order_lines"), _outputs(spark, "stream-kpis"))
    return table.read()


def stream_monthly_sales_late_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month sales per category closed one week after month end, with the lines that came too late."""
    tables = jobs.monthly_sales_cutoff_stream(spark, table_path(tables_dir, "order_lines"),
                                              _outputs(spark, "stream-cutoff"))
    return tables.figures.read()


def stream_turnover_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand days of supply in units and their rating, kept current from the line stream."""
    table = jobs.turnover_stream(spark, table_path(tables_dir, "order_lines"), _outputs(spark, "stream-turnover"))
    report = jobs.turnover_status_from(table.read(), "BrandName", "Turnover")
    return report.select("BrandName", "AvgQuantity_12M", "Stock", "Turnover", "TurnoverStatus")


# The same jobs as SQL: the final state each streaming job converges to, computed in one batch.

_RAW_COLUMNS = ("LineID, RowSeq, OrderDate, CategoryName, SubcategoryName, BrandName, TeamID, BuyerFirstName, "
                "BuyerLastName, SKU, ProductTitle, UnitPrice, Discount, Cost, Quantity, Stock, LoadedAt")

# Dated lines over the distinct delivered rows (each RowSeq once).
_DISTINCT_DATED_LINES_SQL = DATED_LINES_SQL.replace("FROM order_lines", "FROM (SELECT DISTINCT * FROM order_lines)")

STREAM_INGEST_ORDER_LINES_SQL = _DISTINCT_DATED_LINES_SQL + f"SELECT {_RAW_COLUMNS} FROM lines"

STREAM_UPSERT_LINE_VERSIONS_SQL = """
SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY LineID ORDER BY RowSeq DESC) = 1
"""

STREAM_LATEST_STOCK_SQL = """
SELECT SKU, Stock, RowSeq, LoadedAt FROM order_lines
QUALIFY row_number() OVER (PARTITION BY SKU ORDER BY RowSeq DESC) = 1
"""

STREAM_PERIOD_KPIS_SQL = PERIOD_KPIS_SALES_SQL.replace(
    "FROM order_lines", "FROM (SELECT DISTINCT * FROM order_lines)")

STREAM_MONTHLY_SALES_LATE_CUTOFF_SQL = _DISTINCT_DATED_LINES_SQL + """
, classified AS (
  SELECT *, LoadedAt < timezone('UTC', CAST(date_trunc('month', OrderDate) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP))
            AS on_time
  FROM lines
)
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month, CategoryName,
       CAST(COALESCE(SUM(Sales) FILTER (WHERE on_time), 0) AS DOUBLE) AS Sales,
       COUNT(*) FILTER (WHERE on_time) AS Lines,
       CAST(COALESCE(SUM(Sales) FILTER (WHERE NOT on_time), 0) AS DOUBLE) AS LateSales,
       COUNT(*) FILTER (WHERE NOT on_time) AS LateLines
FROM classified GROUP BY year(OrderDate), month(OrderDate), CategoryName
"""

STREAM_TURNOVER_STATUS_SQL = STOCK_STATUS_UNITS_SQL.replace(
    "FROM order_lines", "FROM (SELECT DISTINCT * FROM order_lines)")
