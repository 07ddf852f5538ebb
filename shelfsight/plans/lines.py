"""Load and hygiene jobs over delivered order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators import lines as line_ops
from shelfsight.operators import quality as quality_ops
from shelfsight.operators.deliveries import DailySummary, SalesTable
from shelfsight.operators.ingest import enrich
from shelfsight.operators.load import load_lines
from shelfsight.operators.text_lines import load_text_lines
from shelfsight.plans.lines_sql import DATED_LINES_SQL, PARSED_LINES_SQL
from shelfsight.session import fresh_dir
from shelfsight.sources.tables import read_brands, read_order_lines, read_table, read_teams

OCTOBER_2024 = 1727740800  # 2024-10-01 00:00 UTC in seconds


def ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed line table (and its quarantine) to a new folder in the shared working folder; return it."""
    result = load_lines(spark, read_order_lines(spark, tables_dir), fresh_dir(spark, "ingest"))
    return result.lines(spark)


def load_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed, enriched sales table every report can read; return it."""
    result = load_lines(spark, read_order_lines(spark, tables_dir), fresh_dir(spark, "sales"), with_measures=True)
    return result.lines(spark)


def enrich_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, stock value, profit and buyer name for every line, whatever its order date."""
    return enrich(read_order_lines(spark, tables_dir)).select(
        "LineID", "RowSeq", "Sales", "StockValue", "Profit", "BuyerName")


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with re-sent copies removed: one row per distinct delivered row."""
    return line_ops.dedupe_lines(read_order_lines(spark, tables_dir))


def upsert_latest_line_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered lines into a new current-state line table keyed by LineID; return the table."""
    table = line_ops.LineVersionTable(spark, fresh_dir(spark, "line-versions"))
    return table.merge(read_order_lines(spark, tables_dir))


def load_partner_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a partner's text export; return every line with its typed values and what was wrong with them."""
    raw = read_table(spark, tables_dir, "partner_lines")
    return load_text_lines(spark, raw, fresh_dir(spark, "partner-lines")).all(spark).select(
        "ExportRow", "LineID", "OrderDate", "CategoryName", "BrandName", "SKU", "TeamID", "UnitPrice", "Discount", "Cost",
        "Quantity", "Stock", "Sales", "StockValue", "Profit", "Rejected")


def nightly_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stored sales table, merge the delivery of October 2024 and later; return the months it changed."""
    lines, loaded = read_order_lines(spark, tables_dir), F.unix_timestamp("LoadedAt")
    table = SalesTable(spark, fresh_dir(spark, "sales-table"))
    table.merge(lines.where(loaded < OCTOBER_2024), "before-2024-10")
    return table.merge(lines.where(loaded >= OCTOBER_2024), "from-2024-10")


def daily_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum up the deliveries of every month by day, category, team and brand; return the stored summary."""
    summary = DailySummary(spark, fresh_dir(spark, "daily-summary"))
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("LoadedAt") / 86400).cast("int"))
    summary.apply(read_order_lines(spark, tables_dir), F.date_format(day, "yyyy-MM"))
    return summary.read()


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the delivered lines, one row per named check."""
    return quality_ops.quality_report(read_order_lines(spark, tables_dir), read_brands(spark, tables_dir),
                                      read_teams(spark, tables_dir))


def catalog_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that disagree with the brand and team lists, one row per line and issue."""
    return quality_ops.catalog_conformance(read_order_lines(spark, tables_dir), read_brands(spark, tables_dir),
                                           read_teams(spark, tables_dir))


def late_lines_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buying team, the dated lines that arrived after their month closed (one week after month end)."""
    return quality_ops.late_lines(read_order_lines(spark, tables_dir), "Team", 7)


_RAW_COLUMNS = ("LineID, RowSeq, OrderDate, CategoryName, SubcategoryName, BrandName, TeamID, BuyerFirstName, "
                "BuyerLastName, SKU, ProductTitle, UnitPrice, Discount, Cost, Quantity, Stock, LoadedAt")

INGEST_ORDER_LINES_SQL = DATED_LINES_SQL + f"SELECT {_RAW_COLUMNS} FROM lines"

LOAD_SALES_TABLE_SQL = DATED_LINES_SQL + f"SELECT {_RAW_COLUMNS}, Sales, StockValue, Profit, BuyerName FROM lines"

ENRICH_ORDER_LINES_SQL = """
SELECT LineID, RowSeq, (UnitPrice - Discount) * Quantity AS Sales, (UnitPrice - Discount) * Stock AS StockValue,
       (UnitPrice - Discount) * Quantity - Cost * Quantity AS Profit,
       BuyerFirstName || ' ' || BuyerLastName AS BuyerName
FROM order_lines
"""

NIGHTLY_SALES_REFRESH_SQL = DATED_LINES_SQL + """
, versions AS (
  SELECT *, flag FROM lines, (VALUES ('before'), ('after')) f(flag)
  WHERE flag = 'after' OR LoadedAt < TIMESTAMPTZ '2024-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY flag, LineID ORDER BY RowSeq DESC) = 1
), months AS (
  SELECT year(OrderDate) AS Year, month(OrderDate) AS Month,
         COUNT(*) FILTER (WHERE flag = 'before') AS LinesBefore, COUNT(*) FILTER (WHERE flag = 'after') AS Lines,
         coalesce(SUM(Sales) FILTER (WHERE flag = 'before'), 0) AS SalesBefore, coalesce(SUM(Sales) FILTER (WHERE flag = 'after'), 0) AS Sales,
         coalesce(SUM(Profit) FILTER (WHERE flag = 'before'), 0) AS ProfitBefore, coalesce(SUM(Profit) FILTER (WHERE flag = 'after'), 0) AS Profit
  FROM versions GROUP BY ALL
)
SELECT CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, LinesBefore, Lines, CAST(SalesBefore AS DOUBLE) AS SalesBefore,
       CAST(Sales AS DOUBLE) AS Sales, CAST(ProfitBefore AS DOUBLE) AS ProfitBefore, CAST(Profit AS DOUBLE) AS Profit
FROM months WHERE LinesBefore <> Lines OR SalesBefore <> Sales OR ProfitBefore <> Profit
"""

DAILY_SUMMARY_REFRESH_SQL = DATED_LINES_SQL + """
SELECT OrderDate, CategoryName, TeamID, BrandName, COUNT(*) AS Lines, CAST(coalesce(SUM(Quantity), 0) AS BIGINT) AS Quantity,
       coalesce(SUM(Sales), 0) AS Sales, coalesce(SUM(Profit), 0) AS Profit, MAX(RowSeq) AS LastSeq,
       arg_max_null(Stock, RowSeq) AS Stock, arg_max_null(StockValue, RowSeq) AS StockValue
FROM lines GROUP BY ALL
"""

# Numbers are split into sign and digits, whole part and fraction without closing zeros.
LOAD_PARTNER_LINES_SQL = PARSED_LINES_SQL.replace("order_lines", "partner_lines") + """
, amounts AS (
  SELECT ExportRow, c, v, regexp_full_match(v, '-?[0-9]+([.][0-9]+)?') AS number,
         rtrim(regexp_extract(v, '[.]([0-9]+)$', 1), '0') AS fraction, ltrim(regexp_extract(v, '^-?([0-9]+)', 1), '0') AS whole
  FROM (SELECT ExportRow, unnest([
          {'c': 'TeamID', 'v': TeamID}, {'c': 'Quantity', 'v': Quantity}, {'c': 'Stock', 'v': Stock},
          {'c': 'UnitPrice', 'v': UnitPrice}, {'c': 'Discount', 'v': Discount}, {'c': 'Cost', 'v': Cost}], recursive := true)
        FROM partner_lines) WHERE v <> ''
), judged AS (
  SELECT *, CASE WHEN NOT number THEN c || ': malformed'
                 WHEN c IN ('TeamID', 'Quantity', 'Stock')
                   THEN CASE WHEN fraction <> '' OR length(whole) > 38 OR TRY_CAST(regexp_extract(v, '^-?[0-9]+') AS BIGINT) IS NULL THEN c || ': unfit' END
                 WHEN length(fraction) > 4 OR length(whole) > 14 THEN c || ': unfit' END AS reason
  FROM amounts
), wide AS (
  SELECT ExportRow, list(reason) FILTER (WHERE reason IS NOT NULL) AS reasons,
    max(CASE WHEN c = 'TeamID' AND reason IS NULL THEN CAST(regexp_extract(v, '^-?[0-9]+') AS BIGINT) END) AS TeamID,
    max(CASE WHEN c = 'Quantity' AND reason IS NULL THEN CAST(regexp_extract(v, '^-?[0-9]+') AS BIGINT) END) AS Quantity,
    max(CASE WHEN c = 'Stock' AND reason IS NULL THEN CAST(regexp_extract(v, '^-?[0-9]+') AS BIGINT) END) AS Stock,
    max(CASE WHEN c = 'UnitPrice' AND reason IS NULL THEN CAST(v AS DECIMAL(18,4)) END) AS UnitPrice,
    max(CASE WHEN c = 'Discount' AND reason IS NULL THEN CAST(v AS DECIMAL(18,4)) END) AS Discount,
    max(CASE WHEN c = 'Cost' AND reason IS NULL THEN CAST(v AS DECIMAL(18,4)) END) AS Cost
  FROM judged GROUP BY ExportRow
)
SELECT p.ExportRow, p.LineID, p.parsed_date AS OrderDate, p.CategoryName, p.BrandName, p.SKU, w.TeamID, w.UnitPrice, w.Discount,
       w.Cost, w.Quantity, w.Stock, (w.UnitPrice - w.Discount) * w.Quantity AS Sales,
       (w.UnitPrice - w.Discount) * w.Stock AS StockValue,
       (w.UnitPrice - w.Discount) * w.Quantity - w.Cost * w.Quantity AS Profit,
       list_sort(list_concat(coalesce(w.reasons, []),
         CASE WHEN p.OrderDate IS NULL OR p.OrderDate = '' THEN ['OrderDate: missing']
              WHEN p.parsed_date IS NULL THEN ['OrderDate: malformed'] ELSE [] END)) AS Rejected
FROM parsed p LEFT JOIN wide w USING (ExportRow)
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

UPSERT_LATEST_LINE_VERSION_SQL = """
SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY LineID ORDER BY RowSeq DESC) = 1
"""

_NULL_COUNTS = ",\n".join(f"  COUNT(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in _RAW_COLUMNS.split(", "))

QUALITY_REPORT_SQL = PARSED_LINES_SQL + f"""
, flagged AS (
  SELECT p.*, b.BrandName IS NOT NULL AS listed, t.TeamID IS NOT NULL AS known
  FROM parsed p
  LEFT JOIN brands b ON p.BrandName = b.BrandName
  LEFT JOIN teams t ON p.TeamID = t.TeamID
), counts AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows,
         (SELECT COUNT(*) FROM (SELECT LineID FROM order_lines GROUP BY LineID
                                HAVING COUNT(DISTINCT RowSeq) > 1)) AS amended_line_ids,
         COUNT(*) FILTER (WHERE OrderDate IS NULL OR OrderDate = '') AS missing_order_date,
         COUNT(*) FILTER (WHERE OrderDate <> '' AND parsed_date IS NULL) AS unparsable_order_date,
{_NULL_COUNTS},
         COUNT(*) FILTER (WHERE Quantity = 0) AS zero_quantity,
         COUNT(*) FILTER (WHERE Quantity < 0) AS negative_quantity,
         COUNT(*) FILTER (WHERE BrandName IS NOT NULL AND NOT listed) AS unlisted_brand,
         COUNT(*) FILTER (WHERE TeamID IS NOT NULL AND NOT known) AS unknown_team,
         COUNT(*) FILTER (WHERE parsed_date IS NOT NULL
                          AND epoch_us(LoadedAt) > (parsed_date - DATE '1970-01-01' + 7) * 86400000000)
           AS late_arrival
  FROM flagged
)
SELECT "check", CAST(lines AS BIGINT) AS lines
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME "check" VALUE lines)
"""

CATALOG_CONFORMANCE_SQL = """
WITH flagged AS (
  SELECT DISTINCT l.RowSeq, l.LineID, l.BrandName, l.CategoryName, l.TeamID,
         b.BrandName IS NOT NULL AS listed, b.CategoryName AS brand_category, t.TeamID IS NOT NULL AS known
  FROM order_lines l
  LEFT JOIN brands b ON l.BrandName = b.BrandName
  LEFT JOIN teams t ON l.TeamID = t.TeamID
), issues AS (
  SELECT RowSeq, 'unlisted_brand' AS Issue, LineID, BrandName, CategoryName, TeamID FROM flagged WHERE NOT listed
  UNION ALL
  SELECT RowSeq, 'category_mismatch', LineID, BrandName, CategoryName, TeamID FROM flagged
  WHERE listed AND CategoryName IS DISTINCT FROM brand_category
  UNION ALL
  SELECT RowSeq, 'missing_team', LineID, BrandName, CategoryName, TeamID FROM flagged WHERE TeamID IS NULL
  UNION ALL
  SELECT RowSeq, 'unknown_team', LineID, BrandName, CategoryName, TeamID FROM flagged
  WHERE TeamID IS NOT NULL AND NOT known
)
SELECT * FROM issues
"""

LATE_LINES_BY_TEAM_SQL = DATED_LINES_SQL + """
SELECT TeamID, COUNT(*) AS Lines,
       COUNT(*) FILTER (WHERE LoadedAt >= timezone('UTC', CAST(date_trunc('month', OrderDate) + INTERVAL 1 MONTH
                                                        + INTERVAL 7 DAY AS TIMESTAMP))) AS LateLines,
       CAST(COUNT(*) FILTER (WHERE LoadedAt >= timezone('UTC', CAST(date_trunc('month', OrderDate) + INTERVAL 1 MONTH
                                                             + INTERVAL 7 DAY AS TIMESTAMP))) AS DOUBLE) / COUNT(*) AS LateShare
FROM lines GROUP BY TeamID
"""
