"""Sales page jobs: period KPIs and growth by dimension.

The dashboard's reporting date is 2024-09-30 unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import growth as growth_ops
from shelfsight.operators.kpis import kpi_history, period_kpis
from shelfsight.operators.periods import period_rows as tag_period_rows
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.sources.tables import read_order_lines, read_teams

AS_OF = "2024-09-30"


def period_kpis_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales for the year, quarter and month of 2024-09-30 against last year's to-date windows."""
    return period_kpis(read_order_lines(spark, tables_dir), "Sales", AS_OF)


def period_kpis_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit for the year, quarter and month of 2024-09-30 against last year's to-date windows."""
    return period_kpis(read_order_lines(spark, tables_dir), "Profit", AS_OF)


def period_kpis_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold (returns count negative) for the periods of 2024-09-30, totals as integers."""
    return period_kpis(read_order_lines(spark, tables_dir), "Quantity", AS_OF)


def period_kpis_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales to date as of 2024-08-15, every window cut at that day, against the same windows a year earlier."""
    return period_kpis(read_order_lines(spark, tables_dir), "Sales", "2024-08-15", to_date=True)


def kpi_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales KPIs for every reporting date of 2023 and 2024, for the dashboard's date picker."""
    return kpi_history(read_order_lines(spark, tables_dir), "2023-01-01", "2024-12-31")


def period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated line once per comparison period of 2024-09-30 that contains it."""
    return tag_period_rows(read_order_lines(spark, tables_dir), AS_OF)


def growth_category_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales per category with growth."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "Category", "YTD", AS_OF)


def growth_team_qtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter sales per buying team with growth; team 0 is an ordinary team."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "Team", "QTD", AS_OF)


def growth_brand_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month sales per brand (exact text) with growth against the same month last year."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "Brand", "MTD", AS_OF)


def growth_subcategory_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales per subcategory name with growth."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "SubcategoryName", "YTD", AS_OF)


def growth_buyer_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales per buyer name (first and last name as stored) with growth."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "BuyerName", "YTD", AS_OF)


def growth_category_ytd_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales per category cut at 2024-08-15, against exactly the same window a year earlier."""
    return growth_ops.growth_by(read_order_lines(spark, tables_dir), "Category", "YTD", "2024-08-15",
                                to_date=True)


def growth_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth for every category, team and brand and every range, as one long table."""
    return growth_ops.growth_all_dimensions(read_order_lines(spark, tables_dir), AS_OF)


def growth_history_brand_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month sales and growth per brand at every month end of 2024."""
    return growth_ops.growth_history_monthly(read_order_lines(spark, tables_dir), "Brand", 2024)


def growth_history_category_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter sales and growth per category at every quarter end of 2024."""
    return growth_ops.growth_history(read_order_lines(spark, tables_dir), "Category", 2024, "QTD")


def growth_history_team_quarterly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter profit and growth per buying team at every quarter end of 2024, for the team review."""
    return growth_ops.growth_history(read_order_lines(spark, tables_dir), "Team", 2024, "QTD", metric="Profit")


def kpi_history_daily_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily KPI history with every window cut at the reporting date and compared with the same window a year earlier."""
    return kpi_history(read_order_lines(spark, tables_dir), "2023-01-01", "2024-12-31", to_date=True)


def team_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales, profit and units per buying team with growth and the team's name."""
    return growth_ops.team_scorecard(read_order_lines(spark, tables_dir), read_teams(spark, tables_dir), AS_OF)


def brand_rank_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten brands with the highest year-to-date sales, with growth."""
    return growth_ops.top_by_growth_total(read_order_lines(spark, tables_dir), "Brand", 10, "YTD", AS_OF)


def _kpi_sql(metric: str, windows: list[tuple[str, str, str, str, str]], kind: str = "DOUBLE") -> str:
    parts = []
    for rng, c_lo, c_hi, p_lo, p_hi in windows:
        parts.append(f"""
SELECT '{rng}' AS Range, CAST(cur AS {kind}) AS CurrentPeriod, CAST(prior AS {kind}) AS LastPeriod,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS Growth
FROM (SELECT COALESCE(SUM({metric}) FILTER (WHERE OrderDate BETWEEN DATE '{c_lo}' AND DATE '{c_hi}'), 0) AS cur,
             COALESCE(SUM({metric}) FILTER (WHERE OrderDate BETWEEN DATE '{p_lo}' AND DATE '{p_hi}'), 0) AS prior
      FROM lines)""")
    return DATED_LINES_SQL + "\nUNION ALL\n".join(parts)


_DEFAULT_WINDOWS = [
    ("YTD", "2024-01-01", "2024-12-31", "2023-01-01", "2023-09-30"),
    ("QTD", "2024-07-01", "2024-09-30", "2023-07-01", "2023-09-30"),
    ("MTD", "2024-09-01", "2024-09-30", "2023-09-01", "2023-09-30"),
]

PERIOD_KPIS_SALES_SQL = _kpi_sql("Sales", _DEFAULT_WINDOWS)
PERIOD_KPIS_PROFIT_SQL = _kpi_sql("Profit", _DEFAULT_WINDOWS)
PERIOD_KPIS_QUANTITY_SQL = _kpi_sql("Quantity", _DEFAULT_WINDOWS, kind="BIGINT")
PERIOD_KPIS_TO_DATE_SQL = _kpi_sql("Sales", [
    ("YTD", "2024-01-01", "2024-08-15", "2023-01-01", "2023-08-15"),
    ("QTD", "2024-07-01", "2024-08-15", "2023-07-01", "2023-08-15"),
    ("MTD", "2024-08-01", "2024-08-15", "2023-08-01", "2023-08-15"),
])

KPI_HISTORY_DAILY_SQL = DATED_LINES_SQL + """
, days AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), parts AS (
  SELECT as_of, year(as_of) AS y, month(as_of) AS m, day(as_of) AS dd,
         (quarter(as_of) - 1) * 3 + 1 AS qf
  FROM days
), bounds AS (
  SELECT as_of, 'YTD' AS Range, make_date(y, 1, 1) AS c_lo, make_date(y, 12, 31) AS c_hi,
         make_date(y - 1, 1, 1) AS p_lo,
         make_date(y - 1, m, least(dd, day(last_day(make_date(y - 1, m, 1))))) AS p_hi FROM parts
  UNION ALL
  SELECT as_of, 'QTD', make_date(y, qf, 1), last_day(make_date(y, qf + 2, 1)),
         make_date(y - 1, qf, 1),
         make_date(y - 1, qf + 2, least(dd, day(last_day(make_date(y - 1, qf + 2, 1))))) FROM parts
  UNION ALL
  SELECT as_of, 'MTD', make_date(y, m, 1), last_day(make_date(y, m, 1)),
         make_date(y - 1, m, 1),
         make_date(y - 1, m, least(dd, day(last_day(make_date(y - 1, m, 1))))) FROM parts
), daily AS (
  SELECT OrderDate, COALESCE(SUM(Sales), 0) AS amount FROM lines GROUP BY OrderDate
), sums AS (
  SELECT b.as_of, b.Range,
         (SELECT COALESCE(SUM(amount), 0) FROM daily WHERE OrderDate BETWEEN b.c_lo AND b.c_hi) AS cur,
         (SELECT COALESCE(SUM(amount), 0) FROM daily WHERE OrderDate BETWEEN b.p_lo AND b.p_hi) AS prior
  FROM bounds b
)
SELECT as_of, Range, CAST(cur AS DOUBLE) AS CurrentPeriod, CAST(prior AS DOUBLE) AS LastPeriod,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS Growth
FROM sums
"""

PERIOD_ROWS_SQL = DATED_LINES_SQL + """
, periods AS (
  SELECT * FROM (VALUES
    ('YTD', DATE '2024-01-01', DATE '2024-12-31'), ('QTD', DATE '2024-07-01', DATE '2024-09-30'),
    ('MTD', DATE '2024-09-01', DATE '2024-09-30'), ('LYTD', DATE '2023-01-01', DATE '2023-09-30'),
    ('LQTD', DATE '2023-07-01', DATE '2023-09-30'), ('LMTD', DATE '2023-09-01', DATE '2023-09-30')
  ) t(Period, lo, hi)
)
SELECT l.RowSeq, l.LineID, l.OrderDate, p.Period
FROM lines l JOIN periods p ON l.OrderDate BETWEEN p.lo AND p.hi
"""


def _growth_sql(group: str, label: str, c_lo: str, c_hi: str, p_lo: str, p_hi: str) -> str:
    return DATED_LINES_SQL + f"""
SELECT {group}, CAST(cur AS DOUBLE) AS {label},
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS {label}_Growth
FROM (
  SELECT {group},
         COALESCE(SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '{c_lo}' AND DATE '{c_hi}'), 0) AS cur,
         COUNT(*) FILTER (WHERE OrderDate BETWEEN DATE '{c_lo}' AND DATE '{c_hi}') AS n_cur,
         SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '{p_lo}' AND DATE '{p_hi}') AS prior
  FROM lines GROUP BY {group}
) WHERE n_cur > 0
"""


GROWTH_CATEGORY_YTD_SQL = _growth_sql("CategoryName", "YTD", "2024-01-01", "2024-12-31", "2023-01-01", "2023-09-30")
GROWTH_TEAM_QTD_SQL = _growth_sql("TeamID", "QTD", "2024-07-01", "2024-09-30", "2023-07-01", "2023-09-30")
GROWTH_BRAND_MTD_SQL = _growth_sql("BrandName", "MTD", "2024-09-01", "2024-09-30", "2023-09-01", "2023-09-30")
GROWTH_SUBCATEGORY_YTD_SQL = _growth_sql("SubcategoryName", "YTD", "2024-01-01", "2024-12-31",
                                         "2023-01-01", "2023-09-30")
GROWTH_BUYER_YTD_SQL = _growth_sql("BuyerName", "YTD", "2024-01-01", "2024-12-31", "2023-01-01", "2023-09-30")
GROWTH_CATEGORY_YTD_TO_DATE_SQL = _growth_sql("CategoryName", "YTD", "2024-01-01", "2024-08-15",
                                              "2023-01-01", "2023-08-15")

GROWTH_ALL_DIMENSIONS_SQL = DATED_LINES_SQL + """
, members AS (
  SELECT 'Category' AS Dimension, CategoryName AS Member, OrderDate, Sales FROM lines
  UNION ALL SELECT 'Team', CAST(TeamID AS VARCHAR), OrderDate, Sales FROM lines
  UNION ALL SELECT 'Brand', BrandName, OrderDate, Sales FROM lines
), windows AS (
  SELECT * FROM (VALUES
    ('YTD', DATE '2024-01-01', DATE '2024-12-31', DATE '2023-01-01', DATE '2023-09-30'),
    ('QTD', DATE '2024-07-01', DATE '2024-09-30', DATE '2023-07-01', DATE '2023-09-30'),
    ('MTD', DATE '2024-09-01', DATE '2024-09-30', DATE '2023-09-01', DATE '2023-09-30')
  ) t(Range, c_lo, c_hi, p_lo, p_hi)
), sums AS (
  SELECT m.Dimension, m.Member, w.Range,
         COALESCE(SUM(m.Sales) FILTER (WHERE m.OrderDate BETWEEN w.c_lo AND w.c_hi), 0) AS cur,
         COUNT(*) FILTER (WHERE m.OrderDate BETWEEN w.c_lo AND w.c_hi) AS n_cur,
         SUM(m.Sales) FILTER (WHERE m.OrderDate BETWEEN w.p_lo AND w.p_hi) AS prior
  FROM members m CROSS JOIN windows w
  GROUP BY m.Dimension, m.Member, w.Range
)
SELECT Dimension, Member, Range, CAST(cur AS DOUBLE) AS Current,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS Growth
FROM sums WHERE n_cur > 0
"""

GROWTH_HISTORY_BRAND_MONTHLY_SQL = DATED_LINES_SQL + """
, ends AS (
  SELECT last_day(make_date(2024, m, 1)) AS as_of, m FROM range(1, 13) t(m)
), sums AS (
  SELECT e.as_of, l.BrandName,
         COALESCE(SUM(l.Sales) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.m, 1) AND e.as_of), 0) AS cur,
         COUNT(*) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.m, 1) AND e.as_of) AS n_cur,
         SUM(l.Sales) FILTER (WHERE l.OrderDate BETWEEN make_date(2023, e.m, 1)
             AND make_date(2023, e.m, least(day(e.as_of), day(last_day(make_date(2023, e.m, 1)))))) AS prior
  FROM ends e JOIN lines l ON month(l.OrderDate) = e.m AND year(l.OrderDate) IN (2023, 2024)
  GROUP BY e.as_of, l.BrandName
)
SELECT as_of, BrandName, CAST(cur AS DOUBLE) AS MTD,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS MTD_Growth
FROM sums WHERE n_cur > 0
"""

TEAM_SCORECARD_SQL = DATED_LINES_SQL + """
, sums AS (
  SELECT TeamID,
         COUNT(*) FILTER (WHERE OrderDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS n_cur,
         COALESCE(SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) AS s_cur,
         SUM(Sales) FILTER (WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-09-30') AS s_prior,
         COALESCE(SUM(Profit) FILTER (WHERE OrderDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) AS p_cur,
         SUM(Profit) FILTER (WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-09-30') AS p_prior,
         COALESCE(SUM(Quantity) FILTER (WHERE OrderDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) AS q_cur
  FROM lines GROUP BY TeamID
)
SELECT s.TeamID, t.TeamName, CAST(s_cur AS DOUBLE) AS YTDSales,
       CAST(s_cur AS DOUBLE) / NULLIF(CAST(s_prior AS DOUBLE), 0) - 1 AS SalesGrowth,
       CAST(p_cur AS DOUBLE) AS YTDProfit,
       CAST(p_cur AS DOUBLE) / NULLIF(CAST(p_prior AS DOUBLE), 0) - 1 AS ProfitGrowth,
       CAST(q_cur AS BIGINT) AS YTDQuantity
FROM sums s LEFT JOIN teams t ON s.TeamID = t.TeamID
WHERE n_cur > 0
"""

BRAND_RANK_YTD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY YTD DESC, BrandName ASC NULLS LAST) AS INTEGER) AS Rank,
       BrandName, YTD, YTD_Growth
FROM (""" + _growth_sql("BrandName", "YTD", "2024-01-01", "2024-12-31", "2023-01-01", "2023-09-30") + """) g
QUALIFY row_number() OVER (ORDER BY YTD DESC, BrandName ASC NULLS LAST) <= 10
"""

GROWTH_HISTORY_CATEGORY_QUARTERLY_SQL = DATED_LINES_SQL + """
, ends AS (
  SELECT last_day(make_date(2024, q * 3, 1)) AS as_of, q FROM range(1, 5) t(q)
), sums AS (
  SELECT e.as_of, l.CategoryName,
         COALESCE(SUM(l.Sales) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.q * 3 - 2, 1) AND e.as_of), 0) AS cur,
         COUNT(*) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.q * 3 - 2, 1) AND e.as_of) AS n_cur,
         SUM(l.Sales) FILTER (WHERE l.OrderDate BETWEEN make_date(2023, e.q * 3 - 2, 1)
             AND make_date(2023, e.q * 3, least(day(e.as_of), day(last_day(make_date(2023, e.q * 3, 1))))))
           AS prior
  FROM ends e JOIN lines l ON quarter(l.OrderDate) = e.q AND year(l.OrderDate) IN (2023, 2024)
  GROUP BY e.as_of, l.CategoryName
)
SELECT as_of, CategoryName, CAST(cur AS DOUBLE) AS QTD,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS QTD_Growth
FROM sums WHERE n_cur > 0
"""

KPI_HISTORY_DAILY_TO_DATE_SQL = DATED_LINES_SQL + """
, days AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), parts AS (
  SELECT as_of, year(as_of) AS y, month(as_of) AS m, day(as_of) AS dd, (quarter(as_of) - 1) * 3 + 1 AS qf,
         make_date(year(as_of) - 1, month(as_of),
                   least(day(as_of), day(last_day(make_date(year(as_of) - 1, month(as_of), 1))))) AS back
  FROM days
), bounds AS (
  SELECT as_of, 'YTD' AS Range, make_date(y, 1, 1) AS c_lo, make_date(y - 1, 1, 1) AS p_lo, back FROM parts
  UNION ALL SELECT as_of, 'QTD', make_date(y, qf, 1), make_date(y - 1, qf, 1), back FROM parts
  UNION ALL SELECT as_of, 'MTD', make_date(y, m, 1), make_date(y - 1, m, 1), back FROM parts
), daily AS (
  SELECT OrderDate, COALESCE(SUM(Sales), 0) AS amount FROM lines GROUP BY OrderDate
), sums AS (
  SELECT b.as_of, b.Range,
         (SELECT COALESCE(SUM(amount), 0) FROM daily WHERE OrderDate BETWEEN b.c_lo AND b.as_of) AS cur,
         (SELECT COALESCE(SUM(amount), 0) FROM daily WHERE OrderDate BETWEEN b.p_lo AND b.back) AS prior
  FROM bounds b
)
SELECT as_of, Range, CAST(cur AS DOUBLE) AS CurrentPeriod, CAST(prior AS DOUBLE) AS LastPeriod,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS Growth
FROM sums
"""

GROWTH_HISTORY_TEAM_QUARTERLY_PROFIT_SQL = DATED_LINES_SQL + """
, ends AS (
  SELECT last_day(make_date(2024, q * 3, 1)) AS as_of, q FROM range(1, 5) t(q)
), sums AS (
  SELECT e.as_of, l.TeamID,
         COALESCE(SUM(l.Profit) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.q * 3 - 2, 1) AND e.as_of), 0)
           AS cur,
         COUNT(*) FILTER (WHERE l.OrderDate BETWEEN make_date(2024, e.q * 3 - 2, 1) AND e.as_of) AS n_cur,
         SUM(l.Profit) FILTER (WHERE l.OrderDate BETWEEN make_date(2023, e.q * 3 - 2, 1)
             AND make_date(2023, e.q * 3, least(day(e.as_of), day(last_day(make_date(2023, e.q * 3, 1))))))
           AS prior
  FROM ends e JOIN lines l ON quarter(l.OrderDate) = e.q AND year(l.OrderDate) IN (2023, 2024)
  GROUP BY e.as_of, l.TeamID
)
SELECT as_of, TeamID, CAST(cur AS DOUBLE) AS QTD,
       CAST(cur AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS QTD_Growth
FROM sums WHERE n_cur > 0
"""
