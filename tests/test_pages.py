"""Page refreshes agree with the single reports they combine."""

from pyspark.sql import functions as F

from shelfsight.operators import growth, kpis, matrix, pnl, turnover
from shelfsight.operators.load import load_lines
from shelfsight.operators import pages
from shelfsight.plans import pages as page_jobs
from shelfsight.sources.tables import read_order_lines
from tests.compare import same_rows


def _loaded(spark, odd, scratch):
    result = load_lines(spark, read_order_lines(spark, odd), scratch, with_measures=True)
    return result.lines(spark)


def test_sales_page_agrees_with_kpis_and_growth(spark, odd, scratch):
    lines = _loaded(spark, odd, scratch)
    page = pages.sales_page(lines, "2024-09-30")
    total = page.where(F.col("Dimension") == "Total").select("Range", "CurrentPeriod", "LastPeriod", "Growth")
    same_rows([tuple(r) for r in total.collect()],
              [tuple(r) for r in kpis.period_kpis(read_order_lines(spark, odd), "Sales", "2024-09-30").collect()])
    brand_mtd = page.where((F.col("Dimension") == "Brand") & (F.col("Range") == "MTD")).select(
        "Member", "CurrentPeriod", "Growth")
    same_rows([tuple(r) for r in brand_mtd.collect()],
              [tuple(r) for r in growth.growth_by(read_order_lines(spark, odd), "Brand", "MTD").collect()])


def test_overview_page_agrees_with_matrices_and_pnl(spark, odd, scratch):
    page = pages.overview_page(_loaded(spark, odd, scratch)).cache()
    raw = read_order_lines(spark, odd)
    monthly = page.where(F.col("Dimension") == "Total").select("Year", "Month", "Sales", "Profit", "Cost")
    same_rows([tuple(r) for r in monthly.collect()], [tuple(r) for r in pnl.monthly_pnl(raw).collect()])
    for dimension in ("Category", "Team", "Brand"):
        top = (page.where((F.col("Dimension") == dimension) & (F.col("Level") == "Top") & (F.col("Year") == 2024))
               .groupBy("Group").pivot("Month", list(range(1, 13))).agg(F.first("Sales")))
        expected = matrix.monthly_matrix(raw, 2024, dimension)
        same_rows([tuple(r) for r in top.collect()],
                  [(None if r[0] is None else str(r[0]), *r[1:]) for r in expected.collect()])
    team0 = (page.where((F.col("Dimension") == "Team") & (F.col("Level") == "DrillDown") & (F.col("Member") == "0") & (F.col("Year") == 2024))
             .groupBy("Group").pivot("Month", list(range(1, 13))).agg(F.first("Sales")))
    expected = matrix.monthly_matrix(raw, 2024, "Team", member=0)
    same_rows([tuple(r) for r in team0.collect()], [tuple(r) for r in expected.collect()])


def test_inventory_page_agrees_with_turnover(spark, odd, scratch):
    page = pages.inventory_page(_loaded(spark, odd, scratch))
    brand = page.where(F.col("Dimension") == "Brand").select("Member", "AvgQuantity_12M", "Stock", "Turnover",
                                                             "TurnoverStatus")
    expected = turnover.with_stock_status(turnover.turnover(read_order_lines(spark, odd), "Brand"), "Turnover")
    same_rows([tuple(r) for r in brand.collect()],
              [tuple(r) for r in expected.select("BrandName", "AvgQuantity_12M", "Stock", "Turnover",
                                                 "TurnoverStatus").collect()])


def test_refresh_dashboard_writes_all_pages(spark, odd, scratch):
    tables = page_jobs.refresh_dashboard(spark, odd, f"{scratch}/dash")
    for path in (tables.sales, tables.overview, tables.inventory):
        assert spark.read.parquet(path).count() > 0
