"""Dashboard refresh jobs: raw order lines to the tables each page shows.

Every refresh first loads the raw lines into the typed, enriched sales table
(written once, clustered by order date, unparsable dates quarantined) and
then computes its page from that table, where date-range filters reach the
Parquet reader. ``refresh_dashboard`` loads once and writes all three pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import pages
from shelfsight.operators.load import load_lines
from shelfsight.session import fresh_dir
from shelfsight.sources.tables import read_order_lines

AS_OF = "2024-09-30"


def _loaded_sales(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    result = load_lines(spark, read_order_lines(spark, tables_dir), out_dir, with_measures=True)
    return result.lines(spark)


def sales_page_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lines, then compute period KPIs and growth for every category, team and brand."""
    return pages.sales_page(_loaded_sales(spark, tables_dir, fresh_dir(spark, "sales-page")), AS_OF)


def overview_page_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lines, then compute the P&L series and every monthly matrix and drill-down."""
    return pages.overview_page(_loaded_sales(spark, tables_dir, fresh_dir(spark, "overview-page")))


def inventory_page_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lines, then compute days of supply and both ratings for every category, team and brand."""
    return pages.inventory_page(_loaded_sales(spark, tables_dir, fresh_dir(spark, "inventory-page")))


@dataclass(frozen=True)
class DashboardTables:
    sales: str
    overview: str
    inventory: str


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = AS_OF) -> DashboardTables:
    """Load the lines once and write the three page tables under ``out_dir``."""
    lines = _loaded_sales(spark, tables_dir, f"{out_dir}/load")
    result = DashboardTables(f"{out_dir}/sales_page", f"{out_dir}/overview_page", f"{out_dir}/inventory_page")
    pages.sales_page(lines, as_of).write.mode("errorifexists").parquet(result.sales)
    pages.overview_page(lines).write.mode("errorifexists").parquet(result.overview)
    pages.inventory_page(lines).write.mode("errorifexists").parquet(result.inventory)
    return result
