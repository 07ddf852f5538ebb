"""Profit-and-loss series: monthly sales, profit and cost.

Cost here is a monthly total, Sales - Profit of the month, so it also carries
the sales of lines whose profit is unknown. Months without lines are skipped,
never filled with zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

ITEMS = ("Sales", "Profit", "Cost")


def monthly_pnl(lines: DataFrame, by: str | None = None) -> DataFrame:
    """([<group>,] Year, Month, Sales, Profit, Cost) per calendar month with lines.

    Sales and Profit are exact decimal sums (0 when all values are null); Cost
    is their exact difference, converted to double last.
    """
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    keys = ([F.col(dimension_column(by))] if by else []) + [
        F.year(d).alias("Year"), F.month(d).alias("Month")]
    sums = dated.groupBy(*keys).agg(
        F.coalesce(F.sum("Sales"), F.lit(0)).alias("_s"),
        F.coalesce(F.sum("Profit"), F.lit(0)).alias("_p"))
    names = [c for c in sums.columns if c not in ("_s", "_p")]
    return sums.select(*names, F.col("_s").cast("double").alias("Sales"),
                       F.col("_p").cast("double").alias("Profit"),
                       (F.col("_s") - F.col("_p")).cast("double").alias("Cost"))


def _item_series(monthly: DataFrame) -> DataFrame:
    """(Item, series) where series is the item's (year, month, value) structs in calendar order."""
    # one entry per calendar month with lines, so the list is bounded by the date span;
    # without a grouping key there is a row even if no line has a date
    months = monthly.agg(F.sort_array(F.collect_list(F.struct("Year", "Month", *ITEMS))).alias("months"))

    def series(item: str) -> Column:
        values = F.transform("months", lambda m: F.struct(
            m["Year"].alias("Year"), m["Month"].alias("Month"), m[item].alias("value")))
        return F.struct(F.lit(item).alias("Item"), values.alias("series"))

    return months.select(F.inline(F.array(*[series(item) for item in ITEMS])))


def pnl_series(lines: DataFrame, split: tuple[int, int] = (13, 8)) -> DataFrame:
    """(Item, CurrentYear, LastYear): the monthly values split by position.

    Months are put in calendar order; LastYear holds the first ``split[0]``
    months and CurrentYear the next ``split[1]``; later months are ignored.
    With fewer months the lists are shorter, CurrentYear possibly empty.
    """
    earlier, later = split
    series = _item_series(monthly_pnl(lines))
    values = F.transform(F.col("series"), lambda s: s["value"])
    return series.select("Item", F.slice(values, earlier + 1, later).alias("CurrentYear"),
                         F.slice(values, 1, earlier).alias("LastYear"))


def pnl_series_calendar(lines: DataFrame, year: int = 2024) -> DataFrame:
    """(Item, CurrentYear, LastYear): the months of ``year`` and of the year before, in calendar order."""
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    recent = dated.where(d.between(F.lit(dt.date(year - 1, 1, 1)), F.lit(dt.date(year, 12, 31))))
    series = _item_series(monthly_pnl(recent))

    def year_values(y):
        return F.transform(F.filter(F.col("series"), lambda s: s["Year"] == y), lambda s: s["value"])

    return series.select("Item", year_values(year).alias("CurrentYear"), year_values(year - 1).alias("LastYear"))


def returns_by_month(lines: DataFrame, by: str = "Brand") -> DataFrame:
    """Units sold and returned per group and month, with the return rate.

    Positive quantities are sales, negative ones returns. Columns: <group>, Year,
    Month, UnitsSold, UnitsReturned, ReturnRate (returned / sold; null when nothing sold).
    """
    col = dimension_column(by)
    dated = dated_sales(lines)
    d, q = F.col("OrderDate"), F.col("Quantity")
    sums = dated.groupBy(col, F.year(d).alias("Year"), F.month(d).alias("Month")).agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).alias("UnitsSold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).alias("UnitsReturned"))
    return sums.withColumn("ReturnRate", F.try_divide(F.col("UnitsReturned").cast("double"),
                                                      F.col("UnitsSold").cast("double")))


def price_realisation(lines: DataFrame, brands: DataFrame) -> DataFrame:
    """Average net selling price per brand and month against the brand's list price.

    Lines are aggregated first; only the per-brand result is joined to the brand
    list (by exact name, so unlisted spellings get no list price). Columns:
    BrandName, Year, Month, AvgNetPrice, ListPrice, Realisation (AvgNetPrice / ListPrice).
    """
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    net = F.col("UnitPrice") - F.col("Discount")
    per_month = dated.groupBy("BrandName", F.year(d).alias("Year"), F.month(d).alias("Month")).agg(
        (F.sum(net).cast("double") / F.count(net)).alias("AvgNetPrice"))
    listed = brands.select("BrandName", F.col("ListPrice").cast("double").alias("ListPrice"))
    return (per_month.join(listed, "BrandName", "left")
            .withColumn("Realisation", F.try_divide(F.col("AvgNetPrice"), F.col("ListPrice"))))
