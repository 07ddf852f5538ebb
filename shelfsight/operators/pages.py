"""Whole dashboard pages, each computed in one aggregation pass.

A page shows the same measure for several dimensions. Rather than running one
report per dimension, the lines are summed by all dimensions together, and
these few rows are copied for every view (like a grouping-sets expansion) and
summed again.
Members are text so that all dimensions share one column; team numbers are
written in plain digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.ratios import growth
from shelfsight.operators.growth import DIMENSIONS
from shelfsight.operators.ingest import dated_sales
from shelfsight.operators.periods import RANGES, any_window, comparisons
from shelfsight.operators.turnover import roll_up_months, with_stock_status

DRILL_CHILD = {"Category": "BrandName", "Team": "BrandName", "Brand": "SubcategoryName"}


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _view(dimension: str, level: str, member: Column, group: Column) -> Column:
    return F.struct(F.lit(dimension).alias("Dimension"), F.lit(level).alias("Level"), member.alias("Member"),
                    group.alias("Group"))


def sales_page(lines: DataFrame, as_of: dt.date | str = "2024-09-30", to_date: bool = False) -> DataFrame:
    """KPIs and growth for the whole business and every category, team and brand.

    Columns: Dimension ('Total' for the whole business), Member (null for
    Total), Range, CurrentPeriod, LastPeriod, Growth. A member appears for a
    range when it has a line in the current window.
    """
    comps = comparisons(as_of, to_date)
    dated = dated_sales(lines)
    d, m = F.col("OrderDate"), F.col("Sales")
    views = F.array(F.struct(F.lit("Total").alias("Dimension"), F.lit(None).cast("string").alias("Member")),
                    *[F.struct(F.lit(k).alias("Dimension"), _text(c).alias("Member"))
                      for k, c in DIMENSIONS.items()])
    sums = []
    for c in comps:
        sums.append(F.sum(F.when(c.current.contains(d), F.coalesce(m, F.lit(0)))).alias(f"cur_{c.range}"))
        sums.append(F.sum(F.when(c.prior.contains(d) & ~c.current.contains(d), m)).alias(f"prior_{c.range}"))
    windows = [c.current for c in comps] + [c.prior for c in comps]
    finest = dated.where(any_window(d, windows)).groupBy(*DIMENSIONS.values()).agg(*sums)
    totals = [c for c in finest.columns if c.startswith(("cur_", "prior_"))]
    wide = (finest.select(F.inline(views), *totals).groupBy("Dimension", "Member")
            .agg(*[F.sum(c).alias(c) for c in totals]))
    long = wide.select("Dimension", "Member", F.inline(F.array(*[
        F.struct(F.lit(r).alias("Range"), F.col(f"cur_{r}").alias("_cur"), F.col(f"prior_{r}").alias("_prior"))
        for r in RANGES])))
    return (long.where(F.col("_cur").isNotNull())
            .select("Dimension", "Member", "Range", F.col("_cur").cast("double").alias("CurrentPeriod"),
                    F.coalesce(F.col("_prior"), F.lit(0)).cast("double").alias("LastPeriod"),
                    growth(F.col("_cur"), F.col("_prior")).alias("Growth")))


def overview_page(lines: DataFrame) -> DataFrame:
    """Monthly sales, profit and cost for every overview view, drill-downs included.

    Columns: Dimension, Level, Member, Group, Year, Month, Sales, Profit, Cost.
    Dimension 'Total' is the profit-and-loss series. For Category, Team and
    Brand, rows of Level 'Top' are the matrix of all categories, teams or brands
    (named by Group), and rows of Level 'DrillDown' are Member's own (Group is a
    brand, or a subcategory for a brand). Lines are summed by their finest
    grouping first, so few rows are copied for the views.
    """
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    views = [_view("Total", "Top", F.lit(None).cast("string"), F.lit(None).cast("string"))]
    for k, c in DIMENSIONS.items():
        views.append(_view(k, "Top", F.lit(None).cast("string"), _text(c)))
        views.append(_view(k, "DrillDown", _text(c), _text(DRILL_CHILD[k])))
    finest = (dated.groupBy(*DIMENSIONS.values(), "SubcategoryName", F.year(d).alias("Year"), F.month(d).alias("Month"))
              .agg(F.sum("Sales").alias("Sales"), F.sum("Profit").alias("Profit")))
    sums = (finest.select(F.inline(F.array(*views)), "Year", "Month", "Sales", "Profit")
            .groupBy("Dimension", "Level", "Member", "Group", "Year", "Month")
            .agg(F.coalesce(F.sum("Sales"), F.lit(0)).alias("_s"), F.coalesce(F.sum("Profit"), F.lit(0)).alias("_p")))
    return sums.select("Dimension", "Level", "Member", "Group", "Year", "Month", F.col("_s").cast("double").alias("Sales"),
                       F.col("_p").cast("double").alias("Profit"),
                       (F.col("_s") - F.col("_p")).cast("double").alias("Cost"))


def inventory_page(lines: DataFrame, order_by: str = "RowSeq") -> DataFrame:
    """Days of supply by value and by units, with both ratings, for every category, team and brand.

    Columns: Dimension, Member, AvgSales_12M, StockValue, DollarTurnover,
    DollarStatus, AvgQuantity_12M, Stock, Turnover, TurnoverStatus.
    """
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    views = F.array(*[F.struct(F.lit(k).alias("Dimension"), _text(c).alias("Member"))
                      for k, c in DIMENSIONS.items()])
    finest = (dated.groupBy(*DIMENSIONS.values(), F.month(d).alias("_month"))
              .agg(F.sum("Sales").alias("Sales"), F.sum("Quantity").alias("Quantity"),
                   F.max_by("StockValue", order_by).alias("StockValue"), F.max_by("Stock", order_by).alias("Stock"),
                   F.max(order_by).alias("_last")))
    monthly = (finest.select(F.inline(views), "_month", "Sales", "Quantity", "StockValue", "Stock", "_last")
               .groupBy("Dimension", "Member", "_month")
               .agg(F.coalesce(F.sum("Sales"), F.lit(0)).alias("Sales"),
                    F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
                    F.max_by("StockValue", "_last").alias("StockValue"),
                    F.max_by("Stock", "_last").alias("Stock")))
    report = roll_up_months(monthly, ["Dimension", "Member"], "12M")
    by_value = with_stock_status(report, "DollarTurnover").withColumnRenamed("TurnoverStatus", "DollarStatus")
    rated = with_stock_status(by_value, "Turnover")
    return rated.select("Dimension", "Member", "AvgSales_12M", "StockValue", "DollarTurnover", "DollarStatus",
                        "AvgQuantity_12M", "Stock", "Turnover", "TurnoverStatus")
