"""Inventory turnover: days of supply per group, by value and by units.

Two aggregation levels. Level one, per group and month: sums of Sales and
Quantity and the StockValue and Stock of the line with the greatest RowSeq
(the latest reading, kept even when null). Level two, per group: the monthly
sums as lists in month order, their means over the months present, and the
stock of the latest month present. Both levels aggregate partially before the
shuffle, so a hot group never lands whole in one task; level two sees at most
one row per group and month.

Days of supply = stock / average monthly demand * 30, rounded half away from
zero; higher means slower-moving stock.

Two month modes:

* ``as_of=None`` (the dashboard's default): months are month numbers 1-12 with
  years merged, so two Januaries add up and last December counts as later than
  this September;
* ``as_of`` given: only the ``n_month`` calendar months ending with the
  reporting date's month count, and months are calendar year-months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfsight.functions.dates import add_months_py, month_end, month_index
from shelfsight.functions.ratios import days_of_supply, stock_status
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

ORDER_KEY = "RowSeq"


def _as_date(as_of) -> dt.date:
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def trailing_window(as_of, n_month: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``n_month`` calendar months ending with the month of ``as_of``."""
    a = _as_date(as_of)
    return add_months_py(a, -(n_month - 1)), month_end(a.year, a.month)


def _monthly(dated: DataFrame, keys: list[Column], month: Column, order_by: str) -> DataFrame:
    return dated.groupBy(*keys, month.alias("_month")).agg(
        F.coalesce(F.sum("Sales"), F.lit(0)).alias("Sales"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
        F.max_by("StockValue", order_by).alias("StockValue"),
        F.max_by("Stock", order_by).alias("Stock"))


def turnover_series(lines: DataFrame, dim: str = "Brand", as_of=None, n_month: int = 12,
                    order_by: str = ORDER_KEY) -> DataFrame:
    """Level one: (<group>, Month[, Year], Sales, Quantity, StockValue, Stock).

    Month is the month number (years merged) without ``as_of``; with it, rows
    are calendar months in the trailing window and carry Year too.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    if as_of is None:
        monthly = _monthly(dated, [F.col(col)], F.month(d), order_by)
        return monthly.select(col, F.col("_month").cast("int").alias("Month"),
                              F.col("Sales").cast("double").alias("Sales"), "Quantity",
                              F.col("StockValue").cast("double").alias("StockValue"), "Stock")
    lo, hi = trailing_window(as_of, n_month)
    monthly = _monthly(dated.where(d.between(F.lit(lo), F.lit(hi))), [F.col(col)], month_index(d), order_by)
    return monthly.select(col, (F.col("_month") / 12).cast("int").alias("Year"),
                          (F.col("_month") % 12 + 1).cast("int").alias("Month"),
                          F.col("Sales").cast("double").alias("Sales"), "Quantity",
                          F.col("StockValue").cast("double").alias("StockValue"), "Stock")


def roll_up_months(monthly: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Level two over level-one rows keyed by ``keys`` + ``_month``."""
    ordered = F.sort_array(F.collect_list(F.struct("_month", "Sales", "Quantity")))
    n = F.count(F.lit(1))
    rolled = monthly.groupBy(*keys).agg(
        ordered.alias("_series"),
        (F.sum("Sales").cast("double") / n).alias(f"AvgSales_{suffix}"),
        (F.sum("Quantity").cast("double") / n).alias(f"AvgQuantity_{suffix}"),
        F.max_by("StockValue", "_month").cast("double").alias("StockValue"),
        F.max_by("Stock", "_month").alias("Stock"))
    return rolled.select(
        *keys,
        F.transform("_series", lambda s: s["Sales"].cast("double")).alias(f"Sales_{suffix}"),
        f"AvgSales_{suffix}", "StockValue",
        F.transform("_series", lambda s: s["Quantity"]).alias(f"Quantity_{suffix}"),
        f"AvgQuantity_{suffix}", "Stock",
        days_of_supply(F.col("StockValue"), F.col(f"AvgSales_{suffix}")).alias("DollarTurnover"),
        days_of_supply(F.col("Stock"), F.col(f"AvgQuantity_{suffix}")).alias("Turnover"))


def turnover(lines: DataFrame, dim: str = "Brand", n_month: int = 12, as_of=None,
             order_by: str = ORDER_KEY) -> DataFrame:
    """Days of supply per group.

    Columns: <group>, Sales_<n>M, AvgSales_<n>M, StockValue, Quantity_<n>M,
    AvgQuantity_<n>M, Stock, DollarTurnover, Turnover. Without ``as_of``,
    ``n_month`` only names the columns.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    if as_of is None:
        monthly = _monthly(dated, [F.col(col)], F.month(d), order_by)
    else:
        lo, hi = trailing_window(as_of, n_month)
        monthly = _monthly(dated.where(d.between(F.lit(lo), F.lit(hi))), [F.col(col)], month_index(d), order_by)
    return roll_up_months(monthly, [col], f"{n_month}M")


def with_stock_status(report: DataFrame, measure: str = "Turnover") -> DataFrame:
    """Append TurnoverStatus, banding ``measure`` (Turnover or DollarTurnover).

    The no-demand rule reads the matching average and stock columns.
    """
    suffix = next(c.split("_", 1)[1] for c in report.columns if c.startswith("AvgQuantity_"))
    if measure == "DollarTurnover":
        avg, stock = F.col(f"AvgSales_{suffix}"), F.col("StockValue")
    else:
        avg, stock = F.col(f"AvgQuantity_{suffix}"), F.col("Stock")
    return report.withColumn("TurnoverStatus", stock_status(F.col(measure), avg, stock))


def stock_health_history(lines: DataFrame, dim: str = "Brand", year: int = 2024, n_month: int = 3,
                         order_by: str = ORDER_KEY) -> DataFrame:
    """Trailing-window unit turnover and rating at every month end of ``year``.

    Level one runs once over all months the twelve windows touch; each monthly
    row is then fanned out to the (at most ``n_month``) reporting dates whose
    window contains it, so twelve reports cost one scan and two small
    aggregations. Columns: as_of, <group>, AvgQuantity, Stock, Turnover,
    TurnoverStatus.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    lo = add_months_py(dt.date(year, 1, 1), -(n_month - 1))
    hi = dt.date(year, 12, 31)
    monthly = _monthly(dated.where(d.between(F.lit(lo), F.lit(hi))), [F.col(col)], month_index(d), order_by)
    first, last = year * 12, year * 12 + 11
    report_month = F.col("_month") + F.col("_shift")
    fanned = (monthly.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(n_month - 1))))
              .where(report_month.between(first, last))
              .withColumn("_report", report_month))
    n = F.count(F.lit(1))
    rolled = fanned.groupBy("_report", col).agg(
        (F.sum("Quantity").cast("double") / n).alias("AvgQuantity"),
        F.max_by("Stock", "_month").alias("Stock"))
    as_of = F.last_day(F.make_date((F.col("_report") / 12).cast("int"), (F.col("_report") % 12 + 1).cast("int"),
                                   F.lit(1)))
    days = days_of_supply(F.col("Stock"), F.col("AvgQuantity"))
    return rolled.select(as_of.alias("as_of"), col, "AvgQuantity", "Stock", days.alias("Turnover"),
                         stock_status(days, F.col("AvgQuantity"), F.col("Stock")).alias("TurnoverStatus"))


def status_changes(history: DataFrame, dim: str = "Brand") -> DataFrame:
    """Groups whose rating differs from the previous month end.

    Only consecutive month ends compare: a group missing at the previous month
    end gives no row. Each window partition holds one group's history (at most
    one row per reporting date). Columns: as_of, <group>, PreviousStatus,
    TurnoverStatus.
    """
    col = dimension_column(dim)
    w = W.partitionBy(col).orderBy("as_of")
    prev_date = F.lag("as_of").over(w)
    prev_status = F.lag("TurnoverStatus").over(w)
    expected_prev = F.last_day(F.add_months(F.col("as_of"), -1))
    return (history.select("as_of", col, "TurnoverStatus", prev_date.alias("_prev_date"),
                           prev_status.alias("PreviousStatus"))
            .where((F.col("_prev_date") == expected_prev) & (F.col("PreviousStatus") != F.col("TurnoverStatus")))
            .select("as_of", col, "PreviousStatus", "TurnoverStatus"))


def dead_stock(lines: DataFrame, as_of="2024-09-30", n_month: int = 3, dim: str = "SKU",
               order_by: str = ORDER_KEY) -> DataFrame:
    """Products holding stock with no net demand over the trailing window.

    Per product and calendar month: summed units and the latest reading; per
    product: mean monthly units over months present and the reading of the
    latest month. A row when the mean is <= 0 and stock > 0. StockValue is
    taken from the same line as Stock. Columns: <group>, AvgQuantity, Stock,
    StockValue.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    lo, hi = trailing_window(as_of, n_month)
    monthly = _monthly(dated.where(d.between(F.lit(lo), F.lit(hi))), [F.col(col)], month_index(d), order_by)
    n = F.count(F.lit(1))
    per = monthly.groupBy(col).agg(
        (F.sum("Quantity").cast("double") / n).alias("AvgQuantity"),
        F.max_by("Stock", "_month").alias("Stock"),
        F.max_by("StockValue", "_month").cast("double").alias("StockValue"))
    return per.where((F.col("AvgQuantity") <= 0) & (F.col("Stock") > 0)).select(col, "AvgQuantity", "Stock",
                                                                                  "StockValue")


def dead_stock_value(lines: DataFrame, as_of="2024-09-30", n_month: int = 3, by: str = "Brand",
                     order_by: str = ORDER_KEY) -> DataFrame:
    """Stock value tied up in dead-stock products, summed per group.

    The products are those of :func:`dead_stock`. Each belongs to the group of the line that gives
    its latest stock reading. A group whose readings have no value counts 0; groups without dead
    stock are absent. Columns: <group>, StockValue.
    """
    col = dimension_column(by)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    lo, hi = trailing_window(as_of, n_month)
    monthly = dated.where(d.between(F.lit(lo), F.lit(hi))).groupBy("SKU", month_index(d).alias("_month")).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
        *[F.max_by(c, order_by).alias(c) for c in ("Stock", "StockValue", col)])
    products = monthly.groupBy("SKU").agg(
        F.sum("Quantity").alias("Quantity"), *[F.max_by(c, "_month").alias(c) for c in ("Stock", "StockValue", col)])
    return (products.where("Quantity <= 0 AND Stock > 0").groupBy(col)
            .agg(F.coalesce(F.sum("StockValue"), F.lit(0)).cast("double").alias("StockValue")))
