"""Period KPIs: a metric's YTD, QTD and MTD totals against last year, with growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.functions.ratios import growth
from shelfsight.operators.ingest import dated_sales
from shelfsight.operators.periods import RANGES, any_window, comparisons, window_bounds


def _total_type(df: DataFrame, metric: str) -> str:
    """Integer metrics keep integer totals; money totals become doubles."""
    kind = df.schema[metric].dataType
    return "bigint" if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) else "double"


def period_kpis(lines: DataFrame, metric: str = "Sales", as_of: dt.date | str = "2024-09-30",
                to_date: bool = False, nan: bool = False) -> DataFrame:
    """Three rows, YTD, QTD and MTD: (Range, CurrentPeriod, LastPeriod, Growth).

    One pass over the lines: six conditional sums in a single aggregate over the
    rows that fall in any window. Null values are skipped and an empty window
    totals 0. Growth is null when LastPeriod is 0 (NaN with ``nan=True``).
    """
    comps = comparisons(as_of, to_date)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    m = F.col(metric)
    kind = _total_type(dated, metric)
    windows = [c.current for c in comps] + [c.prior for c in comps]
    sums = []
    for c in comps:
        sums.append(F.coalesce(F.sum(F.when(c.current.contains(d), m)), F.lit(0)).alias(f"cur_{c.range}"))
        sums.append(F.coalesce(F.sum(F.when(c.prior.contains(d), m)), F.lit(0)).alias(f"prior_{c.range}"))
    totals = dated.where(any_window(d, windows)).agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(r).alias("Range"),
                 F.col(f"cur_{r}").cast(kind).alias("CurrentPeriod"),
                 F.col(f"prior_{r}").cast(kind).alias("LastPeriod"))
        for r in RANGES])
    return (totals.select(F.inline(rows))
            .withColumn("Growth", growth(F.col("CurrentPeriod"), F.col("LastPeriod"), nan)))


def _date_range(start: str, end: str, name: str) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name)


def kpi_history(lines: DataFrame, start: str = "2023-01-01", end: str = "2024-12-31",
                metric: str = "Sales", to_date: bool = False) -> DataFrame:
    """Period KPIs for every reporting date from ``start`` to ``end``.

    The lines are reduced once to daily totals (at most one row per calendar
    day, whatever the data volume), turned into running totals within each
    year, and every window sum is the difference of two running totals looked
    up by date. Columns: as_of, Range, CurrentPeriod, LastPeriod, Growth.
    """
    spark = lines.sparkSession
    dated = dated_sales(lines)
    first = dt.date.fromisoformat(start).replace(month=1, day=1)
    first = first.replace(year=first.year - 1)
    last = dt.date.fromisoformat(end).replace(month=12, day=31)
    m = F.col(metric)
    kind = _total_type(dated, metric)
    daily = (dated.where(F.col("OrderDate").between(F.lit(first), F.lit(last)))
             .groupBy(F.col("OrderDate").alias("day"))
             .agg(F.coalesce(F.sum(m), F.lit(0)).alias("amount")))
    days = spark.range(1).select(_date_range(first.isoformat(), last.isoformat(), "day"))
    in_year = W.partitionBy(F.year("day")).orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)
    running = (days.join(daily, "day", "left")
               .select("day", F.sum(F.coalesce("amount", F.lit(0))).over(in_year).alias("through"),
                       F.coalesce("amount", F.lit(0)).alias("amount")))
    # window sum over [lo, hi] within one year = through(hi) - through(lo) + amount(lo)
    as_of = F.col("as_of")
    bounds = window_bounds(as_of, to_date)
    reporting = spark.range(1).select(_date_range(start, end, "as_of"))
    ends = []
    for name, (lo, hi) in bounds.items():
        ends.append(F.struct(F.lit(name).alias("window"), F.lit(1).alias("sign"), hi.alias("day"),
                             F.lit(False).alias("add_amount")))
        ends.append(F.struct(F.lit(name).alias("window"), F.lit(-1).alias("sign"), lo.alias("day"),
                             F.lit(True).alias("add_amount")))
    lookups = reporting.select("as_of", F.inline(F.array(*ends)))
    looked = lookups.join(running, "day", "left")
    part = F.col("sign") * F.coalesce(F.col("through"), F.lit(0)) + F.when(
        F.col("add_amount"), F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0))
    sums = looked.groupBy("as_of").agg(*[
        F.sum(F.when(F.col("window") == w, part)).alias(w) for w in bounds])
    rows = F.array(*[
        F.struct(F.lit(r).alias("Range"), F.col(r).cast(kind).alias("CurrentPeriod"),
                 F.col("L" + r).cast(kind).alias("LastPeriod"))
        for r in RANGES])
    return (sums.select("as_of", F.inline(rows))
            .withColumn("Growth", growth(F.col("CurrentPeriod"), F.col("LastPeriod"))))
