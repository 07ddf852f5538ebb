"""Demand series per group: smoothing and next-month forecasts, with and without a season.

A group's monthly unit totals over a fixed calendar span form a short array
(one entry per month, zero when the group sold nothing). The recurrences run
over that array with Spark's higher-order functions, in calendar order, so no
row leaves the JVM and every group is independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.dates import month_index
from shelfsight.functions.ratios import days_of_supply
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

# Smoothing weight of the newest month in simple exponential smoothing.
SMOOTHING_ALPHA = 0.3
# Level and trend weights of the two-parameter (Holt) forecast.
HOLT_ALPHA = 0.3
HOLT_BETA = 0.1
# Smoothing weights that the seasonal forecast chooses from for every group.
SEASONAL_ALPHAS = (0.1, 0.3, 0.5)


def _first_of(month: str) -> dt.date:
    return dt.date.fromisoformat(month + "-01") if len(month) == 7 else dt.date.fromisoformat(month)


def _span(start: str, end: str) -> tuple[dt.date, dt.date, int]:
    """First and last day of a span of months, and how many months it has."""
    lo, hi = _first_of(start), _first_of(end)
    after = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    return lo, after - dt.timedelta(days=1), (after.year * 12 + after.month) - (lo.year * 12 + lo.month)


def month_span(lines: DataFrame) -> tuple[str, str]:
    """First and last calendar month with a dated line, as ``YYYY-MM``; without one, this month twice."""
    first, last = dated_sales(lines).agg(F.min("OrderDate"), F.max("OrderDate")).first()
    today = dt.date.today()
    return f"{first or today:%Y-%m}", f"{last or today:%Y-%m}"


def monthly_units(lines: DataFrame, dim: str = "Brand", start: str = "2023-01", end: str = "2024-12",
                  value: str = "Quantity", with_stock: bool = False, order_by: str = "RowSeq") -> DataFrame:
    """(<group>, Units[, Stock]): the group's monthly totals from ``start`` to ``end`` as an array, 0 for empty months.

    One row per group with at least one line in the span. With ``with_stock``
    the same aggregation also keeps the stock reading of the group's line with
    the greatest ``order_by`` in the span.
    """
    col = dimension_column(dim)
    lo, hi_day, n = _span(start, end)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    first = lo.year * 12 + lo.month - 1
    monthly_aggs = [F.coalesce(F.sum(value), F.lit(0)).alias("_units")]
    if with_stock:
        monthly_aggs += [F.max_by("Stock", order_by).alias("_stock"), F.max(order_by).alias("_seq")]
    per_month = (dated.where(d.between(F.lit(lo), F.lit(hi_day)))
                 .groupBy(col, (month_index(d) - first).alias("_i"))
                 .agg(*monthly_aggs))
    by_month = F.map_from_entries(F.collect_list(F.struct("_i", "_units")))
    group_aggs = [by_month.alias("_m")] + ([F.max_by("_stock", "_seq").alias("Stock")] if with_stock else [])
    units = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                        lambda i: F.coalesce(F.col("_m")[i], F.lit(0).cast("bigint"))).alias("Units")
    return per_month.groupBy(col).agg(*group_aggs).select(col, units, *(["Stock"] if with_stock else []))


def smoothed_demand(lines: DataFrame, dim: str = "Brand", start: str = "2023-01", end: str = "2024-12",
                    alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Exponentially smoothed monthly units per group at the end of the span.

    S(1) = Q(1); S(t) = alpha * Q(t) + (1 - alpha) * S(t - 1). Columns:
    <group>, SmoothedQuantity (S at the last month), LastQuantity (Q at the last month).
    """
    col = dimension_column(dim)
    series = monthly_units(lines, dim, start, end)
    a, b = F.lit(float(alpha)), F.lit(1.0 - float(alpha))
    q = F.col("Units")
    rest = F.slice(q, 2, F.size(q) - 1)
    smoothed = F.aggregate(rest, q[0].cast("double"), lambda s, x: a * x.cast("double") + b * s)
    return series.select(col, smoothed.alias("SmoothedQuantity"),
                         F.element_at(q, -1).alias("LastQuantity"))


def holt_forecast(lines: DataFrame, dim: str = "Brand", start: str = "2023-01", end: str = "2024-12",
                  alpha: float = HOLT_ALPHA, beta: float = HOLT_BETA, with_stock: bool = False) -> DataFrame:
    """Next month's units per group by Holt's linear exponential smoothing.

    level(1) = Q(1), trend(1) = Q(2) - Q(1); then for each later month
    level = alpha * Q + (1 - alpha) * (level + trend) and
    trend = beta * (level - previous level) + (1 - beta) * trend. The forecast
    for the month after ``end`` is level + trend, floored at 0. Columns:
    <group>, ForecastMonth, ForecastQuantity, LastQuantity; with ``with_stock``
    also Stock (the latest reading in the span) and ProjectedDaysOfSupply
    (that stock over the forecast, in days), from the same single pass.
    """
    col = dimension_column(dim)
    series = monthly_units(lines, dim, start, end, with_stock=with_stock)
    q = F.col("Units")
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    one = F.lit(1.0)
    init = F.struct(q[0].cast("double").alias("level"),
                    (F.coalesce(q[1], q[0]) - q[0]).cast("double").alias("trend"))

    def step(state, x):
        level = a * x.cast("double") + (one - a) * (state["level"] + state["trend"])
        trend = b * (level - state["level"]) + (one - b) * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    final = F.aggregate(F.slice(q, 2, F.size(q) - 1), init, step)
    hi = _first_of(end)
    next_month = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    forecast = F.greatest(final["level"] + final["trend"], F.lit(0.0))
    out = [col, F.lit(next_month).alias("ForecastMonth"), forecast.alias("ForecastQuantity"),
           F.element_at(q, -1).alias("LastQuantity")]
    if with_stock:
        out += ["Stock", days_of_supply(F.col("Stock"), forecast).alias("ProjectedDaysOfSupply")]
    return series.select(*out)


def season_factors(lines: DataFrame, start: str = "2023-01", end: str = "2024-12") -> Column:
    """How far each calendar month lies above or below its surroundings, as one array of 12 for all groups.

    The first entry belongs to the first month of the span. A month's factor is its total over the
    mean of the twelve months around it, averaged over the years. It comes from the sum of all lines,
    since two or three years of one group say little about its season. With less than a year, every
    factor is 1.
    """
    first, last, months = _span(start, end)
    if months < 12:
        return F.array_repeat(F.lit(1.0), 12)
    day = F.col("OrderDate")
    totals = (dated_sales(lines).where(day.between(F.lit(first), F.lit(last)))
              .groupBy((month_index(day) - (first.year * 12 + first.month - 1)).alias("_i"))
              .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("_total")))
    by_month = F.map_from_entries(F.collect_list(F.struct("_i", "_total")))
    total = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    near = F.transform(F.col("_t"), lambda x, i: F.filter(F.col("_t"), lambda y, j: (j >= i - 6) & (j < i + 6)))
    ratio = F.transform(F.arrays_zip(F.col("_t").alias("own"), near.alias("near")), lambda x: F.try_divide(
        x["own"] * F.size(x["near"]), F.aggregate(x["near"], F.lit(0.0), lambda a, b: a + b)))

    def factor(month: Column) -> Column:
        own = F.filter(F.col("_r"), lambda x, i: (i % 12 == month) & x.isNotNull())
        mean = F.try_divide(F.aggregate(own, F.lit(0.0), lambda a, b: a + b), F.size(own))
        return F.greatest(F.coalesce(mean, F.lit(1.0)), F.lit(0.05))

    return (totals.agg(by_month.alias("_m")).select(total.alias("_t")).select(ratio.alias("_r"))
            .select(F.transform(F.sequence(F.lit(0), F.lit(11)), factor)).scalar())


def seasonal_forecast(lines: DataFrame, dim: str = "Brand", start: str = "2023-01", end: str = "2024-12",
                      alphas: tuple[float, ...] = SEASONAL_ALPHAS, with_stock: bool = False) -> DataFrame:
    """Next month's units per group by the smoothing that would have forecast its past months best.

    A group's level is its units without the season, smoothed exponentially; the forecast is the level
    times the next month's season factor. Every group tries each weight of ``alphas`` with and without
    the season, and keeps the one with the smallest absolute error over the second half of its months,
    each forecast from the months before it. Columns: <group>, ForecastMonth, ForecastQuantity,
    LastQuantity, Seasonal, Smoothing (the weight), PastError (mean units per month); with
    ``with_stock`` also Stock and ProjectedDaysOfSupply as in :func:`holt_forecast`.
    """
    col = dimension_column(dim)
    _, last_day, months = _span(start, end)
    series = monthly_units(lines, dim, start, end, with_stock=with_stock)
    judged = max(months - months // 2, 1)  # months before this one only set the level

    def tried(alpha: float, seasonal: bool) -> Column:
        season = (lambda i: F.col("_season")[i % 12]) if seasonal else (lambda i: F.lit(1.0))
        a = F.lit(float(alpha))

        def step(state: Column, i: Column) -> Column:
            units = F.col("Units")[i].cast("double")
            missed = F.when(i >= judged, F.abs(units - state["level"] * season(i))).otherwise(0.0)
            return F.struct((a * units / season(i) + (1 - a) * state["level"]).alias("level"),
                            (state["error"] + missed).alias("error"))

        first = F.struct((F.col("Units")[0] / season(F.lit(0))).cast("double").alias("level"), F.lit(0.0).alias("error"))
        last = F.aggregate(F.slice(F.sequence(F.lit(0), F.lit(months)), 2, months - 1), first, step)
        return F.transform(F.array(last), lambda s: F.struct(
            s["error"].alias("error"), F.lit(not seasonal).alias("plain"), a.alias("alpha"),
            F.greatest(s["level"] * season(F.lit(months)), F.lit(0.0)).alias("forecast")))[0]

    best = F.array_min(F.array(*[tried(a, seasonal) for seasonal in (True, False) for a in alphas]))
    forecast = F.col("_best.forecast")
    out = [col, F.lit(last_day + dt.timedelta(days=1)).alias("ForecastMonth"),
           forecast.alias("ForecastQuantity"), F.element_at("Units", -1).alias("LastQuantity"),
           (~F.col("_best.plain")).alias("Seasonal"), F.col("_best.alpha").alias("Smoothing"),
           (F.col("_best.error") / max(months - judged, 1)).alias("PastError")]
    if with_stock:
        out += ["Stock", days_of_supply(F.col("Stock"), forecast).alias("ProjectedDaysOfSupply")]
    return series.withColumn("_season", season_factors(lines, start, end)).withColumn("_best", best).select(*out)
