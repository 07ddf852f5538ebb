"""Growth by dimension: one period's total and growth per group.

Every report here is one filtered scan and one aggregation: rows in the current
or the prior window are summed per group with conditional sums, so the prior
total never needs a join. Groups are the exact stored values; null is a group
of its own. A group appears only when it has a line in the current window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfsight.functions.ratios import growth
from shelfsight.operators.ingest import dated_sales
from shelfsight.operators.periods import Comparison, RANGES, any_window, comparison, comparisons

# Dimension labels and the column each groups by.
DIMENSIONS = {"Category": "CategoryName", "Team": "TeamID", "Brand": "BrandName"}


def dimension_column(dim: str) -> str:
    """Column for a dimension label (Category, Team, Brand) or a column name."""
    return DIMENSIONS.get(dim, dim)


def _current_and_prior(comp: Comparison, metric: Column, d: Column) -> tuple[Column, Column]:
    cur_in = comp.current.contains(d)
    prior_in = comp.prior.contains(d) & ~cur_in
    # sum(when(in, coalesce(m, 0))) is null exactly when no line is in the window
    cur = F.sum(F.when(cur_in, F.coalesce(metric, F.lit(0))))
    prior = F.sum(F.when(prior_in, metric))
    return cur, prior


def growth_by(lines: DataFrame, dim: str, range_: str = "YTD", as_of: dt.date | str = "2024-09-30",
              metric: str = "Sales", to_date: bool = False, label: str | None = None,
              nan: bool = False) -> DataFrame:
    """(<group column>, <label>, <label>_Growth) for one comparison.

    ``label`` defaults to the range name. The current total skips nulls and is
    0 when the group's current lines carry no value; growth is null when the
    group has no prior line or its prior total is 0 (NaN with ``nan=True``).
    """
    col = dimension_column(dim)
    label = label or range_
    comp = comparison(as_of, range_, to_date)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    cur, prior = _current_and_prior(comp, F.col(metric), d)
    return (dated.where(any_window(d, [comp.current, comp.prior]))
            .groupBy(col)
            .agg(cur.alias("_cur"), prior.alias("_prior"))
            .where(F.col("_cur").isNotNull())
            .select(col, F.col("_cur").cast("double").alias(label),
                    growth(F.col("_cur"), F.col("_prior"), nan).alias(f"{label}_Growth")))


def growth_all_dimensions(lines: DataFrame, as_of: dt.date | str = "2024-09-30", metric: str = "Sales",
                          dimensions: dict[str, str] | None = None, to_date: bool = False) -> DataFrame:
    """Growth for every dimension, range and group in one long table.

    All three ranges are summed in one aggregate over the combinations of the
    dimensions, and only these few totals are fanned out, once per dimension, and
    summed again. Member is the group value as text. Columns: Dimension, Member,
    Range, Current, Growth.
    """
    dims = dimensions or DIMENSIONS
    comps = comparisons(as_of, to_date)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    m = F.col(metric)
    members = F.array(*[F.struct(F.lit(label).alias("Dimension"), F.col(c).cast("string").alias("Member"))
                        for label, c in dims.items()])
    sums = []
    for comp in comps:
        cur, prior = _current_and_prior(comp, m, d)
        sums += [cur.alias(f"cur_{comp.range}"), prior.alias(f"prior_{comp.range}")]
    windows = [c.current for c in comps] + [c.prior for c in comps]
    totals = [f"{kind}_{r}" for r in RANGES for kind in ("cur", "prior")]
    wide = (dated.where(any_window(d, windows)).groupBy(*dims.values()).agg(*sums)
            .select(F.inline(members), *totals)
            .groupBy("Dimension", "Member").agg(*[F.sum(t).alias(t) for t in totals]))
    long = wide.select("Dimension", "Member", F.inline(F.array(*[
        F.struct(F.lit(r).alias("Range"), F.col(f"cur_{r}").alias("_cur"), F.col(f"prior_{r}").alias("_prior"))
        for r in RANGES])))
    return (long.where(F.col("_cur").isNotNull())
            .select("Dimension", "Member", "Range", F.col("_cur").cast("double").alias("Current"),
                    growth(F.col("_cur"), F.col("_prior")).alias("Growth")))


def growth_history(lines: DataFrame, dim: str = "Brand", year: int = 2024, range_: str = "MTD",
                   metric: str = "Sales") -> DataFrame:
    """Period sales and growth per group at every month end (MTD) or quarter end (QTD) of ``year``.

    For a reporting date at the end of a month or quarter the current window
    is that whole month or quarter, and the prior window runs over the same
    period a year earlier, from its first day to the reporting date's day in
    its last month (clamped to that month's end). Each line is tagged with the
    one reporting date it belongs to, current or prior, so every reporting date
    comes from a single aggregation. Columns: as_of, <group>, <range>,
    <range>_Growth.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    if range_ == "MTD":
        last_month = F.month(d)
    elif range_ == "QTD":
        last_month = F.quarter(d) * 3
    else:
        raise ValueError("range_ must be MTD or QTD")
    as_of = F.last_day(F.make_date(F.lit(year), last_month, F.lit(1)))
    # a prior-year line counts when it is on or before the reporting date's day in the
    # period's last month, that day clamped to the length of the month a year earlier
    cutoff_day = F.least(F.dayofmonth(as_of), F.dayofmonth(F.last_day(F.make_date(F.lit(year - 1), last_month,
                                                                                  F.lit(1)))))
    prior_day_ok = (F.month(d) < last_month) | (F.dayofmonth(d) <= cutoff_day)
    is_cur = F.year(d) == year
    is_prior = (F.year(d) == year - 1) & prior_day_ok
    m = F.col(metric)
    return (dated.where(d.between(F.lit(dt.date(year - 1, 1, 1)), F.lit(dt.date(year, 12, 31))))
            .where(is_cur | is_prior)
            .groupBy(as_of.alias("as_of"), F.col(col))
            .agg(F.sum(F.when(is_cur, F.coalesce(m, F.lit(0)))).alias("_cur"),
                 F.sum(F.when(is_prior, m)).alias("_prior"))
            .where(F.col("_cur").isNotNull())
            .select("as_of", col, F.col("_cur").cast("double").alias(range_),
                    growth(F.col("_cur"), F.col("_prior")).alias(f"{range_}_Growth")))


def growth_history_monthly(lines: DataFrame, dim: str = "Brand", year: int = 2024,
                           metric: str = "Sales") -> DataFrame:
    """Month sales and growth per group at every month end of ``year``: (as_of, <group>, MTD, MTD_Growth)."""
    return growth_history(lines, dim, year, "MTD", metric)


def team_scorecard(lines: DataFrame, teams: DataFrame, as_of: dt.date | str = "2024-09-30",
                   range_: str = "YTD") -> DataFrame:
    """Sales, profit and units per buying team for one range, with growth and the team's name.

    Lines are aggregated first; only the small per-team result is joined to the
    team list (left join, so unknown and null teams keep a null name).
    """
    comp = comparison(as_of, range_)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    s_cur, s_prior = _current_and_prior(comp, F.col("Sales"), d)
    p_cur, p_prior = _current_and_prior(comp, F.col("Profit"), d)
    q_cur, _ = _current_and_prior(comp, F.col("Quantity"), d)
    per_team = (dated.where(any_window(d, [comp.current, comp.prior]))
                .groupBy("TeamID")
                .agg(s_cur.alias("s_cur"), s_prior.alias("s_prior"), p_cur.alias("p_cur"),
                     p_prior.alias("p_prior"), q_cur.alias("q_cur"))
                .where(F.col("s_cur").isNotNull()))
    names = teams.select("TeamID", "TeamName")
    return (per_team.join(names, "TeamID", "left")
            .select("TeamID", "TeamName",
                    F.col("s_cur").cast("double").alias(f"{range_}Sales"),
                    growth(F.col("s_cur"), F.col("s_prior")).alias("SalesGrowth"),
                    F.col("p_cur").cast("double").alias(f"{range_}Profit"),
                    growth(F.col("p_cur"), F.col("p_prior")).alias("ProfitGrowth"),
                    F.col("q_cur").cast("bigint").alias(f"{range_}Quantity")))


def top_by_growth_total(lines: DataFrame, dim: str = "Brand", n: int = 10, range_: str = "YTD",
                        as_of: dt.date | str = "2024-09-30") -> DataFrame:
    """The ``n`` groups with the highest current total, ranked 1..n, with growth.

    Ties go to the smaller group value (code-point order), null last. The
    top-n is taken per partition before the final merge, so no task sees more
    than n rows per partition.
    """
    col = dimension_column(dim)
    per_group = growth_by(lines, dim, range_, as_of)
    order = [F.col(range_).desc(), F.col(col).asc_nulls_last()]
    top = per_group.orderBy(*order).limit(n)
    return top.select(F.row_number().over(W.orderBy(*order)).alias("Rank"), col, range_, f"{range_}_Growth")
