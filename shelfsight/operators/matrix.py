"""Monthly sales matrices: group x Jan..Dec for one year, with drill-down.

The twelve month columns are twelve conditional sums in one aggregate, so the
columns always exist and no pivot discovery job runs. A cell is the sum of the
month's Sales (nulls skipped), 0 when the month has lines but only null Sales,
and null when the group has no line that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.dates import MONTH_ABBR
from shelfsight.functions.ratios import undefined_as_nan
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import dated_sales

_NOT_GIVEN = object()


def drill_child(parent: str) -> str:
    """Row dimension one level below ``parent``: brands drill to subcategories, anything else to brands."""
    return "SubcategoryName" if dimension_column(parent) == "BrandName" else "BrandName"


def _month_cells(month, value, nan: bool = False):
    cells = [F.sum(F.when(month == i, F.coalesce(value, F.lit(0)))).cast("double") for i in range(1, 13)]
    return [(undefined_as_nan(c) if nan else c).alias(name) for c, name in zip(cells, MONTH_ABBR)]


def monthly_matrix(lines: DataFrame, year: int = 2024, dim: str = "Category", member=_NOT_GIVEN,
                   metric: str = "Sales", nan: bool = False) -> DataFrame:
    """Sales per group and month of ``year``: (<group>, Jan, ..., Dec).

    Without ``member`` the rows are the groups of ``dim``. With a member (any
    value, including team 0 or an empty string; ``None`` selects the null
    group) only that member's lines count and the rows are its children:
    subcategories for a brand, brands otherwise. With ``nan=True`` a month
    without lines is NaN instead of null.
    """
    parent = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    rows = dated.where(d.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    group = parent
    if member is not _NOT_GIVEN:
        rows = rows.where(F.col(parent).eqNullSafe(F.lit(member)))
        group = drill_child(parent)
    return rows.groupBy(group).agg(*_month_cells(F.month(d), F.col(metric), nan))


def matrix_all_years(lines: DataFrame, dim: str = "Category", metric: str = "Sales") -> DataFrame:
    """The monthly matrix for every year present: (Year, <group>, Jan, ..., Dec)."""
    col = dimension_column(dim)
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    return (dated.groupBy(F.year(d).alias("Year"), F.col(col))
            .agg(*_month_cells(F.month(d), F.col(metric))))
