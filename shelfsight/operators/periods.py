"""Comparison periods: this year, quarter and month against last year.

By default the current periods are the whole calendar year, quarter and month
of the reporting date, while last year's windows run from the period start to
the reporting date's day, the quarter's window ending in the quarter's last
month. With ``to_date=True`` every current window ends at the reporting date
and every prior window is the same window one year earlier. A day that does
not exist in last year's month becomes that month's last day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.dates import clamp_date, clamp_py, month_end
from shelfsight.operators.ingest import dated_sales

RANGES = ("YTD", "QTD", "MTD")


@dataclass(frozen=True)
class Window:
    start: dt.date
    end: dt.date

    def contains(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.start), F.lit(self.end))


@dataclass(frozen=True)
class Comparison:
    range: str
    current: Window
    prior: Window


def _as_date(as_of: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def comparisons(as_of: dt.date | str, to_date: bool = False) -> list[Comparison]:
    """The YTD, QTD and MTD comparisons for ``as_of``."""
    a = _as_date(as_of)
    y, m, d = a.year, a.month, a.day
    q_first = (m - 1) // 3 * 3 + 1
    q_last = q_first + 2
    if to_date:
        cur = [Window(dt.date(y, 1, 1), a), Window(dt.date(y, q_first, 1), a), Window(dt.date(y, m, 1), a)]
        back = clamp_py(y - 1, m, d)
        prior = [Window(dt.date(y - 1, 1, 1), back), Window(dt.date(y - 1, q_first, 1), back),
                 Window(dt.date(y - 1, m, 1), back)]
    else:
        cur = [Window(dt.date(y, 1, 1), dt.date(y, 12, 31)),
               Window(dt.date(y, q_first, 1), month_end(y, q_last)),
               Window(dt.date(y, m, 1), month_end(y, m))]
        prior = [Window(dt.date(y - 1, 1, 1), clamp_py(y - 1, m, d)),
                 Window(dt.date(y - 1, q_first, 1), clamp_py(y - 1, q_last, d)),
                 Window(dt.date(y - 1, m, 1), clamp_py(y - 1, m, d))]
    return [Comparison(r, c, p) for r, c, p in zip(RANGES, cur, prior)]


def comparison(as_of: dt.date | str, range_: str, to_date: bool = False) -> Comparison:
    return {c.range: c for c in comparisons(as_of, to_date)}[range_]


def any_window(date_col: Column, windows: list[Window]) -> Column:
    """True when the date falls in at least one window.

    Written as plain range predicates so the reader can skip files and row
    groups when the table stores a typed OrderDate.
    """
    cond = None
    for w in windows:
        cond = w.contains(date_col) if cond is None else cond | w.contains(date_col)
    return cond


def window_bounds(as_of: Column, to_date: bool = False) -> dict[str, tuple[Column, Column]]:
    """Column-valued twin of :func:`comparisons` for a per-row reporting date.

    Keys are YTD, QTD, MTD (current) and LYTD, LQTD, LMTD (prior).
    """
    y, m, d = F.year(as_of), F.month(as_of), F.dayofmonth(as_of)
    q_first = F.floor((m - 1) / 3).cast("int") * 3 + 1
    one = F.lit(1)
    if to_date:
        back = clamp_date(y - 1, m, d)
        return {
            "YTD": (F.make_date(y, one, one), as_of),
            "QTD": (F.make_date(y, q_first, one), as_of),
            "MTD": (F.make_date(y, m, one), as_of),
            "LYTD": (F.make_date(y - 1, one, one), back),
            "LQTD": (F.make_date(y - 1, q_first, one), back),
            "LMTD": (F.make_date(y - 1, m, one), back),
        }
    return {
        "YTD": (F.make_date(y, one, one), F.make_date(y, F.lit(12), F.lit(31))),
        "QTD": (F.make_date(y, q_first, one), F.last_day(F.make_date(y, q_first + 2, one))),
        "MTD": (F.make_date(y, m, one), F.last_day(as_of)),
        "LYTD": (F.make_date(y - 1, one, one), clamp_date(y - 1, m, d)),
        "LQTD": (F.make_date(y - 1, q_first, one), clamp_date(y - 1, q_first + 2, d)),
        "LMTD": (F.make_date(y - 1, m, one), clamp_date(y - 1, m, d)),
    }


PERIOD_NAMES = ("YTD", "QTD", "MTD", "LYTD", "LQTD", "LMTD")


def period_rows(lines: DataFrame, as_of: dt.date | str, to_date: bool = False) -> DataFrame:
    """One row per dated line and comparison period containing its date.

    A line in several periods appears once for each; a line in none is absent.
    Columns: RowSeq, LineID, OrderDate, Period.
    """
    comps = comparisons(as_of, to_date)
    windows = {c.range: c.current for c in comps} | {"L" + c.range: c.prior for c in comps}
    dated = dated_sales(lines)
    d = F.col("OrderDate")
    tags = F.array_compact(F.array(*[F.when(windows[p].contains(d), F.lit(p)) for p in PERIOD_NAMES]))
    return (dated.where(any_window(d, list(windows.values())))
            .select("RowSeq", "LineID", "OrderDate", F.explode(tags).alias("Period")))
