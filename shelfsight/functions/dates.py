"""Order-date parsing and calendar arithmetic.

Order dates arrive as text written month/day/two-digit year. Parsing is strict:
month and day take one or two digits, the day must exist in its month, nothing
may stand before or after, and a two-digit year means 20yy. ISO text, day-first
text whose first number exceeds 12, empty text and null all fail to parse.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text form of an order date: month/day/two-digit year, one or two digits each.
ORDER_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
# Spark datetime pattern for the same form; "yy" reads a two-digit year as 20yy.
ORDER_DATE_FORMAT = "M/d/yy"
# English month abbreviations, January to December, used as matrix column names.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(c: str | Column = "OrderDate") -> Column:
    """Parse M/d/yy text to a date; null when the text is not a valid date.

    The pattern check rejects what the formatter alone would accept (three-digit
    months, four-digit years); ``try_to_date`` then rejects days that do not
    exist, such as 2/30/24.
    """
    text = _col(c)
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.try_to_date(text, ORDER_DATE_FORMAT))


def clamp_date(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day), with a day past the month's end moved to its last day."""
    first = F.make_date(year, month, F.lit(1))
    return F.make_date(year, month, F.least(day, F.dayofmonth(F.last_day(first))))


def clamp_py(year: int, month: int, day: int) -> dt.date:
    """Python twin of :func:`clamp_date` for literal bounds."""
    return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def month_end(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def month_index(d: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1): orders year-months as integers."""
    return F.year(d) * 12 + F.month(d) - 1


def add_months_py(d: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``d``."""
    idx = d.year * 12 + d.month - 1 + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def month_close(order_date: Column, grace_days: int = 7) -> Column:
    """The instant a month's figures close: midnight (UTC) starting day ``grace_days + 1`` of the next month.

    September 2024 closes at 2024-10-08 00:00:00 with the default week of grace.
    """
    next_month = F.add_months(F.trunc(order_date, "month"), 1)
    return F.timestamp_seconds(F.unix_date(F.date_add(next_month, grace_days)).cast("bigint") * 86400)
