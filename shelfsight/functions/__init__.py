"""Column expressions shared by all reports: dates, measures and ratios."""

from shelfsight.functions.dates import (
    MONTH_ABBR, ORDER_DATE_FORMAT, ORDER_DATE_PATTERN, clamp_date, parse_order_date,
)

__all__ = ["MONTH_ABBR", "ORDER_DATE_FORMAT", "ORDER_DATE_PATTERN", "clamp_date", "parse_order_date"]
