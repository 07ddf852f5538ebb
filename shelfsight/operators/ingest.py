"""Typing and enriching order lines.

``split_on_order_date`` turns the text order date into a date and separates the
lines whose date does not parse; ``enrich`` adds the money measures and the
buyer's name; ``dated_sales`` is the view every report starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.dates import parse_order_date
from shelfsight.functions.measures import MEASURES

PARSED = "_parsed_order_date"


def with_parsed_order_date(lines: DataFrame) -> DataFrame:
    """Add the parsed order date as a column computed exactly once per row.

    Every report filters on the date several times (one range per comparison
    window). Catalyst pushes such filters below a projection by copying the
    projected expression into each predicate, which would repeat the text
    parse once per range. Producing the date from a one-element generator
    keeps the filters above it, so the parse runs once; the row count is
    unchanged because the array always has exactly one element.
    """
    return lines.select("*", F.explode(F.array(parse_order_date("OrderDate"))).alias(PARSED))


def split_on_order_date(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) for raw order lines.

    ``typed`` keeps every line whose OrderDate parses, with OrderDate replaced
    by the date and every other column unchanged. ``quarantine`` keeps the rest
    with their raw values. Together they hold every input row exactly once.
    """
    tagged = with_parsed_order_date(lines)
    typed = (tagged.where(F.col(PARSED).isNotNull())
             .withColumn("OrderDate", F.col(PARSED))
             .drop(PARSED))
    quarantine = tagged.where(F.col(PARSED).isNull()).drop(PARSED)
    return typed, quarantine


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a valid order date, OrderDate typed as a date."""
    return split_on_order_date(lines)[0]


def enrich(lines: DataFrame) -> DataFrame:
    """Add Sales, StockValue, Profit and BuyerName to every line."""
    return lines.withColumns({name: make() for name, make in MEASURES.items()})


def dated_sales(lines: DataFrame) -> DataFrame:
    """The report view: raw or typed lines -> dated, enriched lines.

    Lines already typed (OrderDate is a date) pass through; raw lines are
    parsed and lines without a valid date are left out. All measures are
    lazy columns, so a report reads only the columns it uses.
    """
    if dict(lines.dtypes).get("OrderDate") != "date":
        lines = typed_lines(lines)
    if "Sales" not in lines.columns:
        lines = enrich(lines)
    return lines
