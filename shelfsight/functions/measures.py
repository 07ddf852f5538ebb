"""Line measures derived from prices, quantities and stock.

All money is exact decimal arithmetic. A null operand gives a null result, and
a negative quantity (a return) gives negative sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_price() -> Column:
    """Unit price less the discount amount per unit (the discount is an amount, not a rate)."""
    return F.col("UnitPrice") - F.col("Discount")


def sales() -> Column:
    """Sales = (UnitPrice - Discount) * Quantity."""
    return net_price() * F.col("Quantity")


def stock_value() -> Column:
    """StockValue = (UnitPrice - Discount) * Stock: stock valued at the net selling price, not at cost."""
    return net_price() * F.col("Stock")


def profit() -> Column:
    """Profit = Sales - Cost * Quantity, where Cost is per unit."""
    return sales() - F.col("Cost") * F.col("Quantity")


def buyer_name() -> Column:
    """First name, one space, last name, exactly as stored; null if either part is null."""
    return F.concat(F.col("BuyerFirstName"), F.lit(" "), F.col("BuyerLastName"))


MEASURES = {
    "Sales": sales,
    "StockValue": stock_value,
    "Profit": profit,
    "BuyerName": buyer_name,
}
