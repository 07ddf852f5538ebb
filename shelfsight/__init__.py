"""Retail sales and inventory analytics on Spark.

Reports are lazy DataFrame transformations built from Spark's own expressions:
period KPIs with year-over-year growth, growth by category, team or brand,
monthly sales matrices with drill-down, profit-and-loss series, days of supply
with a stock health rating, plus the load, hygiene and streaming jobs that keep
the order-line table they read in shape.
"""

__version__ = "0.1.0"
