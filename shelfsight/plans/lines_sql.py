"""SQL building blocks for the reports written as standalone SQL (DuckDB dialect), used by the tests."""

# Every order line with parsed_date: its M/d/yy order date as a date, or null when the text
# is not a valid date (yy = 20yy, the day must exist; within
# 2000-2099 every year divisible by four is a leap year).
PARSED_LINES_SQL = """
WITH split AS (
  SELECT *,
    CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      [CAST(split_part(OrderDate, '/', 1) AS INTEGER), CAST(split_part(OrderDate, '/', 2) AS INTEGER),
       2000 + CAST(split_part(OrderDate, '/', 3) AS INTEGER)]
    END AS mdy
  FROM order_lines
),
parsed AS (
  SELECT * EXCLUDE (mdy),
    CASE WHEN mdy[1] BETWEEN 1 AND 12 AND mdy[2] >= 1 AND mdy[2] <=
              CASE WHEN mdy[1] IN (4, 6, 9, 11) THEN 30
                   WHEN mdy[1] = 2 THEN CASE WHEN mdy[3] % 4 = 0 THEN 29 ELSE 28 END
                   ELSE 31 END
         THEN make_date(mdy[3], mdy[1], mdy[2])
    END AS parsed_date
  FROM split
)
"""

# The same with unparsable lines left out, OrderDate typed, and the line measures added.
DATED_LINES_SQL = PARSED_LINES_SQL + """,
lines AS (
  SELECT * EXCLUDE (OrderDate, parsed_date), parsed_date AS OrderDate,
    (UnitPrice - Discount) * Quantity AS Sales,
    (UnitPrice - Discount) * Stock AS StockValue,
    (UnitPrice - Discount) * Quantity - Cost * Quantity AS Profit,
    BuyerFirstName || ' ' || BuyerLastName AS BuyerName
  FROM parsed
  WHERE parsed_date IS NOT NULL
)
"""
