"""Named report jobs over a folder of tables.

Each job takes a session and the folder that holds ``order_lines.parquet``
(and ``brands.parquet`` / ``teams.parquet`` where needed), applies one or more
operators with the dashboard's settings, and returns a lazy DataFrame. Beside
most jobs stands the same report written as standalone SQL over views named
``order_lines``, ``brands`` and ``teams``; the test suite runs that SQL in
DuckDB and compares.
"""
