"""Comparing a Spark result with the same report run as SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_lines", "brands", "teams", "partner_lines")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    table = duck_connection(tables_dir).sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"row differs:\n got      {x}\n expected {y}"


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows; return the row count."""
    exp_cols, expected = duck(tables_dir, sql)
    cols, got = spark_rows(spark_df)
    assert cols == exp_cols, (cols, exp_cols)
    same_rows(got, expected, rel)
    return len(got)
