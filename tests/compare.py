"""Comparing a Spark result with a DuckDB result as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_VIEWS = (
    "orders_raw",
    "customers_raw",
    "order_items_raw",
    "order_payments_raw",
    "order_reviews_raw",
    "products_raw",
    "sellers_raw",
    "load_ledger",
    "landing_files",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_VIEWS:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 4) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y):
                return False, f"row {i} column {c}: spark {x!r} duckdb {y!r}\n spark {a}\n duck  {b}"
    return True, ""


def compare(df, sql: str, base_dir: str) -> tuple[bool, str]:
    con = duck(base_dir)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    if list(df.columns) != dcols:
        return False, f"columns differ: spark {df.columns} duckdb {dcols}"
    return rows_equal([tuple(r) for r in df.collect()], drows, dcols)
